"""Compress vectors to a few bytes each, with arithmetic that is exact everywhere.

Vectors become whole numbers and are cut into parts; each part is coded by the nearest
entry of a small codebook, which rounds of assigning and averaging improve. Products of
whole numbers are exact in 64-bit integers but slow, and fast in floating point but only
exact below 2^53. So numbers are split into limbs short enough that the matrix product
of any two limbs stays below that; the products are put together again in integers. The
codes are therefore the same on every machine and for every partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.storage import stored
from storelens.operators.joins import small_side

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6


def _limbs(x: np.ndarray, bits: int) -> list[np.ndarray]:
    """``x`` as limbs of ``bits`` bits, lowest first; the last one carries the sign."""
    out = []
    while len(x) and max(int(x.max()), -int(x.min())) >> bits:
        out.append((x & ((1 << bits) - 1)).astype(np.float64))
        x = x >> bits
    return [*out, x.astype(np.float64)]


def exact_products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``x @ y.T`` of 64-bit integers, exact modulo 2^64."""
    bits = (52 - max(1, x.shape[1]).bit_length()) // 2
    total = np.zeros((len(x), len(y)), dtype=np.int64)
    high = _limbs(y, bits)
    for i, a in enumerate(_limbs(x, bits)):
        for j, b in enumerate(high):
            if (i + j) * bits < 64:
                total += (a @ b.T).astype(np.int64) << ((i + j) * bits)
    return total


def nearest_entries(x: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each row's nearest book entry, the first of equals, and its squared distance."""
    apart = (x * x).sum(axis=1)[:, None] - 2 * exact_products(x, book) + (book * book).sum(axis=1)
    index = apart.argmin(axis=1)
    return index, apart[np.arange(len(x)), index]


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, entry]`` is a row of whole numbers."""

    entries: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all numbers by part, entry and place, joined by commas."""
        return sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def whole_numbers(vectors: DataFrame, vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """Rows with a vector of finite numbers, each number ``x`` as ``floor(scale * x)``."""
    x = F.col(vector)
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(v))
    return vectors.where(x.isNotNull() & (F.size(x) > 0) & finite).withColumn(
        vector, F.transform(x, lambda v: F.floor(v.cast("double") * scale))
    )


def _matrix(column: pa.Array, parts: int) -> np.ndarray:
    """A list column as an array of row, part and place."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), parts, -1)


def _check(numbers: DataFrame, parts: int) -> None:
    low, high, largest = numbers.agg(
        F.min(F.size("numbers")), F.max(F.size("numbers")), F.max(F.array_max(F.transform("numbers", F.abs)))
    ).first()
    if low != high or low % parts:
        raise ValueError(f"vectors of {low} to {high} numbers can't be cut into {parts} equal parts")
    if 4 * high * largest**2 >= 2**63:
        raise OverflowError(f"numbers up to {largest} have distances beyond 64 bits")


def _improved(numbers: DataFrame, books: Codebooks) -> Codebooks:
    """Every entry becomes the mean, rounded down, of the parts nearest to it."""
    parts, entries, width = books.entries.shape
    shared = numbers.sparkSession.sparkContext.broadcast(books.entries)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), dtype=np.int64)
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column(0), parts)
            for p in range(parts):
                index, _ = nearest_entries(x[:, p], shared.value[p])
                np.add.at(total[p], index, np.pad(x[:, p], ((0, 0), (0, 1)), constant_values=1))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"cell": pa.array(cells), "total": pa.array(total.ravel()[cells])})

    # One number for each number of the codebooks reaches the driver.
    rows = numbers.select("numbers").mapInArrow(sums, "cell long, total long")
    total = np.zeros(parts * entries * (width + 1), dtype=object)
    for cell, value in rows.groupBy("cell").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect():
        total[cell] = int(value)
    total = total.reshape(parts, entries, width + 1)
    new = books.entries.copy()
    for p, e in zip(*np.nonzero(total[:, :, -1])):
        new[p, e] = [s // total[p, e, -1] for s in total[p, e, :-1]]
    return Codebooks(new)


def compress(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> tuple[DataFrame, Codebooks]:
    """Code every vector; returns ``key, label, code, error`` and the codebooks.

    The codebooks start as the parts of the vectors with the smallest keys, and stay as
    they are where no part is nearest. ``code`` has two hexadecimal digits for each part;
    ``error`` is the squared distance to the coded vector. Vectors that are NULL, empty or
    hold NULL or non-finite numbers are left out; repeated rows stay. Vectors of different
    lengths raise, as do numbers whose distances don't fit 64 bits. Other columns are ignored.
    """
    numbers = stored(
        whole_numbers(vectors.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).alias("numbers")), "numbers"),
        "whole-vectors",
    )
    first = numbers.orderBy("key", "numbers").limit(entries).select("numbers").collect()
    if not first:
        empty = numbers.select(F.col("key").alias(key), F.col("label").alias(label), F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
        return empty, Codebooks(np.zeros((parts, 0, 0), dtype=np.int64))
    _check(numbers, parts)
    start = np.array([r[0] for r in first], dtype=np.int64).reshape(len(first), parts, -1)
    books = Codebooks(start.transpose(1, 0, 2).copy())
    for _ in range(rounds):
        books = _improved(numbers, books)
    shared = numbers.sparkSession.sparkContext.broadcast(books.entries)

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column("numbers"), parts)
            found = [nearest_entries(x[:, p], shared.value[p]) for p in range(parts)]
            index = np.stack([f[0] for f in found], axis=1).astype(np.uint8)
            error = np.sum([f[1] for f in found], axis=0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("label"), pa.array([row.tobytes().hex() for row in index]), pa.array(error)],
                names=[key, label, "code", "error"],
            )

    types = dict(numbers.dtypes)
    return numbers.mapInArrow(codes, f"`{key}` {types['key']}, `{label}` {types['label']}, code string, error long"), books


def with_label_errors(codes: DataFrame, label: str = "label") -> DataFrame:
    """Add ``label_error``, the sum of ``error`` over all rows of the same label, NULLs together."""
    codes = stored(codes, "vector-codes")
    totals = codes.groupBy(F.col(label).alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(small_side(totals), F.col(label).eqNullSafe(F.col("_label"))).drop("_label")
