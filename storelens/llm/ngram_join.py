"""Join near-duplicate documents by the overlap of their word n-grams.

A document is the set of its five-word shingles, and two documents link when the
Jaccard similarity of their sets is at least 0.8. The join finds every link without
comparing all documents:

* **Rare first.** All shingles have one order, rare before frequent, so two similar
  sets must share one of the first ``n - ceil(0.8 n) + 1`` of either. Frequencies
  are counted over the whole corpus in a table of fixed size; shingles that share a
  cell are only ordered less well.
* **Filters.** Pairs that meet on such a shingle are dropped if their sizes differ
  too much, if too few shingles follow the shared one, or if small histograms of
  both sets show that the rest can't overlap enough. In the second meeting an odd
  sketch does that within the join (Mitzenmacher and others, 2014).
  A finer outline of both sets, one byte for each shingle, drops most of the rest.
* **Verify once.** Different pairs that remain are checked on the whole sets.

Equal sets are one node. Within a shingle's group the nodes first meet only the group's
first, the one before them in order of size and the one before them in a random order,
another for each shingle, which ties large groups of near copies together with a linear
number of pairs. After that, only nodes that are still in
different components need to meet. No group is cut short.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType

from storelens.llm.components import components
from storelens.llm.shingles import mixed, run_hashes, word_hashes
from storelens.llm.storage import small_batches, stored
from storelens.operators.joins import small_side

WORDS = 5
PERCENT = 80
_CELL_BITS = 18
_SLICES = 64
_BAND_BITS = 6
_ODD_BITS = 8


def shingle_sets(texts) -> Iterator[np.ndarray]:
    """The sorted set of shingle hashes of each text."""
    for words in word_hashes(texts):
        yield np.unique(run_hashes(words, WORDS))


def _frequency_levels(docs: DataFrame) -> np.ndarray:
    """How frequent the shingles of each cell are, as a power of two."""
    width = (1 << _CELL_BITS) // _SLICES

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << _CELL_BITS, dtype=np.int64)
        for batch in batches:
            for words in word_hashes(batch["text"]):
                np.add.at(total, (run_hashes(words, WORDS) >> np.uint64(64 - _CELL_BITS)).astype(np.int64), 1)
        parts = total.astype("<u4").reshape(_SLICES, width)
        yield pd.DataFrame({"slice": range(_SLICES), "counts": [p.tobytes() for p in parts]})

    def add(key: tuple[Any, ...], parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(width, dtype=np.float64)
        for part in parts:
            for counts in part["counts"]:
                total += np.frombuffer(counts, "<u4")
        levels = np.ceil(np.log2(total + 1)).astype(np.uint8)
        yield pd.DataFrame({"slice": [key[0]], "levels": [levels.tobytes()]})

    # The result is one byte for each of 2^18 cells, whatever the corpus holds.
    rows = docs.select("text").mapInPandas(count, "slice long, counts binary")
    levels = rows.groupBy("slice").applyInPandas(add, "slice long, levels binary").toPandas()
    return np.frombuffer(b"".join(levels.sort_values("slice")["levels"]), np.uint8)


def _signature(shingles: np.ndarray) -> int:
    """One number for a whole set."""
    total = np.array([shingles.sum(dtype=np.uint64) + np.uint64(len(shingles))])
    return int((mixed(total) ^ np.bitwise_xor.reduce(shingles)).astype(np.int64)[0])


def _histogram(shingles: np.ndarray) -> np.ndarray:
    """Sizes of 64 fixed parts of a set."""
    return np.bincount((shingles >> np.uint64(64 - _BAND_BITS)).astype(np.int64), minlength=1 << _BAND_BITS)


def _odd_sketch(shingles: np.ndarray) -> np.ndarray:
    """Four numbers whose bits tell which of 256 fixed parts of a set have an odd size.

    Two sets differ in at least as many shingles as their sketches do in bits.
    """
    parts = (shingles >> np.uint64(64 - _ODD_BITS)).astype(np.int64)
    odd = np.bincount(parts, minlength=1 << _ODD_BITS).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64)


def _outline(shingles: np.ndarray) -> bytes:
    """Sizes of the parts of a set when it is cut into about as many as it has shingles."""
    bits = max(1, int(len(shingles)).bit_length())
    sizes = np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return sizes.astype(np.uint8).tobytes()


@pandas_udf(LongType())
def _most_overlap(one: pd.Series, other: pd.Series) -> pd.Series:
    """The largest overlap that the outlines of two sets allow; the finer one is folded."""

    def most(a: bytes, b: bytes) -> int:
        x, y = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
        return int(np.minimum(x, y.reshape(len(x), -1).sum(axis=1)).sum())

    return pd.Series([most(a, b) for a, b in zip(one, other)], dtype="int64")


def _enough(overlap: Column, a: Column, b: Column) -> Column:
    """Whether an overlap makes two sets of these sizes similar."""
    return overlap * (100 + PERCENT) >= (a + b) * PERCENT


def _may_link(a: Column, b: Column) -> Column:
    """The length and positional filters for two nodes on a shared shingle."""
    small, large = F.least(a["n"], b["n"]), F.greatest(a["n"], b["n"])
    left = F.least(a["n"] - a["at"], b["n"] - b["at"])
    return (small * 100 >= large * PERCENT) & _enough(left, a["n"], b["n"])


def _sketches_allow(a: Column, b: Column) -> Column:
    """Whether the odd sketches of two nodes leave room for enough overlap."""
    apart = sum((F.bit_count(a["odd"][i].bitwiseXOR(b["odd"][i])) for i in range(4)), F.lit(0))
    return _enough((a["n"] + b["n"] - apart) / 2, a["n"], b["n"])


def _suffix_filter(pairs: DataFrame, described: DataFrame) -> DataFrame:
    """Drop pairs whose histograms leave too little room for an overlap."""
    a = described.select(F.col("doc_id").alias("a"), F.col("bands").alias("ba"), F.col("n").alias("na"))
    b = described.select(F.col("doc_id").alias("b"), F.col("bands").alias("bb"), F.col("n").alias("nb"))
    apart = F.aggregate(F.zip_with("ba", "bb", lambda x, y: F.abs(x - y)), F.lit(0), lambda t, d: t + d)
    room = (F.col("na") + F.col("nb") - apart) / 2
    return pairs.join(a, "a").join(b, "b").where(_enough(room, F.col("na"), F.col("nb"))).select("a", "b")


def _outline_filter(pairs: DataFrame, described: DataFrame, wanted: DataFrame) -> DataFrame:
    """Drop pairs whose outlines leave too little room for an overlap."""
    drawn = described.select("doc_id", "n", "outline").join(small_side(wanted), "doc_id")
    a = drawn.select(F.col("doc_id").alias("a"), F.col("outline").alias("oa"), F.col("n").alias("na"))
    b = drawn.select(F.col("doc_id").alias("b"), F.col("outline").alias("ob"), F.col("n").alias("nb"))
    room = _most_overlap("oa", "ob")
    return pairs.join(a, "a").join(b, "b").where(_enough(room, F.col("na"), F.col("nb"))).select("a", "b")


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose whole sets are similar."""
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa"))
    other = sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb"))
    overlap = F.size(F.array_intersect("sa", "sb"))
    return (
        pairs.join(one, "a")
        .join(other, "b")
        .where(_enough(overlap, F.size("sa"), F.size("sb")))
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest ``doc_id`` that links lead to. A text of fewer
    than five words is one shingle; without words (or NULL) the set is empty and the
    document links with none. Rows that repeat a ``doc_id`` keep a row each. Other
    columns are ignored, and an empty table gives an empty result.
    """
    small_batches(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    levels = docs.sparkSession.sparkContext.broadcast(_frequency_levels(docs))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()  # sets this task has already sent a prefix for
        for batch in batches:
            rows = []
            for shingles in shingle_sets(batch["text"]):
                n = len(shingles)
                if not n:
                    rows.append((0, 0, None, None, None, None))
                    continue
                signature, first = _signature(shingles), None
                if signature not in seen:
                    seen.add(signature)
                    level = levels.value[(shingles >> np.uint64(64 - _CELL_BITS)).astype(np.int64)]
                    prefix = n - -(-n * PERCENT // 100) + 1
                    first = shingles[np.argsort(level, kind="stable")[:prefix]].astype(np.int64)
                rows.append((signature, n, _histogram(shingles), _odd_sketch(shingles), _outline(shingles), first))
            columns = ["signature", "n", "bands", "odd", "outline", "prefix"]
            yield pd.DataFrame(rows, columns=columns).assign(doc_id=batch["doc_id"].to_numpy())[["doc_id", *columns]]

    described = stored(
        docs.mapInPandas(
            describe,
            "doc_id long, signature long, n int, bands array<int>, odd array<long>, outline binary, prefix array<long>",
        ),
        "shingle-prefixes",
    )
    # A node is a set, named by its smallest document.
    nodes = described.where("n > 0").groupBy("signature", "n").agg(
        F.min("doc_id").alias("node"), F.first("odd").alias("odd")
    )

    prefixes = described.where("prefix is not null").select(
        F.struct("n", "signature").alias("s"), F.posexplode("prefix").alias("at", "shingle")
    ).select("shingle", F.struct("s.n", "s.signature", "at").alias("x"))
    by_size = Window.partitionBy("shingle").orderBy("x")
    by_chance = Window.partitionBy("shingle").orderBy(F.xxhash64("shingle", "x.signature", "x.n"))
    whole = by_size.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    name = lambda x: F.struct(x["n"].alias("n"), x["signature"].alias("signature"))
    met = stored(
        prefixes.withColumn("first", F.first("x").over(whole))
        .withColumn("last", F.last("x").over(whole))
        .where(name(F.col("first")) != name(F.col("last")))
        .withColumn("before", F.lag("x").over(by_size))
        .where("before is null or before.signature != x.signature or before.n != x.n")
        .withColumn("any", F.lag("x").over(by_chance))
        .select("shingle", "x", "first", "before", "any"),
        "shared-shingles",
    )
    linked = _links_of(met.select("x", F.explode(F.array("first", "before", "any")).alias("y")), docs, described, nodes)
    groups = stored(components(linked), "first-components")

    # Only nodes of different components have to meet again.
    named = (
        met.select("shingle", "x")
        .join(nodes.select(F.struct("n", "signature").alias("key"), "node", "odd"), name(F.col("x")) == F.col("key"))
        .join(groups, "node", "left")
        .select("shingle", F.col("x").withField("odd", F.col("odd")).alias("x"), F.coalesce("component", "node").alias("part"))
    )
    mixed_groups = named.groupBy("shingle").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    open_rows = stored(named.join(mixed_groups.select("shingle"), "shingle"), "open-groups")
    other = open_rows.select("shingle", F.col("x").alias("y"), F.col("part").alias("other"))
    x, y = F.col("x"), F.col("y")
    again = open_rows.join(other, "shingle").where((F.col("part") < F.col("other")) & _may_link(x, y) & _sketches_allow(x, y))
    missed = _links_of(again.select("x", "y"), docs, described, nodes)
    found = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    groups = components(found.unionByName(missed))

    labels = nodes.join(groups, "node", "left").select("signature", "n", F.coalesce("component", "node").alias("component_id"))
    return described.join(labels, ["signature", "n"], "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _links_of(candidates: DataFrame, docs: DataFrame, described: DataFrame, nodes: DataFrame) -> DataFrame:
    """Verified links ``a, b`` among nodes that met as ``x, y``."""
    x, y = F.col("x"), F.col("y")
    key = lambda c: F.struct(c["n"].alias("n"), c["signature"].alias("signature"))
    pairs = (
        candidates.where(y.isNotNull() & (key(x) != key(y)) & _may_link(x, y))
        .select(F.least(key(x), key(y)).alias("p"), F.greatest(key(x), key(y)).alias("q"))
        .distinct()
    )
    named = nodes.select(F.struct("n", "signature").alias("key"), "node")
    pairs = (
        pairs.join(named.select(F.col("key").alias("p"), F.col("node").alias("a")), "p")
        .join(named.select(F.col("key").alias("q"), F.col("node").alias("b")), "q")
        .select("a", "b")
    )
    members = lambda p: p.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    pairs = stored(_suffix_filter(pairs, described), "candidate-pairs")
    pairs = stored(_outline_filter(pairs, described, members(pairs)), "likely-pairs")

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [s.astype(np.int64) for s in shingle_sets(batch["text"])]
            yield pd.DataFrame({"node": batch["doc_id"], "shingles": found})

    chosen = docs.join(small_side(members(pairs)), "doc_id").mapInPandas(sets, "node long, shingles array<long>")
    return stored(_verified(pairs, stored(chosen, "shingle-sets")), "links")
