"""Nearest neighbours by inner product, along shifted space-filling curves.

1. Vectors are projected on a few random directions, shifted by a random offset for
   each curve, and ordered along a Hilbert curve by range partitioning on its key.
   Each ordering is cut into blocks of ``BLOCK_ROWS`` near vectors.
2. A query meets the vectors in the window of blocks around its own place on every
   curve. The windows merge, and their candidates are ranked by the inner product
   in double precision. The score of the ``k``-th is a floor for the answer.
3. Curves lose neighbours when vectors have many independent directions. So each
   block of the first curve also keeps its centre and radius, and a query visits
   every other block that may hold a vector above its floor. That makes the result
   exact; where vectors form tight groups, most blocks are never opened. Only
   vectors that reach the floor leave such a visit.

A block holds at most ``BLOCK_ROWS`` vectors and queries travel in batches, so
no task holds the table. Centres number one for each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.storage import stored
from storelens.operators.ordering import with_position

CURVES = 3
DIRECTIONS = 6
BITS = 9
BLOCK_ROWS = 2048
QUERY_ROWS = 2048


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each cell (one row of ``bits``-bit coordinates) on the Hilbert curve.

    Skilling's method: undo the excess rotations from the coarsest bit down, then
    Gray-decode, and interleave the bits of the result.
    """
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        p = q - 1
        for i in range(n):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & p)
            x[0] ^= np.where(high, p, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        flip ^= np.where((x[n - 1] & q) != 0, q - 1, 0)
        q >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> bit & 1)
    return key


def curve_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Keys of vectors on one of the shifted curves; only directions count."""
    random = np.random.default_rng(1000 + curve)
    directions = random.standard_normal((vectors.shape[1], DIRECTIONS))
    shift = random.random(DIRECTIONS)
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    # Projections of a unit vector rarely leave -4 to 4; the shift moves the cell borders.
    at = (np.clip(vectors / lengths @ directions, -4, 4) + 4) / 8
    return hilbert_keys(((at + shift) / 2 * (1 << BITS)).astype(np.int64), BITS)


def usable(vector: Column) -> Column:
    """Whether a vector takes part: no NULL or non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest scores, ties to the smaller id."""
    if len(scores) > k:
        cut = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= cut)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))][:k]


def _score_batches(k: int):
    """Rank one block's vectors that reach each query's floor, for a batch of queries."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for q_ids, q_vectors, floors, ids, vectors in zip(
                batch["q_ids"], batch["q_vectors"], batch["floors"], batch["ids"], batch["vectors"]
            ):
                if q_ids is None or ids is None:
                    continue
                q_ids, ids = np.frombuffer(q_ids, "<i8"), np.frombuffer(ids, "<i8")
                q = np.frombuffer(q_vectors, "<f8").reshape(len(q_ids), -1)
                x = np.frombuffer(vectors, "<f8").reshape(len(ids), -1)
                floor = np.full(len(q_ids), -np.inf) if floors is None else np.frombuffer(floors, "<f8")
                found = []
                for start in range(0, len(q_ids), 256):
                    scores = q[start : start + 256] @ x.T
                    for q_id, q_vector, least, row in zip(q_ids[start:], q[start:], floor[start:], scores):
                        row = np.where(ids == q_id, -np.inf, row)
                        # The fast product picks a few more than k; the exact sums rank them.
                        near = _best(ids, row, k + 4)
                        near = near[row[near] > -np.inf]
                        exact = (x[near] * q_vector).sum(axis=1)
                        order = _best(ids[near], exact, k)
                        order = order[exact[order] >= least]
                        found.append((np.full(len(order), q_id), ids[near][order], exact[order]))
                if found:
                    a, b, c = map(np.concatenate, zip(*found))
                    yield pd.DataFrame({"query_id": a, "vec_id": b, "score": c})

    return score


def _packed(df: DataFrame, keys: list[str], ids: str, vectors: str) -> DataFrame:
    """One row per group with all its ids and vectors as binary values."""
    row_schema = ", ".join(f"{k} long" for k in keys)

    def pack(_, group: pd.DataFrame) -> pd.DataFrame:
        first = {k: [group[k].iloc[0]] for k in keys}
        packed = {ids: [group["vec_id"].to_numpy("<i8").tobytes()], vectors: [b"".join(group["vector"])]}
        return pd.DataFrame({**first, **packed})

    return df.groupBy(*keys).applyInPandas(
        lambda key, g: pack(key, g), f"{row_schema}, {ids} binary, {vectors} binary"
    )


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    ``vectors`` needs ``vec_id`` (unique) and ``embedding``; ``is_query`` marks the
    queries among them. Returns ``query_id, rank, vec_id, score``, nearest first,
    ties to the smaller id; a query never finds itself. NULL, zero and non-finite
    vectors take no part, nor do vectors whose length differs from most; with fewer
    than ``k`` others, all are returned, and an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    good = vectors.where(usable(F.col("embedding"))).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    sizes = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    total = sizes["count"]
    n_blocks = max(1, -(-total // BLOCK_ROWS))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.stack(batch["embedding"].to_numpy()).astype("<f8")
                for curve in range(CURVES):
                    yield pd.DataFrame(
                        {
                            "curve": curve,
                            "key": curve_keys(x, curve),
                            "vec_id": batch["vec_id"],
                            "asks": batch["asks"],
                            "vector": [v.tobytes() for v in x],
                        }
                    )

    placed = good.where(F.size("embedding") == sizes["n"]).mapInPandas(
        place, "curve long, key long, vec_id long, asks boolean, vector binary"
    )
    # Every curve orders the same vectors, so a place on it follows from the place in all.
    ordered = with_position(placed, [F.col("curve"), F.col("key"), F.col("vec_id")], partitions=CURVES * n_blocks)
    place_on_curve = F.col("position") - 1 - F.col("curve") * total
    blocks = ordered.withColumn("block", F.floor(place_on_curve / BLOCK_ROWS)).drop("position")
    packed = stored(_packed(blocks, ["curve", "block"], "ids", "vectors"), "packed-blocks")
    asking = blocks.where("asks").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, n_blocks // 64))))
    by_block = _packed(asking, ["curve", "block", "part"], "q_ids", "q_vectors")

    # 1. The window: the query's own block and its neighbours on each curve.
    window = by_block.withColumn("step", F.explode(F.array(*map(F.lit, (-1, 0, 1))))).withColumn(
        "block", F.col("block") + F.col("step")
    )
    found_schema = "query_id long, vec_id long, score double"
    near = window.join(packed, ["curve", "block"]).select(
        "q_ids", "q_vectors", F.lit(None).cast("binary").alias("floors"), "ids", "vectors"
    ).mapInPandas(_score_batches(k), found_schema)
    near = stored(_top(near.distinct(), k), "curve-windows")

    # 2. The blocks beyond the windows that may still hold something above the floor.
    floors = near.groupBy("query_id").agg(
        F.when(F.count("*") >= k, F.min("score")).otherwise(F.lit(float("-inf"))).alias("floor")
    )

    def bounds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for block, ids, values in zip(batch["block"], batch["ids"], batch["vectors"]):
                x = np.frombuffer(values, "<f8").reshape(len(ids) // 8, -1)
                centre = x.mean(axis=0)
                rows.append((block, centre.tobytes(), float(np.linalg.norm(x - centre, axis=1).max())))
            yield pd.DataFrame(rows, columns=["block", "centre", "radius"])

    first_curve = packed.where("curve = 0")
    centres = first_curve.mapInPandas(bounds, "block long, centre binary, radius double")
    # One row for each block of BLOCK_ROWS vectors, packed into a few binary values.
    table = centres.orderBy("block").toPandas()
    shared = spark.sparkContext.broadcast(
        (table["block"].to_numpy(), np.frombuffer(b"".join(table["centre"]), "<f8").reshape(len(table), -1), table["radius"].to_numpy())
    )

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, middle, radius = shared.value
        for batch in batches:
            for start in range(0, len(batch), QUERY_ROWS):
                part = batch.iloc[start : start + QUERY_ROWS]
                q = np.frombuffer(b"".join(part["vector"]), "<f8").reshape(len(part), -1)
                most = q @ middle.T + np.linalg.norm(q, axis=1)[:, None] * radius
                # A little slack, as the bound itself is rounded.
                may = most >= part["floor"].to_numpy()[:, None] - 1e-9 * (1 + np.abs(most))
                may &= ids != part["block"].to_numpy()[:, None]
                for j in np.flatnonzero(may.any(axis=0)):
                    hit = part[may[:, j]]
                    yield pd.DataFrame(
                        {
                            "block": [ids[j]],
                            "q_ids": [hit["vec_id"].to_numpy("<i8").tobytes()],
                            "q_vectors": [b"".join(hit["vector"])],
                            "floors": [hit["floor"].to_numpy("<f8").tobytes()],
                        }
                    )

    seekers = blocks.where("asks and curve = 0").join(
        floors.withColumnRenamed("query_id", "vec_id"), "vec_id", "left"
    ).select("vec_id", "vector", "block", F.coalesce("floor", F.lit(float("-inf"))).alias("floor"))
    more = (
        seekers.mapInPandas(visits, "block long, q_ids binary, q_vectors binary, floors binary")
        .join(first_curve, "block")
        .select("q_ids", "q_vectors", "floors", "ids", "vectors")
        .mapInPandas(_score_batches(k), found_schema)
    )
    return _top(near.select("query_id", "vec_id", "score").unionByName(more).distinct(), k)


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int"), "vec_id", "score")
