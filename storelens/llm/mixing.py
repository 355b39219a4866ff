"""Mix sources to target weights with a low-discrepancy schedule.

1. Each source gets a target number of words: its share of the total by weight,
   never above ``max_repeats`` times the words it has. What a full source can't
   take is shared out again by weight.
2. The documents of a source are put in a seeded random order and cut into
   blocks of equal length, ``block_words`` or a little less.
3. Golden-ratio points, mapped through the cumulative weights of the sources,
   name the source of each slot of the mix, so any stretch of the schedule
   holds the sources in proportion. The n-th slot of a source takes its n-th
   block, starting over after the last; the final slot takes what is missing.

Ranks and running totals are built in two steps (within small buckets, then
over bucket totals), so a source with a third of all rows is never ordered by
one task. Everything is a built-in DataFrame operation, and each random choice
is a hash of the row, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
BLOCK_WORDS = 2048
MAX_REPEATS = 3
ORDER_BUCKETS = 1024

# Slot k lies at frac(k * 2^-31 * GOLDEN); GOLDEN is the odd number nearest to
# 2^31 over the golden ratio. Integer arithmetic keeps late slots exact.
_GOLDEN = 1327217885
_PERIOD = 1 << 31
_CELLS = 4096
_CHUNK = 1 << 16
# Spare slots for each source, above the discrepancy of the golden-ratio points.
_SPARE = 32


def word_count(text) -> F.Column:
    """Number of words split at ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Sources in code point order, NULL last, take the weights in turn. With the
    sources sorted by the level at which they fill up, the first k are full; k
    is the largest for which the rest's common level reaches past the k-th.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    cap = F.col("source_size") * F.lit(float(max_repeats))
    total = F.sum(F.col("source_size").cast("double")).over(everything)
    level = (total - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("_weight").over(onward)
    return (
        sizes.withColumn("_weight", F.get(F.array(*map(F.lit, weights)), turn))
        .withColumn("_cap", cap)
        .withColumn("_full_at", F.col("_cap") / F.col("_weight"))
        .withColumn("_level", level)
        # The first source that isn't full has the highest such level, and it holds for all the rest.
        .withColumn("_rest", F.max(F.when(F.col("_level") < F.col("_full_at"), F.col("_level"))).over(everything))
        .withColumn("target", F.least("_cap", F.coalesce(F.col("_rest") * F.col("_weight"), F.col("_cap"))))
        .drop("_weight", "_cap", "_full_at", "_level", "_rest")
    )


def _in_shuffled_order(docs: DataFrame, buckets: int) -> DataFrame:
    """Add ``_start``: words of the source's documents before this one."""
    order = F.xxhash64("doc_id", F.lit("mix"))
    docs = docs.withColumn("_order", order).withColumn("_bucket", F.pmod("_order", F.lit(buckets)))
    totals = docs.groupBy("source", "_bucket").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("source").alias("_s"),
        F.col("_bucket").alias("_b"),
        F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_offset"),
    )
    inside = Window.partitionBy("source", "_bucket").orderBy("_order", "doc_id", "size")
    return (
        docs.withColumn("_row", F.row_number().over(inside))
        .withColumn("_in", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .join(offsets, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_bucket") == F.col("_b")))
        .withColumn("_start", F.col("_offset") + F.col("_in"))
        .drop("_s", "_b", "_offset", "_in", "_order")
    )


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as slots: ``slot, source, block, lap, words``.

    ``targets`` holds ``source, source_size, target``. ``words`` is the number
    of words the slot takes from the start of its block.
    """
    spark = targets.sparkSession
    blocks = F.ceil(F.col("source_size") / block_words)
    demand = targets.where("target > 0").withColumn("blocks", blocks).withColumn(
        "slots", F.ceil(F.col("target") * F.col("blocks") / F.col("source_size"))
    )
    running = Window.orderBy(F.col("source").asc_nulls_last())
    upto = F.sum(F.col("slots") + _SPARE).over(running)
    all_slots = F.sum(F.col("slots") + _SPARE).over(Window.partitionBy())
    shares = (
        demand.withColumn("n", all_slots)
        .withColumn("low", (upto - F.col("slots") - _SPARE) / F.col("n"))
        .withColumn("high", upto / F.col("n"))
    )
    # Each source's stretch of [0, 1) is listed by the cells it touches, so that
    # points find their source by an equality join.
    cells = shares.withColumn(
        "cell",
        F.explode(F.sequence(F.floor(F.col("low") * _CELLS), F.least(F.floor(F.col("high") * _CELLS), F.lit(_CELLS - 1)))),
    )
    count = shares.agg(F.coalesce(F.max("n"), F.lit(0))).first()[0]
    points = (
        spark.range(count)
        .withColumnRenamed("id", "slot")
        .withColumn("point", (F.col("slot") % _PERIOD * _GOLDEN % _PERIOD) / F.lit(float(_PERIOD)))
        .withColumn("cell", F.floor(F.col("point") * _CELLS))
    )
    hits = (
        points.join(cells, "cell")
        .where("point >= low and point < high")
        .withColumn("_chunk", F.floor(F.col("slot") / _CHUNK))
        .select("slot", "_chunk", "source", "source_size", "target", "blocks", "slots")
    )
    earlier = Window.partitionBy("source").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = hits.groupBy("source", "_chunk").count().select(
        F.col("source").alias("_s"), F.col("_chunk").alias("_c"), F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_offset")
    )
    rank = F.row_number().over(Window.partitionBy("source", "_chunk").orderBy("slot")) - 1 + F.col("_offset")
    block_start = lambda b: F.floor(b * F.col("source_size") / F.col("blocks"))
    return (
        hits.join(offsets, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_chunk") == F.col("_c")))
        .withColumn("_rank", rank)
        .where("_rank < slots")
        .withColumn("block", F.col("_rank") % F.col("blocks"))
        .withColumn("lap", F.floor(F.col("_rank") / F.col("blocks")))
        .withColumn("_left", F.round("target").cast("long") - F.col("lap") * F.col("source_size") - block_start(F.col("block")))
        .withColumn("words", F.greatest(F.lit(0), F.least("_left", block_start(F.col("block") + 1) - block_start(F.col("block")))))
        .select("slot", "source", "block", "lap", "words")
    )


def mix(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Words the mix takes from each document.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id, source, size, source_size, target,
    taken``. A document without words has size and taken 0. An empty table gives
    an empty result. Repeated rows count as documents of their own.
    """
    sized = docs.select("doc_id", "source", word_count("text").alias("size"))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    placed = _in_shuffled_order(sized, ORDER_BUCKETS)
    goals = targets.select(
        F.col("source").alias("_s"), "source_size", "target", F.ceil(F.col("source_size") / block_words).alias("_blocks")
    )
    first = F.col("_start") * F.col("_blocks") / F.col("source_size")
    last = (F.col("_start") + F.col("size")) * F.col("_blocks") / F.col("source_size")
    pieces = (
        placed.join(goals, F.col("source").eqNullSafe(F.col("_s")))
        .drop("_s")
        .withColumn(
            "block",
            F.explode_outer(
                F.when(
                    F.col("size") > 0,
                    F.sequence(
                        F.greatest(F.floor(first) - 1, F.lit(0)), F.least(F.floor(last) + 1, F.col("_blocks") - 1)
                    ),
                )
            ),
        )
        .withColumn("_from", F.floor(F.col("block") * F.col("source_size") / F.col("_blocks")))
    )
    # How often each block is taken up to a given word: laps differ only in the last one.
    taken = schedule(targets, block_words).groupBy("source", "block", "words").agg(F.count("*").alias("_times"))
    taken = taken.groupBy(F.col("source").alias("_s"), F.col("block").alias("_b")).agg(
        F.collect_list(F.struct("words", "_times")).alias("_takes")
    )
    overlap = lambda t: t["_times"] * F.greatest(
        F.lit(0),
        F.least(F.col("_from") + t["words"], F.col("_start") + F.col("size")) - F.greatest("_from", "_start"),
    )
    return (
        pieces.join(taken, F.col("source").eqNullSafe(F.col("_s")) & (F.col("block") == F.col("_b")), "left")
        .withColumn("taken", F.aggregate("_takes", F.lit(0).cast("long"), lambda a, t: a + overlap(t)))
        .groupBy("doc_id", "source", "size", "source_size", "target", "_bucket", "_row")
        .agg(F.coalesce(F.sum("taken"), F.lit(0)).cast("long").alias("taken"))
        .drop("_bucket", "_row")
    )


def repeat_rows(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The mix as documents: each row of ``docs`` as often as the mix takes it.

    Repeats are ``taken / size``, rounded to the nearest whole number.
    """
    times = mixed.where("size > 0").groupBy(F.col("doc_id").alias("_id")).agg(
        F.max(F.round(F.col("taken") / F.col("size")).cast("int")).alias("_times")
    )
    return (
        docs.join(times.where("_times > 0"), F.col("doc_id").eqNullSafe(F.col("_id")))
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_times"))))
        .select(*docs.columns)
    )
