"""Landing the raw NDJSON feed: quarantine bad lines, parse, land by day.

The stream carries raw lines with their file and line number. Each
micro-batch sets aside the lines that break the feed's declared schema (with
a reason) and lands every non-blank line, read permissively with the
declared schema, through the usual landing writer. The number of lines of each
arrival unit is kept beside the table, so that every line can be accounted for.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.functions.columns import arrival_folder
from storelens.operators import quality
from storelens.schemas import Fact
from storelens.sources import storage
from storelens.sources.files import parse_lines
from storelens.streaming import topic
from storelens.streaming.landing import LandingTable, land_batch, late_rows, start_landing, stored_rows

LINES = "_lines"

LINE_RECORD = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("feed", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)


def line_stream(spark: SparkSession, path: str, fmt: str = "parquet", max_files: int | None = None):
    """Tail a folder of raw line records (file, line number, feed, text)."""
    reader = spark.readStream.format(fmt).schema(LINE_RECORD)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(path)


def text_lines(spark: SparkSession, path: str, fact: Fact, max_files: int | None = None) -> DataFrame:
    """Tail the NDJSON files of one feed, in subfolders too, as raw lines with their file."""
    reader = spark.readStream.option("recursiveFileLookup", "true").option("lineSep", "\n")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.text(path).select(
        topic.file_in_feed(path).alias("source_file"), F.lit(fact.name).alias("feed"), F.col("value").alias("line")
    )


def feed_rows(lines: DataFrame, table: LandingTable) -> DataFrame:
    """Typed fact rows of one feed's lines, with the arrival unit."""
    mine = lines.where(F.col("feed") == table.fact.name).drop("feed")
    return parse_lines(mine, table.fact.file_schema).withColumn(
        table.unit, arrival_folder("source_file")
    )


def _replace_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def land_feed_batch(batch: DataFrame, batch_id: int, table: LandingTable, quarantine: str) -> None:
    """Quarantine bad lines of one micro-batch, count its lines, then land its rows."""
    lines = batch.where(F.col("feed") == table.fact.name).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _replace_batch(quality.line_problem(lines).where("reason is not null"), quarantine, batch_id)
        rows = feed_rows(lines, table)
        with_id = rows.where(F.col(table.fact.id_col).isNotNull()).groupBy(table.unit).agg(F.count("*").alias("with_id"))
        counts = lines.groupBy(arrival_folder("source_file").alias(table.unit)).agg(F.count("*").alias("lines"))
        _replace_batch(counts.join(with_id, table.unit, "left"), f"{table.path}/{LINES}", batch_id)
        land_batch(rows, batch_id, table)
    finally:
        lines.unpersist()


def line_outcomes(spark: SparkSession, table: LandingTable) -> DataFrame:
    """What became of the lines of each arrival unit: every line has one outcome.

    ``no_id`` lines hold no record with an id; of the others, ``late`` ones were dropped by
    the watermark, ``duplicate`` ones had landed before and the rest ``landed``. Late rows
    that were recovered afterwards still count as late.
    """
    unit = table.unit
    schema = f"{unit} string, lines long, with_id long"
    if not storage.exists(spark, f"{table.path}/{LINES}"):
        return spark.createDataFrame([], f"{unit} string, lines long, no_id long, late long, duplicate long, landed long")
    counts = spark.read.schema(schema).parquet(f"{table.path}/{LINES}").select(unit, "lines", "with_id")
    none = F.lit(0).cast("long")
    parts = counts.select(unit, "lines", F.coalesce("with_id", none).alias("with_id"), none.alias("late"), none.alias("landed"))
    late = late_rows(spark, table).groupBy(unit).agg(F.count("*").alias("late"))
    parts = parts.unionByName(late.select(unit, none.alias("lines"), none.alias("with_id"), "late", none.alias("landed")))
    rows = stored_rows(spark, table)
    if rows is not None:
        landed = rows.where("batch_id >= 0").groupBy(unit).agg(F.count("*").alias("landed"))
        parts = parts.unionByName(landed.select(unit, none.alias("lines"), none.alias("with_id"), none.alias("late"), "landed"))
    total = parts.groupBy(unit).agg(*[F.sum(c).alias(c) for c in ("lines", "with_id", "late", "landed")])
    return total.select(
        unit, "lines", (F.col("lines") - F.col("with_id")).alias("no_id"), "late",
        (F.col("with_id") - F.col("late") - F.col("landed")).alias("duplicate"), "landed",
    )


def start_feed_landing(lines: DataFrame, table: LandingTable, quarantine: str, **kwargs):
    """Start landing a raw line stream; returns the ``StreamingQuery``."""
    return start_landing(
        lines,
        table,
        writer=lambda df, batch_id: land_feed_batch(df, batch_id, table, quarantine),
        **kwargs,
    )
