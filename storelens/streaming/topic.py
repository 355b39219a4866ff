"""Fact topics: publishing envelopes from a file stream, and subscribing to them.

A topic is any streaming format Spark can write and read; the default is a
Parquet folder, whose file sink commits each micro-batch exactly once through
its own log, so a restart publishes each input file once. Messages carry the
envelope plus ``topic``, ``publish_time`` and ``origin`` (the file the record
came from), which downstream landing uses as its arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.operators import envelope
from storelens.schemas import ENVELOPE, Fact

PUBLISHED = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("origin", T.StringType()),
        *ENVELOPE.fields,
    ]
)


def fact_file_stream(
    spark: SparkSession,
    path: str,
    fact: Fact,
    fmt: str = "parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Tail a folder of fact files as a stream.

    Rows carry ``source_file``: for ``json`` the file's own path, else a field in it.
    """
    if fmt == "json":
        return ndjson_stream(spark, path, fact.file_schema, max_files)
    schema = T.StructType([*fact.file_schema.fields, T.StructField("source_file", T.StringType())])
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(path)


def ndjson_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None
) -> DataFrame:
    """Tail NDJSON files, in subfolders too, with a declared schema; bad values become NULL.

    Adds ``source_file``, the path of each row's file from the feed's folder on, such as
    ``transactions/2024-01-31/05/sales.json`` for the folder ``.../transactions``.
    """
    reader = spark.readStream.schema(schema).option("mode", "PERMISSIVE").option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.json(path).withColumn("source_file", file_in_feed(path))


def file_in_feed(path: str) -> Column:
    """Path of a row's file from the folder ``path`` on, that folder's name included."""
    root = path.split("://")[-1].removeprefix("file:").rstrip("/")
    # Stored paths have some characters in their %xx form; a plus sign stands for itself.
    file = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.concat(F.lit(root.rsplit("/", 1)[-1] + "/"), F.substring_index(file, f"{root}/", -1))


def publish(
    stream: DataFrame,
    fact: Fact,
    topic_path: str,
    checkpoint: str,
    fmt: str = "parquet",
    available_now: bool = True,
    options: dict[str, str] | None = None,
):
    """Encode each row as an envelope and append it to the fact's topic."""
    # Envelopes hold each field twice, as text and as attribute, which zstd stores in far less space.
    options = ({"compression": "zstd"} if fmt == "parquet" else {}) | (options or {})
    msgs = envelope.encode(stream, fact, keep=("source_file",)).select(
        F.lit(fact.name).alias("topic"),
        F.current_timestamp().alias("publish_time"),
        F.col("source_file").alias("origin"),
        *ENVELOPE.names,
    )
    w = (
        msgs.writeStream.format(fmt)
        .options(**options)
        .option("path", topic_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def subscribe(
    spark: SparkSession,
    topic_path: str,
    schema: T.StructType = PUBLISHED,
    fmt: str = "parquet",
    max_files: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a topic's messages as a stream."""
    reader = spark.readStream.format(fmt).schema(schema).options(**(options or {}))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(topic_path)


def decoded(messages: DataFrame, fact: Fact, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed fact rows from a message stream of one topic."""
    return envelope.decode(messages.where(F.col("topic") == fact.name), fact, keep)
