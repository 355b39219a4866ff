"""Batch sources and sinks: NDJSON, day-partitioned facts, tables.

Formats and locations are arguments; Parquet and newline-delimited JSON are
the defaults. Writers sort rows by product within each day so readers can
skip row groups on ``product_id``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.functions import json_lines as J


# -- newline-delimited JSON ---------------------------------------------------

def read_ndjson_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read NDJSON files with a declared schema; a malformed line fails the read."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def read_ndjson_inferred(spark: SparkSession, path: str, order: list[str]) -> DataFrame:
    """Read NDJSON with inferred types, declared columns first in declared order.

    Declared columns missing from every line come back as NULL strings;
    undeclared ones follow, sorted by name.
    """
    df = spark.read.json(path)
    present = set(df.columns)
    declared = [F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in order]
    rest = sorted(c for c in df.columns if c not in order)
    return df.select(*declared, *rest)


def write_ndjson(df: DataFrame, path: str) -> None:
    """One JSON object per line, NULL fields written as ``null``, non-ASCII kept; replaces ``path``."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def parse_lines(lines: DataFrame, schema: T.StructType, line: str = "line") -> DataFrame:
    """Typed rows from raw NDJSON lines, keeping the other columns.

    Blank lines give no row. A line that is not a JSON object gives NULL in
    every declared field; a value of the wrong JSON kind is NULL and the rest
    of the row stays; undeclared fields are ignored.
    """
    keep = [c for c in lines.columns if c != line]
    parsed = lines.where(~J.is_blank(line)).withColumn("_v", J.parse_line(line))
    return parsed.select(*keep, *J.typed_fields(F.col("_v"), F.col(line), schema))


def load_line_files_strict(
    lines: DataFrame, schema: T.StructType, file_col: str = "source_file", line: str = "line"
) -> tuple[DataFrame, DataFrame]:
    """Load whole files of NDJSON lines strictly: (accepted rows, rejected files).

    A file is rejected whole when any non-blank line is not a JSON object
    whose declared fields are absent, null or of their kind. Rejected files
    are reported with their first bad line number.
    """
    nonblank = lines.where(~J.is_blank(line)).withColumn("_v", J.parse_line(line))
    v, text = F.col("_v"), F.col(line)
    ok = J.is_object(v, text) & ~J.first_bad_field_kind(v, schema)
    checked = nonblank.withColumn("_ok", ok)
    rejected = (
        checked.where(~F.col("_ok"))
        .groupBy(file_col)
        .agg(F.min("line_no").alias("first_bad_line"))
    )
    keep = [c for c in lines.columns if c != line]
    accepted = checked.join(rejected.select(file_col), file_col, "left_anti").select(
        *keep, *J.typed_fields(v, text, schema)
    )
    return accepted, rejected


# -- facts and tables -----------------------------------------------------------

def write_day_partitioned(
    df: DataFrame, path: str, mode: str = "append", extra_partitions: tuple[str, ...] = ()
) -> None:
    """Write facts partitioned by ``event_date``, rows ordered by product within each day.

    Rows are range-partitioned on (day, product, id) so one large day spreads
    over many tasks; each output file is sorted by product.
    """
    parts = ["event_date", *extra_partitions]
    sort_cols = [*parts, "product_id"]
    tie = [c for c in ("transaction_id", "inventory_id") if c in df.columns]
    (
        df.repartitionByRange(*parts, "product_id", *tie)
        .sortWithinPartitions(*sort_cols)
        .write.mode(mode)
        .partitionBy(*parts)
        .parquet(path)
    )


def check_schema(df: DataFrame, schema: T.StructType) -> None:
    """Raise before anything is written if a declared column is absent or of another type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    for f in schema.fields:
        if f.name not in actual:
            raise TypeError(f"column {f.name} is missing")
        if actual[f.name] != f.dataType:
            raise TypeError(
                f"column {f.name} is {actual[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )


def overwrite_table(
    spark: SparkSession,
    df: DataFrame,
    schema: T.StructType,
    database: str,
    table: str,
    location: str | None = None,
) -> str:
    """Replace a table whole with rows of the declared schema; returns its name.

    The namespace is created if absent. A type mismatch raises before the old
    table is touched. Each load writes a folder of its own and the table then
    moves to it in one step, so whoever still reads the load before keeps its files.
    """
    check_schema(df, schema)
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    name = f"{database}.{table}"
    base = spark.catalog.getDatabase(database).locationUri.rstrip("/")
    path = f"{base}/{table}/load-{uuid.uuid4().hex[:12]}"
    df.select(*schema.names).write.parquet(path)
    if spark.catalog.tableExists(name):
        if [(f.name, f.dataType) for f in spark.table(name).schema] == [(f.name, f.dataType) for f in schema]:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
            return name
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path, "parquet", schema)
    return name


def materialize(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Store a query result, rebuilt in full on each run."""
    df.write.mode("overwrite").format(fmt).save(path)
