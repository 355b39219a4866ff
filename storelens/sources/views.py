"""A stored view that readers never see half-written.

The view is a folder of immutable *segments* (Parquet, partitioned by
``event_date``) and numbered *manifests*. Each manifest lists the segments
that make up one version of the view plus a fingerprint of the dimensions it
was built with. A build or refresh writes its segment first and its manifest
last; readers take the highest committed manifest, so they see either the
old or the new version, never a partial one.

A refresh adds one segment with only the new rows. After a reload of the
dimensions, :func:`replace_changed` adds the rows of the changed keys anew and
lists those keys; readers then skip the older rows of these keys. A full build
starts over with one segment.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.operators.joins import small_side
from storelens.sources import storage

MANIFESTS = "_manifests"
SEGMENTS = "segments"
KEYS = "keys"
CHANGES = "changes"
DIMENSIONS = "dimensions"
_MANIFEST = "version int, segments array<string>, fingerprint string, changes array<string>, schemas map<string,string>"


def dimension_fingerprint(*dims: DataFrame) -> str:
    """Order-independent fingerprint of dimension tables (row count and hash sum).

    The hash passes over NULLs, so each column's NULL flag is hashed as well.
    """
    parts = []
    for d in dims:
        row = d.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(_row_hash(d)), F.lit(0)).alias("h")).first()
        parts.append(f"{row['n']}:{row['h']}")
    return "|".join(parts)


def _row_hash(d: DataFrame):
    return F.xxhash64(*d.columns, *(F.col(c).isNull() for c in d.columns)).cast("decimal(38,0)")


def changed_keys(before: DataFrame, now: DataFrame, key: str) -> DataFrame:
    """Keys (``key``) whose rows differ between two loads of a dimension, repeated rows counted."""
    told = lambda d, name: d.groupBy(key).agg(F.struct(F.count(F.lit(1)), F.sum(_row_hash(d))).alias(name))
    both = told(before, "was").join(told(now.select(*before.columns), "is"), key, "full")
    return both.where(~F.col("was").eqNullSafe(F.col("is")) & F.col(key).isNotNull()).select(F.col(key).alias("key"))


def current_manifest(spark: SparkSession, root: str) -> dict | None:
    version = storage.committed_version(spark, f"{root}/{MANIFESTS}")
    if version is None:
        return None
    row = spark.read.schema(_MANIFEST).json(storage.version_path(f"{root}/{MANIFESTS}", version)).first()
    return {
        "version": version,
        "segments": list(row["segments"]),
        "fingerprint": row["fingerprint"],
        "changes": list(row["changes"] or []),
        "schemas": row["schemas"] or {},
    }


def _publish(
    spark: SparkSession, root: str, version: int, segments: list[str], fingerprint: str, changes: list[str],
    schemas: dict[str, str], switch: str | None,
):
    if switch is not None:
        storage.hide_until(spark, f"{root}/{MANIFESTS}", version, switch)
    spark.createDataFrame([(version, segments, fingerprint, changes, schemas)], _MANIFEST).coalesce(1).write.mode(
        "errorifexists"
    ).json(storage.version_path(f"{root}/{MANIFESTS}", version))


def _with_parts(df: DataFrame, segment: str) -> DataFrame:
    return df.withColumn("segment", F.lit(segment)).withColumn("event_date", F.to_date("timestamp"))


def _append(df: DataFrame, root: str, table: str, segment: str, by_day: bool = False) -> bool:
    """Append one segment of a table; True when it holds any row.

    Rows that lie together ``by_day`` already are written where they are.
    """
    rows = _with_parts(df, segment)
    (
        (rows if by_day else rows.hint("rebalance", "event_date"))
        .write.mode("append")
        .option("compression", "zstd")
        .partitionBy("segment", "event_date")
        .parquet(f"{root}/{table}")
    )
    return f"segment={segment}" in storage.list_names(df.sparkSession, f"{root}/{table}")


def _segments(spark: SparkSession, root: str, table: str, manifest: dict) -> DataFrame:
    """The rows of a version's segments, with the types they were written with."""
    schema = T.StructType.fromJson(json.loads(manifest["schemas"][table]))
    stored = {n.removeprefix("segment=") for n in storage.list_names(spark, f"{root}/{table}")}
    if stored.isdisjoint(manifest["segments"]):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/{table}").where(F.col("segment").isin(manifest["segments"]))


def _without_replaced(spark: SparkSession, root: str, rows: DataFrame, manifest: dict) -> DataFrame:
    """Leave out rows of keys that changed after the row's segment was written."""
    if not manifest["changes"]:
        return rows
    changes = spark.read.parquet(*[f"{root}/{CHANGES}/{c}" for c in manifest["changes"]])
    written = F.regexp_extract("segment", r"^s(\d+)-", 1).cast("int")
    for column in [r[0] for r in changes.select("dimension").distinct().collect() if r[0] in rows.columns]:
        latest = changes.where(F.col("dimension") == column).groupBy("key").agg(F.max("version").alias("changed"))
        latest = small_side(latest)
        rows = rows.join(latest, (F.col(column) == F.col("key")) & (written < F.col("changed")), "left_anti")
    return rows


def read_view(
    spark: SparkSession,
    root: str,
    columns: list[str],
    since_day: str | None = None,
    until_day: str | None = None,
) -> DataFrame:
    """The current version of the view (the highest committed manifest).

    ``since_day`` (inclusive) and ``until_day`` (exclusive), as
    ``yyyy-MM-dd``, prune the view's day partitions before any file is read.
    A version without rows gives an empty result of the same schema.
    """
    m = current_manifest(spark, root)
    if m is None:
        raise FileNotFoundError(f"no committed version of the view at {root}")
    rows = _segments(spark, root, SEGMENTS, m)
    if since_day is not None:
        rows = rows.where(F.col("event_date") >= F.lit(since_day).cast("date"))
    if until_day is not None:
        rows = rows.where(F.col("event_date") < F.lit(until_day).cast("date"))
    return _without_replaced(spark, root, rows, m).select(*columns)


def _write_version(spark, root, version, rows, keys, earlier, fingerprint, changes=(), switch=None, by_day=False) -> int:
    # A name of its own for each attempt: what a failed one left is never listed.
    segment = f"s{version}-{uuid.uuid4().hex[:12]}"
    wrote_rows = _append(rows, root, SEGMENTS, segment, by_day)
    wrote_keys = keys is not None and _append(keys, root, KEYS, segment)
    mine = [segment] if (wrote_rows or wrote_keys) else []
    if keys is None:
        schemas = current_manifest(spark, root)["schemas"]
    else:
        schemas = {SEGMENTS: _with_parts(rows, segment).schema.json(), KEYS: _with_parts(keys, segment).schema.json()}
    _publish(spark, root, version, [*earlier, *mine], fingerprint, list(changes), schemas, switch)
    return version


def build(
    spark: SparkSession, root: str, rows: DataFrame, keys: DataFrame, fingerprint: str, by_day: bool = False
) -> int:
    """Publish a full rebuild as a new version; returns the version number.

    ``by_day`` tells that each partition of ``rows`` holds few days.

    ``keys`` are the keys of every landed row the version covers, including
    rows the view itself drops, so a refresh can tell which rows are new.
    """
    version = storage.next_version(spark, f"{root}/{MANIFESTS}")
    return _write_version(spark, root, version, rows, keys, [], fingerprint, by_day=by_day)


def refresh(
    spark: SparkSession,
    root: str,
    new_rows: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
    full_rows: Callable[[], tuple[DataFrame, DataFrame]],
    fingerprint: str,
) -> int:
    """Add newly landed rows, or rebuild when the dimensions changed.

    ``new_rows(known_keys)`` gets the keys already covered and returns the
    (rows, keys) to add; ``full_rows()`` returns (rows, keys) for a rebuild.
    """
    m = current_manifest(spark, root)
    if m is None or m["fingerprint"] != fingerprint:
        return build(spark, root, *full_rows(), fingerprint)
    rows, keys = new_rows(_without_replaced(spark, root, _segments(spark, root, KEYS, m), m))
    version = storage.next_version(spark, f"{root}/{MANIFESTS}")
    return _write_version(spark, root, version, rows, keys, m["segments"], fingerprint, m["changes"])


def keep_dimensions(root: str, fingerprint: str, dims: dict[str, DataFrame]) -> None:
    """Store the dimensions (by key column) that versions with ``fingerprint`` are built with."""
    for key, d in dims.items():
        storage.publish(d, _kept(root, fingerprint, key))


def _kept(root: str, fingerprint: str, key: str) -> str:
    return f"{root}/{DIMENSIONS}/{''.join(c if c.isalnum() or c == '-' else '_' for c in fingerprint)}/{key}"


def kept_dimension(spark: SparkSession, root: str, fingerprint: str, key: str) -> DataFrame | None:
    return storage.newest(spark, _kept(root, fingerprint, key))


def replace_changed(
    spark: SparkSession, root: str, rows: DataFrame, changed: dict[str, DataFrame], fingerprint: str,
    keys: DataFrame | None = None, switch: str | None = None,
) -> int:
    """Publish a version in which ``rows`` stand for all rows of the ``changed`` keys.

    ``changed`` maps a key column of the view to its changed values (``key``). If landed
    sales themselves changed, ``keys`` are those of the changed ids. Readers see the version
    at once, or when the folder ``switch`` is written.
    """
    m = current_manifest(spark, root)
    version = storage.next_version(spark, f"{root}/{MANIFESTS}")
    name = f"c{version}-{uuid.uuid4().hex[:12]}"
    listed = None
    for column, values in changed.items():
        part = values.select(F.lit(column).alias("dimension"), "key", F.lit(version).alias("version"))
        listed = part if listed is None else listed.unionByName(part)
    listed.write.parquet(f"{root}/{CHANGES}/{name}")
    return _write_version(spark, root, version, rows, keys, m["segments"], fingerprint, [*m["changes"], name], switch)
