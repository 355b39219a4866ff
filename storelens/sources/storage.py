"""Small file-system helpers over the cluster's Hadoop FileSystem.

Work on any URI the session can reach (local, HDFS, object stores). Nothing
here deletes data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a one-line marker file as a committed Spark output folder."""
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode(
        "errorifexists"
    ).text(path)


def read_text(spark: SparkSession, path: str) -> str | None:
    if not is_committed(spark, path):
        return None
    rows = spark.read.text(path).limit(1).collect()
    return rows[0][0] if rows else None


# -- versions: whole copies of a small table, of which readers take the newest --------

SWITCHES = "_switches"


def version_path(path: str, version: int) -> str:
    return f"{path}/v-{version:08d}"


def committed_version(spark: SparkSession, path: str) -> int | None:
    """Number of the newest version under ``path`` that readers may see."""
    for name in reversed(list_names(spark, path)):
        if name.startswith("v-") and is_committed(spark, f"{path}/{name}"):
            switch = f"{path}/{SWITCHES}/{name}"
            if not exists(spark, switch) or is_committed(spark, read_text(spark, switch) or switch):
                return int(name[2:])
    return None


def hide_until(spark: SparkSession, path: str, version: int, switch: str) -> None:
    """Hide a version that is yet to be written until a Spark write to ``switch`` has finished.

    Versions of several tables with the same switch so appear in one step.
    """
    write_text(spark, version_path(f"{path}/{SWITCHES}", version), switch)


def next_version(spark: SparkSession, path: str) -> int:
    """A number above all in use, those of failed writes too."""
    names = list_names(spark, path) + list_names(spark, f"{path}/{SWITCHES}")
    return 1 + max([int(n[2:]) for n in names if n.startswith("v-")], default=0)


def publish(df: DataFrame, path: str, switch: str | None = None) -> int:
    """Write ``df`` as the next version; readers see it whole or not at all.

    With ``switch`` they see it once that folder is written, see :func:`hide_until`.
    """
    version = next_version(df.sparkSession, path)
    if switch is not None:
        hide_until(df.sparkSession, path, version, switch)
    df.write.mode("errorifexists").parquet(version_path(path, version))
    return version


def newest(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest version under ``path``, or None before the first."""
    version = committed_version(spark, path)
    return None if version is None else spark.read.parquet(version_path(path, version))
