"""Append-only outputs with commit markers.

Restartable jobs (resumed loads, micro-batches replayed after a failure)
must not add rows twice, and they must not delete what an earlier run wrote.
Each attempt therefore writes a new folder ``<root>/<key>/attempt=<id>``
and, only when that write has finished, a small marker row under
``<root>/_committed``.  Readers take exactly one committed attempt per key;
unfinished attempts are never read, so nothing has to be removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def write_attempt(df: DataFrame, root: str, key: str) -> str:
    """Write ``df`` as a new attempt of ``key`` and commit it; returns the attempt folder."""
    spark = df.sparkSession
    attempt = uuid.uuid4().hex
    path = f"{root}/{key}/attempt={attempt}"
    df.write.mode("errorifexists").parquet(path)
    marker = spark.createDataFrame([(key, attempt, path)], "key string, attempt string, path string")
    marker.coalesce(1).write.mode("errorifexists").parquet(f"{root}/_committed/{key}-{attempt}")
    return path


def committed(spark: SparkSession, root: str) -> DataFrame | None:
    """One committed attempt per key (the smallest attempt id): ``key, attempt, path``."""
    if not _exists(spark, f"{root}/_committed"):
        return None
    marks = spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/_committed")
    return marks.groupBy("key").agg(F.min_by(F.struct("attempt", "path"), F.col("attempt")).alias("m")).select(
        "key", "m.attempt", "m.path")


def read_committed(spark: SparkSession, root: str, keys: list[str] | None = None) -> DataFrame | None:
    """Rows of the committed attempts (optionally of some keys).

    Keys are ``name=value`` folder names, so they come back as partition
    columns, together with ``attempt``.  The list of attempt folders is
    metadata (one row per batch or file) and is collected to name the
    folders to read in one scan.
    """
    marks = committed(spark, root)
    if marks is None:
        return None
    if keys is not None:
        marks = marks.where(F.col("key").isin(keys))
    paths = [r["path"] for r in marks.select("path").collect()]
    if not paths:
        return None
    return spark.read.option("basePath", root).parquet(*paths)


def committed_keys(spark: SparkSession, root: str) -> list[str]:
    marks = committed(spark, root)
    return [] if marks is None else sorted(r["key"] for r in marks.select("key").collect())
