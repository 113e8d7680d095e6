"""Intermediate tables that outlive the executors that wrote them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from padron.session import work_dir

BATCH_BYTES = 8 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the cluster's shared folder and read it back.

    The copy lies below the folder that ``spark.checkpoint.dir`` names, in a
    folder of its own, so its lineage is cut and later steps read only the
    columns they need.  Zstandard makes copies of texts about a third smaller
    than Spark's usual compression.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bound_batches(spark: SparkSession) -> None:
    """Let Spark send texts to Python in batches of at most ``BATCH_BYTES``, so that long texts do not add up.

    This sets a property of the session, unless the application was started
    with a value of its own.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if not spark.sparkContext.getConf().contains(key):
        spark.conf.set(key, BATCH_BYTES)
