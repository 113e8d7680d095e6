"""Session helpers: shared work folders and tuning defaults."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and outputs below it so that a lost
    executor never takes data with it.  Raises when the session names none:
    a machine-local temporary folder is not a safe default on a cluster.
    """
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job below the checkpoint root."""
    return f"{checkpoint_root(spark)}/padron/{name}-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to a fresh folder below the checkpoint root and read it back."""
    path = work_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def conf_int(spark: SparkSession, key: str, default: int) -> int:
    value = spark.conf.get(key, None)
    return int(value) if value not in (None, "") else default


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` and let the catalog table ``name`` stand for it instead of for any earlier data.

    The new data is complete before the name moves; what the name stood for
    is left where it is.
    """
    path = work_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return point_table(df.sparkSession, name, path)


def point_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Let the catalog table ``name`` stand for the Parquet files in ``path``; earlier files stay where they are."""
    schema = spark.read.parquet(path).schema
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    return spark.catalog.createTable(name, path, source="parquet", schema=schema)


_STORED: dict[tuple, str] = {}


def fingerprint(spark: SparkSession, paths: list[str]) -> tuple:
    """Path, modification time and size of every input file, from the file system."""
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    marks = []
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            marks.append((p, None))
            continue
        it = fs.listFiles(path, True)
        while it.hasNext():
            st = it.next()
            marks.append((st.getPath().toString(), st.getModificationTime(), st.getLen()))
    return tuple(sorted(marks, key=str))


def stored_once(spark: SparkSession, name: str, inputs: list[str], build):
    """Build and store a derived table once per session and set of unchanged inputs.

    Later jobs of the same session that need the same table (for example the
    labelled postal layer behind every address report) read the stored copy
    instead of recomputing it, as long as no input file has changed since.
    """
    key = (spark.sparkContext.applicationId, name, fingerprint(spark, inputs))
    path = _STORED.get(key)
    if path is not None:
        jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
        if jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath):
            return spark.read.parquet(path)
    path = work_dir(spark, name)
    build().write.mode("errorifexists").parquet(path)
    _STORED[key] = path
    return spark.read.parquet(path)
