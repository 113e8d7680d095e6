"""Reading the consolidation's input tables.

Every input is one Parquet dataset ``<base>/<name>.parquet``.  Reads are lazy,
so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POSTAL_AREAS = "postal_areas"
STATES = "states"
MUNICIPALITIES = "municipalities"
JURISDICTIONS = "jurisdictions"
JURISDICTION_SHAPES = "jurisdiction_shapes"
ADDRESS_POINTS = "address_points"
CSV_ADDRESS_LINES = "csv_address_lines"
OPEN_ADDRESSES = "open_addresses"
ARCHIVE_FILES = "archive_files"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


class Tables:
    """Lazy accessors for the tables below one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)


def append_layers(frames: list[DataFrame]) -> DataFrame:
    """Bag union of batches by column name; the first batch fixes the columns.

    Columns missing from a later batch become NULL and extra ones are
    dropped; duplicates are kept.
    """
    first = frames[0].columns
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return union.select(*first)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every text file below ``path`` as ``source_file, line_no, line`` (line numbers from 1).

    Each file is read whole by one task, so numbering needs no global order;
    a final line ending adds no empty line.
    """
    files = spark.read.option("recursiveFileLookup", True).text(path, wholetext=True)
    files = files.select(F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1).alias("source_file"), "value")
    lines = files.select("source_file", F.posexplode(F.split(F.regexp_replace("value", r"\n$", ""), "\n")).alias("pos", "line"))
    return lines.select("source_file", (F.col("pos") + 1).cast("long").alias("line_no"), "line")
