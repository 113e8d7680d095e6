"""Loading of postal polygons from a delivery of shapefiles."""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.geometry import MULTIPOLYGON
from ..session import work_dir
from ..sources.shapefile import ShapefileError, decode_set, read_polygons
from ..sources.tables import read_table

_POINT = pa.struct([("x", pa.float64()), ("y", pa.float64())])
_DECODED = pa.schema([
    ("path", pa.string()), ("record_no", pa.int64()), ("attributes", pa.map_(pa.string(), pa.string())),
    ("geom", pa.list_(pa.list_(pa.list_(_POINT)))), ("fields", pa.list_(pa.string())), ("n_rows", pa.int64()), ("error", pa.string()),
])
DECODED = f"path string, record_no long, attributes map<string,string>, geom {MULTIPOLYGON.simpleString()}, fields array<string>, n_rows long, error string"
_ROWS = 2000


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of each set, and a row with its fields and row count, or with the error that keeps it out."""
    for batch in batches:
        for row in batch.to_pylist():
            summary = dict.fromkeys(_DECODED.names) | {"path": row["path"]}
            try:
                fields, records = decode_set(row["shp"], row["dbf"], row["cpg"], read_polygons)
            except (ShapefileError, struct.error, ValueError, IndexError) as exc:
                yield pa.RecordBatch.from_pylist([summary | {"error": str(exc)}], schema=_DECODED)
                continue
            for i in range(0, len(records), _ROWS):
                yield pa.RecordBatch.from_pylist([
                    summary | {"record_no": no, "attributes": list(values.items()),
                               "geom": parts and [[[{"x": x, "y": y} for x, y in ring.tolist()] for ring in part] for part in parts]}
                    for no, values, parts in records[i:i + _ROWS]], schema=_DECODED)
            yield pa.RecordBatch.from_pylist([summary | {"fields": fields, "n_rows": len(records)}], schema=_DECODED)


def decoded_polygon_sets(files: DataFrame) -> DataFrame:
    """Decode every set of a file listing (``path, content``): a ``.shp`` and the files of equal path before the extension."""
    named = files.select("path", "content", F.regexp_replace("path", r"\.[^./]*$", "").alias("base"), F.lower(F.regexp_extract("path", r"\.([^./]*)$", 1)).alias("ext"))
    kind = lambda ext: named.where(F.col("ext") == ext)
    others = [kind(ext).groupBy("base").agg(F.max_by("content", "path").alias(ext)) for ext in ("dbf", "cpg")]
    sets = kind("shp").withColumnRenamed("content", "shp").join(others[0], "base", "left").join(others[1], "base", "left")
    return sets.select("path", "shp", "dbf", "cpg").repartition("path").mapInArrow(_decode, DECODED)


def load_postal_files(files: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Load a delivery into one stored table with the columns of its first readable set; returns (table, report).

    Sets follow each other by path and records by their number, which gives
    ``gid``.  A set with a truncated ``.shp``, a missing or unreadable ``.dbf``
    or differing record counts is left out whole and reported.
    """
    spark = files.sparkSession
    decoded_polygon_sets(files).write.parquet(out + "/decoded")
    decoded = spark.read.parquet(out + "/decoded")
    report = decoded.where("record_no is null").select("path", F.when(F.col("error").isNull(), "loaded").otherwise("failed").alias("status"), "n_rows", "error", "fields")
    report.write.parquet(out + "/report")
    report = spark.read.parquet(out + "/report")
    loaded = report.where("status = 'loaded'")
    first = loaded.orderBy("path").select("fields").first()
    fields = F.array(*(F.lit(f) for f in (first.fields if first else []))).cast("array<string>")
    earlier = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    offsets = loaded.select("path", F.coalesce(F.sum("n_rows").over(earlier), F.lit(0)).alias("before"))
    values = F.map_from_arrays(fields, F.transform(fields, lambda f: F.col("attributes")[f]))
    rows = decoded.where("record_no is not null").join(offsets, "path").select(
        (F.col("before") + F.col("record_no")).alias("gid"), F.col("attributes")["cp"].alias("cp") if first and "cp" in first.fields else F.lit(None).cast("string").alias("cp"),
        F.regexp_extract("path", r"([^/]*)$", 1).alias("source_file"), F.col("geom").alias("geom", metadata={"srid": 6362}), values.alias("attributes"))
    rows.write.parquet(out + "/table")
    return spark.read.parquet(out + "/table"), report.drop("fields")


def load_postal_shapefiles(spark: SparkSession, base: str) -> DataFrame:
    """Load the postal polygon delivery in the layout of the postal layer, with all attributes of its first file."""
    table, _ = load_postal_files(read_table(spark, base, "postal_files"), work_dir(spark, "postal_files"))
    return table
