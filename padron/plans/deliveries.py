"""Bringing the stored address validation up to date with a new postal delivery.

Most areas of a delivery are as before.  The validation is stored by place, so
only the files near changed areas are searched, and only the addresses inside
one are located again.  All others keep their postcode; their state and
municipality follow from it by an ordinary join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..operators import addresses as A
from ..operators.spatial import area_hits
from ..session import point_table, store, work_dir
from ..sources.tables import Tables
from .addresses import CELL_SIZE_M, VALIDATION_COLUMNS, delivered_postal_areas, validated_addresses, write_clustered
from .postal import labelled_layer, repaired_inputs
from .postal_files import load_postal_shapefiles

VALIDATION_TABLE = "address_validation"
_FOUND = ["postcode_validado", "estado_name", "municipio_name", "flag_postcode_match"]
_PLACE = ["cell_x", "cell_y"]


def write_validation(validated: DataFrame, path: str) -> None:
    """Store validated addresses by place, and in ``path/cells`` the grid cells that each file holds."""
    write_clustered(validated, path)
    rows = validated.sparkSession.read.parquet(path + "/data")
    rows.select(F.col("_metadata.file_path").alias("file"), *_PLACE).distinct().write.mode("errorifexists").parquet(path + "/cells")


def outline(geom: str) -> Column:
    """The edges of a polygon column in one order and direction, however its rings are written."""
    ends = lambda e: (F.struct(e["x1"].alias("x"), e["y1"].alias("y")), F.struct(e["x2"].alias("x"), e["y2"].alias("y")))
    edge = lambda e: F.struct(F.least(*ends(e)).alias("a"), F.greatest(*ends(e)).alias("b"))
    return F.coalesce(F.array_sort(F.transform(G.geometry_edges(geom), edge)), F.array())


def changed_areas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Areas of either edition (``gid, cp, geom``) without one of equal postcode and edges in the other: ``edition, gid``."""
    before, after = (df.select("gid", "cp", outline("geom").alias("outline")) for df in (before, after))

    def only(left: DataFrame, right: DataFrame, edition: str) -> DataFrame:
        right = right.select(F.col("cp").alias("other_cp"), F.col("outline").alias("other_outline"))
        same = F.col("cp").eqNullSafe(F.col("other_cp")) & (F.col("outline") == F.col("other_outline"))
        return left.join(right, same, "left_anti").select(F.lit(edition).alias("edition"), "gid")

    return only(before, after, "before").unionByName(only(after, before, "after"))


def files_near(spark: SparkSession, path: str, areas: DataFrame) -> tuple[list[str], list[str]]:
    """The files of a stored validation that share a grid cell with the box of an area, and the other files."""
    cell = lambda end: F.floor(F.col(f"e.{end}") / CELL_SIZE_M).cast("long")
    boxes = areas.select(G.envelope("geom").alias("e")).where("e IS NOT NULL")
    cells = boxes.select("e", F.explode(F.sequence(cell("xmin"), cell("xmax"))).alias("cell_x")).select("cell_x", F.explode(F.sequence(cell("ymin"), cell("ymax"))).alias("cell_y")).distinct()
    held = spark.read.parquet(path + "/cells")
    near = {r.file for r in held.join(cells, _PLACE, "left_semi").select("file").distinct().collect()}
    return sorted(near), sorted({r.file for r in held.select("file").distinct().collect()} - near)


def update_validation(spark: SparkSession, stored: str, out: str, changed: DataFrame, labelled: DataFrame) -> DataFrame:
    """Write to ``out`` the validation stored in ``stored``, as if made with the areas ``labelled``; returns its rows.

    ``changed`` holds the valid shapes of the areas that only one edition has
    (``edition, gid, geom``).  ``area_changed`` tells which addresses lie in one;
    these alone are located again.  ``labelled`` names state and municipality by
    postcode, so all rows of a postcode carry the same names.
    """
    schema = spark.read.parquet(stored + "/data").schema
    read = lambda files: (spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)).drop("area_changed", *_PLACE)
    near, far = map(read, files_near(spark, stored, changed))
    areas = changed.select("edition", F.col("gid").alias("area_gid"), "geom")
    near = store(area_hits(near, areas, "gid", "geom", ["edition", "area_gid"]).withColumn("area_changed", F.size("hits") > 0).drop("hits"), "near_changed_areas")

    again = A.validate(near.where("area_changed").drop(*_FOUND), labelled)
    names = labelled.where("cp IS NOT NULL").select(F.col("cp").alias("postcode_validado"), "estado_name", "municipio_name").dropDuplicates(["postcode_validado"])
    kept = near.where("NOT area_changed").unionByName(far.withColumn("area_changed", F.lit(False)))
    kept = kept.drop("estado_name", "municipio_name").join(names, "postcode_validado", "left")
    write_validation(again.unionByName(kept), out)
    return spark.read.parquet(out + "/data").drop(*_PLACE)


def apply_postal_delivery(spark: SparkSession, base: str) -> DataFrame:
    """Update the stored validation with the new postal delivery and let its table name stand for the result."""
    stored, out = (work_dir(spark, VALIDATION_TABLE) for _ in range(2))
    write_validation(validated_addresses(spark, base), stored)
    shapes = {"before": repaired_inputs(spark, base)[0], "after": delivered_postal_areas(spark, base)}
    changed = changed_areas(Tables(spark, base).postal_areas, load_postal_shapefiles(spark, base))
    both = [df.select(F.lit(edition).alias("edition"), "gid", "geom") for edition, df in shapes.items()]
    changed = store(both[0].unionByName(both[1]).join(changed, ["edition", "gid"], "left_semi"), "changed_areas")
    labelled = store(labelled_layer(spark, base, shapes["after"]), "delivered_labelled")
    updated = update_validation(spark, stored, out, changed, labelled)
    point_table(spark, VALIDATION_TABLE, out + "/data")
    return updated.select(*VALIDATION_COLUMNS, "area_changed")
