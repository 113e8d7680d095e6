"""Jobs over the administrative hierarchy (an adjacency list ``osm_id -> parent_id``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.labeling import state_level
from ..session import store, work_dir
from ..sources.tables import JURISDICTION_SHAPES, JURISDICTIONS, Tables, table_path


# Expected results as DuckDB SQL over the input tables, each registered as a view under its name.
ADMIN_LEVELS_SQL = """
SELECT osm_id, isolabel_ext,
       CASE WHEN length(isolabel_ext) = 6 THEN 'state' WHEN length(isolabel_ext) > 6 THEN 'municipality' END AS level
FROM jurisdictions
"""

PARENT_LOOKUP_SQL = """
SELECT m.osm_id, m.name, m.parent_id, p.isolabel_ext AS state_label, p.name AS state_name
FROM jurisdictions m JOIN jurisdictions p ON m.parent_id = p.osm_id
WHERE length(m.isolabel_ext) > 6
"""

ATTACH_ATTRIBUTES_SQL = """
SELECT s.osm_id, j.isolabel_ext, j.name, j.parent_id, s.geom
FROM jurisdiction_shapes s JOIN jurisdictions j ON s.osm_id = j.osm_id
"""

MIGRATE_SQL = """
SELECT osm_id, parent_id, isolabel_ext, name FROM jurisdictions WHERE starts_with(isolabel_ext, 'MX')
"""


def admin_levels(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return t.jurisdictions.select("osm_id", "isolabel_ext", state_level(F.col("isolabel_ext")).alias("level"))


def jurisdiction_parent_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Municipalities with their state, one hop up; a missing parent drops the row."""
    t = Tables(spark, base)
    j = t.jurisdictions
    muns = j.where(F.char_length("isolabel_ext") > 6).select("osm_id", "name", "parent_id")
    parents = j.select(F.col("osm_id").alias("parent_id"), F.col("isolabel_ext").alias("state_label"), F.col("name").alias("state_name"))
    return muns.join(parents, "parent_id").select("osm_id", "name", "parent_id", "state_label", "state_name")


def attach_jurisdiction_attributes(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    attrs = t.jurisdictions.select("osm_id", "isolabel_ext", "name", "parent_id")
    return t.jurisdiction_shapes.select("osm_id", "geom").join(attrs, "osm_id").select(
        "osm_id", "isolabel_ext", "name", "parent_id", "geom")


def ancestors(jurisdictions: DataFrame) -> DataFrame:
    """Top ancestor of every row by pointer jumping: O(log depth) rounds of a self-join.

    A chain ends at a row with a NULL parent (complete) or with a parent that
    matches no row (broken).  In each round every row that has not reached an end
    takes over the pointer of the row it points at, which doubles its reach.  Rows
    are left when a round brings none of them to an end: these sit on or behind a
    cycle.  Each round is stored, so plans stay as short as the first one.
    """
    j = jurisdictions.select("osm_id", "parent_id").dropDuplicates(["osm_id"])
    ids = j.select(F.col("osm_id").alias("parent_id"), F.lit(True).alias("known"))
    known = F.col("known").isNotNull()
    state = store(j.join(ids, "parent_id", "left").select(
        "osm_id",
        F.when(known, F.col("parent_id")).otherwise(F.col("osm_id")).alias("anc"),
        F.when(known, 1).otherwise(0).cast("long").alias("dist"),
        F.when(~known, F.col("parent_id").isNull()).alias("complete"),
    ), "ancestors")
    left, before = state.where("complete IS NULL").count(), None
    while left and left != before:
        hop = state.select(F.col("osm_id").alias("anc"), F.col("anc").alias("next"), F.col("dist").alias("more"), F.col("complete").alias("end"))
        moved = state.where("complete IS NULL").join(hop, "anc").select("osm_id", F.col("next").alias("anc"), (F.col("dist") + F.col("more")).alias("dist"), F.col("end").alias("complete"))
        state = store(state.where("complete IS NOT NULL").union(moved), "ancestors")
        left, before = state.where("complete IS NULL").count(), left
    resolved = F.col("complete").isNotNull()
    return state.select(
        "osm_id",
        F.when(resolved, F.col("anc")).alias("root_osm_id"),
        F.when(resolved, F.col("dist")).cast("int").alias("depth"),
        F.coalesce("complete", F.lit(False)).alias("complete"),
    )


def jurisdiction_ancestors(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ancestors(t.jurisdictions)


def migrate_jurisdictions(spark: SparkSession, base: str, prefix: str = "MX") -> DataFrame:
    """Copy hierarchy rows and shapes whose label starts with ``prefix`` to the target store.

    The prefix test is pushed into the Parquet scan (``StringStartsWith``),
    so non-matching row groups are skipped at the source.  Returns the
    copied hierarchy as read back from the target.
    """
    target = work_dir(spark, "migrated_jurisdictions")
    cond = F.col("isolabel_ext").startswith(prefix)
    spark.read.parquet(table_path(base, JURISDICTIONS)).where(cond).write.mode("errorifexists").parquet(f"{target}/jurisdiction")
    spark.read.parquet(table_path(base, JURISDICTION_SHAPES)).where(cond).write.mode("errorifexists").parquet(f"{target}/jurisdiction_geom")
    return spark.read.parquet(f"{target}/jurisdiction").select("osm_id", "parent_id", "isolabel_ext", "name")
