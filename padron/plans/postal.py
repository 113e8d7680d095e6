"""Jobs over the postal polygons and the administrative boundaries.

Each job takes the Spark session and the folder holding the input tables and
returns a DataFrame.  Jobs that must store a result write it as Parquet below
the session's shared checkpoint folder and return the stored copy, which also
cuts the lineage for the jobs that build on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..functions import projection as P
from ..functions import text as X
from ..operators import labeling as L
from ..operators.repair import audit_validity, repair_geometries
from ..operators.spatial import polygon_pairs
from ..session import store, stored_once
from ..sources.tables import (
    JURISDICTION_SHAPES, JURISDICTIONS, MUNICIPALITIES, POSTAL_AREAS, STATES, Tables, table_path,
)

SRID_KEY = "srid"


def with_srid(df: DataFrame, col: str, srid: int) -> DataFrame:
    """Label a geometry column with its coordinate system (column metadata; coordinates unchanged)."""
    return df.withMetadata(col, {SRID_KEY: srid})


# ---------------------------------------------------------------------------
# audit, area, repair, projection
# ---------------------------------------------------------------------------

def audit_postal_validity(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return audit_validity(t.postal_areas.select("gid", "geom")).select("gid", "is_valid")


def audit_boundary_validity(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    states = t.states.select(F.lit("state").alias("layer"), F.col("cvegeo").alias("id"), "geom")
    muns = t.municipalities.select(F.lit("municipality").alias("layer"), F.col("cvegeo").alias("id"), "geom")
    juris = t.jurisdiction_shapes.select(F.lit("jurisdiction").alias("layer"), F.col("osm_id").cast("string").alias("id"), "geom")
    return audit_validity(states.unionByName(muns).unionByName(juris)).select("layer", "id", "is_valid")


def polygon_areas(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return t.postal_areas.select("gid", G.polygon_area("geom").alias("area_m2"))


def _repaired_summary(df: DataFrame) -> DataFrame:
    return df.withColumn("area_m2", G.polygon_area("geom")).withColumn(
        "is_empty", F.when(F.col("geom").isNotNull(), F.size("geom") == 0))


def repair_postal_geometries(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    fixed = repair_geometries(t.postal_areas.select("gid", "cp", "geom"))
    return _repaired_summary(fixed).select("gid", "cp", "geom", "area_m2", "is_empty")


def repair_jurisdiction_shapes(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    fixed = repair_geometries(t.jurisdiction_shapes.select("osm_id", "isolabel_ext", "geom"))
    return _repaired_summary(fixed).select(
        "osm_id", "isolabel_ext", "geom", F.col("area_m2").alias("area_deg2"), "is_empty")


def reproject_jurisdiction_shapes(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    out = t.jurisdiction_shapes.select("osm_id", "isolabel_ext", P.project_geometry("geom").alias("geom"))
    return with_srid(out, "geom", 6362)


def load_boundary_layers(spark: SparkSession, base: str) -> DataFrame:
    """States and municipalities as one layer labelled EPSG:6362 (source 6372 shares the projection)."""
    t = Tables(spark, base)
    st = t.states.select(F.lit("state").alias("level"), "cvegeo", "nomgeo", F.col("cvegeo").alias("state"), "geom")
    mu = t.municipalities.select(F.lit("municipality").alias("level"), "cvegeo", "nomgeo", F.col("cve_ent").alias("state"), "geom")
    return with_srid(st.unionByName(mu), "geom", 6362)


# ---------------------------------------------------------------------------
# overlay and labelling
# ---------------------------------------------------------------------------

def postal_municipality_overlaps(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    pairs = L.overlap_pairs(t.postal_areas, t.municipalities.select("cvegeo", "geom"), "cvegeo")
    return pairs.select("gid", "cvegeo", F.col("overlap").alias("overlap_m2"))


def best_municipality_per_postcode(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    mu = t.municipalities.select("cvegeo", "nomgeo", "geom")
    pairs = L.overlap_pairs(t.postal_areas, mu, "cvegeo")
    best = L.best_per_postcode(pairs, t.postal_areas, mu, "cvegeo", ["nomgeo"])
    return best.select("cp", "cvegeo", "nomgeo", F.col("overlap").alias("overlap_m2"))


def postcodes_spanning_municipalities(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    pairs = L.overlap_pairs(t.postal_areas, t.municipalities.select("cvegeo", "geom"), "cvegeo")
    per = (
        pairs.where(F.col("overlap") > 0)
        .join(t.postal_areas.select("gid", "cp").where(F.col("cp").isNotNull()), "gid")
        .groupBy("cp", "cvegeo").agg(F.sum("overlap").alias("m2"))
    )
    out = per.groupBy("cp").agg(
        F.count(F.lit(1)).alias("n_municipalities"),
        F.sum("m2").alias("total_m2"),
        F.min_by(F.struct("cvegeo", "m2"), F.struct((-F.col("m2")).alias("o"), F.col("cvegeo").alias("c"))).alias("main"),
    )
    return out.where(F.col("n_municipalities") >= 2).select(
        "cp", "n_municipalities", "total_m2",
        F.col("main.cvegeo").alias("main_cvegeo"),
        (F.col("main.m2") / F.col("total_m2")).alias("main_share"),
    )


def enrich_postal_by_layers(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return L.enrich_by_layers(t.postal_areas, t.states, t.municipalities)


def orphan_postal_areas(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    labelled = L.enrich_by_layers(t.postal_areas, t.states, t.municipalities)
    shaped = t.postal_areas.where(F.col("geom").isNotNull()).select("gid")
    return labelled.where(F.col("estado_name").isNull()).join(shaped, "gid", "left_semi").select("gid", "cp")


def enrich_postal_by_hierarchy(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return L.enrich_by_hierarchy(t.postal_areas, t.jurisdiction_shapes, t.jurisdictions)


def patch_orphan_postal_areas(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    labelled = L.enrich_by_layers(t.postal_areas, t.states, t.municipalities)
    out = L.patch_orphans(labelled, t.postal_areas, t.jurisdiction_shapes, t.jurisdictions)
    return out.select("gid", "cp", "estado_name", "municipio_name", "patched")


def repaired_inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Postal areas and hierarchy shapes with invalid geometries repaired, stored once per input state."""
    t = Tables(spark, base)
    postal = stored_once(spark, "postal_repaired", [table_path(base, POSTAL_AREAS)],
                         lambda: repair_geometries(t.postal_areas).drop("was_valid"))
    shapes = stored_once(spark, "shapes_repaired", [table_path(base, JURISDICTION_SHAPES)],
                         lambda: repair_geometries(t.jurisdiction_shapes).drop("was_valid"))
    return postal, shapes


LABEL_INPUTS = [POSTAL_AREAS, STATES, MUNICIPALITIES, JURISDICTIONS, JURISDICTION_SHAPES]


def labelled_layer(spark: SparkSession, base: str, postal: DataFrame) -> DataFrame:
    """Label repaired postal rows from the boundary tables below ``base``."""
    t = Tables(spark, base)
    labelled = L.enrich_by_layers(postal, t.states, t.municipalities)
    patched = L.patch_orphans(labelled, postal, repaired_inputs(spark, base)[1], t.jurisdictions, repaired=True)
    return patched.join(postal.select("gid", "geom"), "gid").select("gid", "cp", "geom", "estado_name", "municipio_name")


def label_postal_areas_full(spark: SparkSession, base: str) -> DataFrame:
    """Repaired postal rows with their labels (gid, cp, geom, estado_name, municipio_name), stored.

    Stored once per session while the input tables are unchanged; every
    address job of the session reads the same labelled layer.
    """
    def build() -> DataFrame:
        return labelled_layer(spark, base, repaired_inputs(spark, base)[0])
    return stored_once(spark, "postal_labelled", [table_path(base, n) for n in LABEL_INPUTS], build)


def label_postal_areas(spark: SparkSession, base: str) -> DataFrame:
    return label_postal_areas_full(spark, base).select("gid", "cp", "estado_name", "municipio_name")


def label_postal_areas_by_hierarchy(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    postal, shapes = repaired_inputs(spark, base)
    labelled = L.enrich_by_hierarchy(postal, shapes, t.jurisdictions, repaired=True)
    patched = L.patch_orphans(labelled, postal, shapes, t.jurisdictions, repaired=True)
    out = patched.select("gid", "cp", "estado_isolabel", "estado_name", "municipio_name")
    return store(out, "postal_labelled_hierarchy")


def compare_labeling_methods(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    h = L.enrich_by_hierarchy(t.postal_areas, t.jurisdiction_shapes, t.jurisdictions).select(
        "gid", F.col("estado_name").alias("state_h"), F.col("municipio_name").alias("municipality_h"))
    lay = L.enrich_by_layers(t.postal_areas, t.states, t.municipalities).select(
        "gid", "cp", F.col("estado_name").alias("state_l"), F.col("municipio_name").alias("municipality_l"))
    j = lay.join(h, "gid")
    return j.select(
        "gid", "cp", "state_h", "municipality_h", "state_l", "municipality_l",
        (X.folded(F.col("state_h")) == X.folded(F.col("state_l"))).alias("same_state"),
        (X.folded(F.col("municipality_h")) == X.folded(F.col("municipality_l"))).alias("same_municipality"),
    )




# ---------------------------------------------------------------------------
# postal layer quality checks
# ---------------------------------------------------------------------------

def overlapping_postal_areas(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of valid postal rows whose interiors overlap (area > 0), each pair once.

    Postal areas should tile the land; an overlap means a point there gets two
    candidate postcodes.  Reloaded copies of one polygon show up with their
    whole area.
    """
    t = Tables(spark, base)
    valid = store(L.valid_rows(t.postal_areas.select("gid", "geom")), "valid_postal")
    other = valid.select(F.col("gid").alias("other_gid"), "geom")
    pairs = polygon_pairs(valid, other, "gid", "other_gid", ordered=True)
    cps = t.postal_areas.select("gid", "cp")
    out = pairs.where(F.col("overlap") > 0)
    out = out.join(cps, "gid").join(cps.select(F.col("gid").alias("other_gid"), F.col("cp").alias("other_cp")), "other_gid")
    return out.select("gid", "cp", "other_gid", "other_cp", F.col("overlap").alias("overlap_m2"))


# Expected results as DuckDB SQL over the input tables, each registered as a view under its name.
REPEATED_POSTAL_SQL = """
SELECT cp, list_sort(list(gid)) AS gids, min(gid) AS keep_gid
FROM postal_areas WHERE geom IS NOT NULL
GROUP BY cp, geom HAVING count(*) > 1
"""


def repeated_postal_polygons(spark: SparkSession, base: str) -> DataFrame:
    """Groups of postal rows carrying the same postcode and the same geometry (reloaded copies).

    One row per group of two or more: cp, the rows' gids in order, and the
    first gid, which a cleanup keeps.
    """
    t = Tables(spark, base)
    rows = t.postal_areas.where(F.col("geom").isNotNull()).select("gid", "cp", "geom")
    groups = rows.groupBy("cp", "geom").agg(F.array_sort(F.collect_list("gid")).alias("gids"))
    return groups.where(F.size("gids") > 1).select("cp", "gids", F.col("gids")[0].alias("keep_gid"))
