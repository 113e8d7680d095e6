"""Where the postal layer and the addresses disagree: gaps and double claims per municipality, and the cause of each corrected postcode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..functions import text as X
from ..operators.nearest import TIE, segment_distance
from ..operators.repair import repair_geometries
from ..operators.spatial import materialize, points_in_areas
from ..operators.territory import land_claims
from ..session import store, stored_once
from ..sources.tables import MUNICIPALITIES, Tables, table_path
from .addresses import validated_addresses
from .postal import label_postal_areas_full, repaired_inputs


def coverage_gaps(towns: DataFrame, areas: DataFrame, orphans: DataFrame) -> DataFrame:
    """Per municipality (``cvegeo, nomgeo, geom``) its land without a postcode, its land with several, and its orphans.

    ``areas`` holds ``cp, geom`` and ``orphans`` the addresses ``gid, geom`` that
    no area contains.  Shapes must be valid.  Areas below a square metre count as 0.
    """
    land = land_claims(towns, areas, "cvegeo", "cp")
    inside = points_in_areas(orphans.select("gid", "geom"), towns.select("cvegeo", "geom"), "gid", "geom", ["cvegeo"])
    counts = inside.groupBy(F.col("hit.cvegeo").alias("cvegeo")).agg(F.count(F.lit(1)).alias("n_orphans"))
    metres = lambda area: F.when(area >= 1, area).otherwise(0.0)
    out = towns.select("cvegeo", "nomgeo", metres(G.polygon_area("geom")).alias("area_m2")).join(land, "cvegeo", "left").join(counts, "cvegeo", "left")
    # both sums are rounded differently from the whole area, which they must not exceed
    return out.select("cvegeo", "nomgeo", "area_m2", metres(F.least("unclaimed", F.col("area_m2") - F.col("contested"))).alias("uncovered_m2"),
                      metres(F.least("contested", "area_m2")).alias("contested_m2"), F.coalesce("n_orphans", F.lit(0).cast("long")).alias("n_orphans"))


def postal_coverage_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Show the postal service, municipality by municipality, where polygons are missing or contradict each other."""
    towns = stored_once(spark, "municipalities_repaired", [table_path(base, MUNICIPALITIES)],
                        lambda: repair_geometries(Tables(spark, base).municipalities.select("cvegeo", "nomgeo", "geom")).drop("was_valid"))
    orphans = validated_addresses(spark, base).where("postcode_validado IS NULL")
    return coverage_gaps(towns, repaired_inputs(spark, base)[0], orphans)


def distance_to_code(addresses: DataFrame, areas: DataFrame) -> DataFrame:
    """Distance of each address (``gid, code, geom``) from the nearest area with its code, as ``gid, distance_m``.

    ``areas`` holds ``cp, geom``.  The address's nearest member counts.  An area
    contains its edges, but not its holes; distances below a millimetre are 0.
    Codes that no area with a shape has give no row.
    """
    outlines = areas.where("cp IS NOT NULL AND size(geom) > 0").select("cp", "geom").distinct()
    outlines = store(outlines.select(F.col("cp").alias("code"), G.geometry_edges("geom").alias("edges")), "outlines_by_code")
    members = addresses.select("gid", "code", F.explode("geom").alias("p")).select("gid", "code", "p.x", "p.y")
    met = materialize(members.join(outlines, "code"))
    edge = F.aggregate("edges", F.lit(float("inf")), lambda least, e: F.least(least, segment_distance(F.col("x"), F.col("y"), e["x1"], e["y1"], e["x2"], e["y2"])))
    apart = met.select("gid", F.when(F.expr(G.strictly_inside_sql("x", "y", "edges")), 0.0).otherwise(edge).alias("d"))
    return apart.groupBy("gid").agg(F.min(F.when(F.col("d") < TIE, 0.0).otherwise(F.col("d"))).alias("distance_m"))


def explain_conflicts(corrected: DataFrame, areas: DataFrame) -> DataFrame:
    """Why the postcode of each corrected address was wrong: ``zero``, ``format``, ``elsewhere`` or ``unknown``.

    ``corrected`` holds ``gid, postcode_original, postcode_validado, geom``.  A code
    that only lost its leading zeros or gained blanks is a matter of format.
    ``distance_m`` tells how far away the nearest area with the original code is.
    """
    trimmed = F.trim("postcode_original")
    code = F.concat(F.repeat(F.lit("0"), F.greatest(F.lit(0), 5 - F.char_length(trimmed))), trimmed)
    plain = F.when(X.is_zero_placeholder("postcode_original"), "zero").when(code == F.col("postcode_validado"), "format")
    rows = corrected.withColumns({"code": code, "plain": plain})
    found = distance_to_code(rows.where("plain IS NULL"), areas)
    kind = F.coalesce("plain", F.when(F.col("distance_m").isNotNull(), "elsewhere").otherwise("unknown"))
    return rows.join(found, "gid", "left").select("gid", "postcode_original", "postcode_validado", kind.alias("kind"), "distance_m")


def explain_postcode_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Explain every postcode that the spatial check corrected, so that its source can be mended."""
    corrected = validated_addresses(spark, base).where(~F.col("flag_postcode_match"))
    return explain_conflicts(corrected, label_postal_areas_full(spark, base))
