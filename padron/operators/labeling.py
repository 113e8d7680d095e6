"""Labelling postal areas with the administrative region they overlap most.

The rule everywhere is "per postcode, the single polygon-region pair of
largest overlap": overlaps are not summed across the rows that share a
postcode, a region that only touches still wins with area 0 when it is the
only candidate, and ties (after rounding to 0.001 m2) go to the lowest region
id.  The winner is copied to every row carrying that postcode, including
invalid or empty rows; NULL postcodes never receive a label.

The top-1 is a ``groupBy(cp)`` with ``min_by`` -- a partial aggregate on each
side of the shuffle, so only one candidate per postcode and task crosses the
network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..functions import projection as P
from ..functions.validity import with_validity
from ..session import store
from .spatial import polygon_pairs, spread


def state_level(label) -> F.Column:
    """'state' for a 6-character label, 'municipality' when longer, else NULL."""
    n = F.char_length(label if not isinstance(label, str) else F.col(label))
    return F.when(n == 6, F.lit("state")).when(n > 6, F.lit("municipality"))


def valid_rows(df: DataFrame) -> DataFrame:
    """Rows whose ``geom`` is valid (the overlap joins skip the others silently)."""
    return with_validity(spread(df), "geom", "_ok").where("_ok").drop("_ok")


def overlap_pairs(postal: DataFrame, regions: DataFrame, region_key: str, cell_size: float | None = None,
                  check_postal: bool = True, check_regions: bool = True) -> DataFrame:
    """(gid, region_key, overlap) for valid postal rows against valid regions; both carry ``geom``."""
    pv = postal.select("gid", "geom")
    rv = regions.select(region_key, "geom")
    if check_postal:
        pv = store(valid_rows(pv), "valid_postal")  # read several times below, as are the regions
    if check_regions:
        rv = valid_rows(rv)
    rv = store(rv, "valid_regions")
    return polygon_pairs(pv, rv, "gid", region_key, cell_size)


def best_per_postcode(pairs: DataFrame, postal: DataFrame, regions: DataFrame, region_key: str,
                      payload: list[str], tie_key: str | None = None, by: list[str] | None = None) -> DataFrame:
    """One row per non-NULL cp (and ``by`` group): the winning region's key, payload columns and ``overlap``.

    ``pairs`` holds ``gid, <region_key>, overlap``; ``postal`` maps gid to cp.
    """
    by = by or []
    tie = F.col(tie_key or region_key)
    extra = list(dict.fromkeys(c for c in payload + by + [tie_key or region_key] if c != region_key))
    scored = (
        pairs.join(postal.select("gid", "cp").where(F.col("cp").isNotNull()), "gid")
        .join(regions.select(region_key, *extra).dropDuplicates([region_key]), region_key)
    )
    winner = F.min_by(
        F.struct(F.col(region_key), *[F.col(c) for c in payload if c != region_key], F.col("overlap")),
        F.struct((-F.round(F.col("overlap"), 3)).alias("o"), tie.alias("t")),
    )
    return scored.groupBy("cp", *by).agg(winner.alias("w")).select("cp", *by, "w.*")


def enrich_by_layers(postal: DataFrame, states: DataFrame, municipalities: DataFrame,
                     cell_size: float | None = None) -> DataFrame:
    """gid, cp, estado_name, municipio_name from the official layers (two independent winners)."""
    # both official layers in one overlay: one cell join, one size check
    regions = (
        states.select(F.lit("state").alias("layer"), "cvegeo", "nomgeo", "geom")
        .unionByName(municipalities.select(F.lit("municipality").alias("layer"), "cvegeo", "nomgeo", "geom"))
        .withColumn("rid", F.concat_ws(":", "layer", "cvegeo"))
    )
    pv = store(valid_rows(postal.select("gid", "geom")), "valid_postal")
    pairs = overlap_pairs(pv, regions.select("rid", "geom"), "rid", cell_size, check_postal=False)
    best = best_per_postcode(pairs, postal, regions, "rid", ["nomgeo"], tie_key="cvegeo", by=["layer"])
    named = best.groupBy("cp").agg(
        F.max(F.when(F.col("layer") == "state", F.col("nomgeo"))).alias("estado_name"),
        F.max(F.when(F.col("layer") == "municipality", F.col("nomgeo"))).alias("municipio_name"),
    )
    return postal.select("gid", "cp").join(named, "cp", "left").select("gid", "cp", "estado_name", "municipio_name")


def hierarchy_regions(shapes: DataFrame, jurisdictions: DataFrame, repaired: bool = False) -> DataFrame:
    """Hierarchy shapes joined to their attributes, projected to EPSG:6362.

    Validity is judged on the stored degree shapes (``valid``), before
    projection.  Each shape row gets ``rid``, a key unique per distinct shape
    (repeated rows collapse onto one key).
    """
    j = jurisdictions.select("osm_id", "parent_id", F.col("isolabel_ext").alias("label"), "name")
    s = shapes.select("osm_id", "geom")
    if not repaired:
        s = with_validity(spread(s), "geom", "valid")
    else:
        s = s.withColumn("valid", F.lit(True))
    s = s.withColumn("rid", F.struct(F.col("osm_id"), F.xxhash64(F.col("geom")).alias("h")))
    s = s.dropDuplicates(["rid"]).withColumn("geom", P.project_geometry("geom"))
    return s.join(j, "osm_id")


def best_hierarchy(postal: DataFrame, regions: DataFrame, level: str | None, cell_size: float | None = None) -> DataFrame:
    """Per cp and level, the best hierarchy region: level, rid, osm_id, label, name, parent_id, overlap.

    ``level`` restricts to 'state' or 'municipality'; None computes both in
    one overlay.
    """
    lv = regions.where(F.col("valid")).withColumn("level", state_level(F.col("label"))).where(F.col("level").isNotNull())
    if level is not None:
        lv = lv.where(F.col("level") == level)
    pairs = overlap_pairs(postal, lv.select("rid", "geom"), "rid", cell_size, check_regions=False)
    return best_per_postcode(pairs, postal, lv, "rid", ["osm_id", "label", "name", "parent_id"], tie_key="osm_id", by=["level"])


def enrich_by_hierarchy(postal: DataFrame, shapes: DataFrame, jurisdictions: DataFrame,
                        repaired: bool = False, cell_size: float | None = None) -> DataFrame:
    """gid, cp, estado_isolabel, estado_name, municipio_name from the hierarchy shapes.

    Step 1 takes the best state-level shape per cp; step 2 the best
    municipality-level shape, only for cps whose state label is set and is
    not the capital (``MX-CMX``).
    """
    regions = store(hierarchy_regions(shapes, jurisdictions, repaired), "hierarchy_regions")
    both = store(best_hierarchy(postal, regions, None, cell_size), "best_hierarchy")
    st = both.where(F.col("level") == "state").select(
        "cp", F.col("label").alias("estado_isolabel"), F.col("name").alias("estado_name"))
    mu = both.where(F.col("level") == "municipality").select("cp", F.col("name").alias("municipio_name"))
    eligible = st.where(F.col("estado_isolabel").isNotNull() & (F.col("estado_isolabel") != "MX-CMX")).select("cp")
    mu = mu.join(eligible, "cp", "left_semi")
    return (
        postal.select("gid", "cp")
        .join(st, "cp", "left")
        .join(mu, "cp", "left")
        .select("gid", "cp", "estado_isolabel", "estado_name", "municipio_name")
    )


def patch_orphans(labelled: DataFrame, postal: DataFrame, shapes: DataFrame, jurisdictions: DataFrame,
                  repaired: bool = False, cell_size: float | None = None) -> DataFrame:
    """Fill postcodes left without a state from their best hierarchy municipality and its parent.

    ``labelled`` has gid, cp, estado_name, municipio_name (and possibly more).
    Only valid, non-empty postal rows of such cps compete; the parent is
    looked up after the top-1, so a winner without a parent changes nothing.
    Adds ``patched``.
    """
    labelled = store(labelled, "labelled")
    orphan_cps = labelled.where(F.col("cp").isNotNull() & F.col("estado_name").isNull()).select("cp").distinct()
    candidates = postal.join(orphan_cps, "cp", "left_semi").where(F.col("geom").isNotNull() & (F.size("geom") > 0))
    regions = hierarchy_regions(shapes, jurisdictions, repaired)
    best = best_hierarchy(candidates, regions, "municipality", cell_size)
    parents = jurisdictions.select(F.col("osm_id").alias("parent_id"), F.col("name").alias("parent_name")).dropDuplicates(["parent_id"])
    fix = best.join(parents, "parent_id").select("cp", F.col("name").alias("p_mun"), F.col("parent_name").alias("p_state"))
    out = labelled.join(fix, "cp", "left")
    patched = F.col("p_state").isNotNull() | F.col("p_mun").isNotNull()
    out = out.withColumn("patched", F.coalesce(patched, F.lit(False)))
    out = out.withColumn("estado_name", F.when(F.col("patched"), F.col("p_state")).otherwise(F.col("estado_name")))
    out = out.withColumn("municipio_name", F.when(F.col("patched"), F.col("p_mun")).otherwise(F.col("municipio_name")))
    return out.drop("p_mun", "p_state")
