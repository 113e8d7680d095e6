"""Address staging, validation against postal areas, and the quality report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..functions import projection as P
from ..functions import text as X
from .spatial import locate_points


def stage(addresses: DataFrame) -> DataFrame:
    """Narrow staging copy: gid, via, hnum, nsvia, postcode_original, geom."""
    return addresses.select(
        "gid",
        X.street_name("tipovial", "nomvial").alias("via"),
        F.col("numext").alias("hnum"),
        F.col("nomasen").alias("nsvia"),
        F.col("cp").alias("postcode_original"),
        "geom",
    )


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Rows of ``key`` values that are NULL or occur more than once, with their count."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n_records")).where(F.col(key).isNull() | (F.col("n_records") > 1))


def require_unique_key(df: DataFrame, key: str) -> None:
    """Raise when ``key`` has NULLs or repeats (an aggregate that returns at most one row)."""
    bad = key_violations(df, key).limit(1).collect()
    if bad:
        raise ValueError(f"{key} must be unique and not NULL; first violation: {bad[0].asDict()}")


AREA_KEYS = ["_cp_null", "cp", "gid", "estado_name", "municipio_name"]


def area_layer(labelled: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Labelled postal rows in the order the point join prefers them: lowest cp, NULL last, then gid."""
    return labelled.select(
        F.col("cp").isNull().alias("_cp_null"), "cp", "gid", "estado_name", "municipio_name", "geom"
    )


def validate(staged: DataFrame, labelled: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Copy postcode, state and municipality of the containing area to each staged address.

    Every input row comes out exactly once.  Adds postcode_validado,
    estado_name, municipio_name (NULL for orphans) and the three-valued
    flag_postcode_match (plain text equality, NULL when either side is NULL).
    """
    located = locate_points(staged, area_layer(labelled), "gid", "geom", AREA_KEYS, index=index)
    return located.select(
        *[c for c in staged.columns],
        F.col("hit.cp").alias("postcode_validado"),
        F.col("hit.estado_name").alias("estado_name"),
        F.col("hit.municipio_name").alias("municipio_name"),
        (F.col("postcode_original") == F.col("hit.cp")).alias("flag_postcode_match"),
    )


def with_degrees(staged: DataFrame) -> DataFrame:
    """Add ``latitude`` and ``longitude`` of the address's one point."""
    staged = staged.withColumn("_pt", G.single_point("geom"))
    staged = staged.withColumn("_deg", P.to_degrees(F.col("_pt.x"), F.col("_pt.y")))
    return staged.withColumns({"latitude": F.col("_deg.lat"), "longitude": F.col("_deg.lon")}).drop("_pt", "_deg")


def final_projection(validated: DataFrame) -> DataFrame:
    """The exported columns: gid, estado, cidade, via, hnum, nsvia, latitude, longitude, postcode."""
    return with_degrees(validated).select(
        "gid",
        F.col("estado_name").alias("estado"),
        F.col("municipio_name").alias("cidade"),
        "via", "hnum", "nsvia",
        "latitude", "longitude",
        F.coalesce(F.col("postcode_validado"), F.col("postcode_original")).alias("postcode"),
    )


def quality_report(validated: DataFrame) -> DataFrame:
    """All counts and shares of the report in one aggregate over one scan."""
    orig = F.col("postcode_original")
    val = F.col("postcode_validado")
    flag = F.col("flag_postcode_match")
    zero = F.coalesce(X.is_zero_placeholder(orig), F.lit(False))
    counts = validated.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(orig.isNull()).alias("null_original"),
        F.count_if(zero).alias("zero_original"),
        F.count_if(val.isNull()).alias("orphans"),
        F.count_if(flag).alias("matches"),
        F.count_if(~flag).alias("conflicts"),
        F.count_if(~flag & zero).alias("zero_conflicts"),
        F.count_if(~flag & orig.isNotNull() & ~zero).alias("nonzero_conflicts"),
        F.count_if(val.isNull() & zero).alias("zero_orphans"),
        F.count_if(val.isNotNull() & orig.isNull()).alias("located_null_original"),
    )

    def pct(num, den):
        return F.round(F.try_divide(F.col(num) * 100.0, F.col(den)), 2)

    return counts.select(
        "*",
        pct("zero_original", "total").alias("zero_pct"),
        pct("orphans", "total").alias("orphan_pct"),
        pct("matches", "total").alias("match_pct"),
        pct("conflicts", "total").alias("conflict_pct"),
        pct("zero_conflicts", "conflicts").alias("zero_conflict_pct"),
        pct("nonzero_conflicts", "conflicts").alias("nonzero_conflict_pct"),
    )
