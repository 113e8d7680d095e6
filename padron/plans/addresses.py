"""Jobs over the address points: staging, validation, export and the reports built on them.

The validation is the large join of the pipeline: tens of millions of points
against the fixed, labelled postal layer.  Points are never shuffled for it;
they look up their grid cell in a broadcast index (see
:mod:`padron.operators.spatial`).  Reports are single aggregates over the
stored validation result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..functions import projection as P
from ..functions import text as X
from ..functions import wkb as W
from ..operators import addresses as A
from ..operators.merging import merge_records
from ..operators.nearest import TIE, by_distance, nearest_segments
from ..operators.repair import repair_geometries
from ..operators.spatial import locate_points, points_in_areas, stored_index, with_candidates
from ..operators.territory import territory_changes
from ..session import replace_table, store, stored_once, work_dir
from ..sinks.csv_export import read_product_csv, write_product_csv
from ..sources.tables import ADDRESS_POINTS, Tables, table_path
from .csv_addresses import geocode_csv_addresses
from .postal import LABEL_INPUTS, label_postal_areas_full, labelled_layer, repaired_inputs
from .postal_files import load_postal_shapefiles

CELL_SIZE_M = 10_000.0

# Expected results as DuckDB SQL over the input tables, each registered as a view under its name.
CLASSIFY_POSTCODES_SQL = """
SELECT gid, CASE WHEN cp IS NULL THEN 'null'
                 WHEN length(cp) > 0 AND replace(cp, '0', '') = '' THEN 'zero' ELSE 'other' END AS cp_class
FROM address_points
"""

DEDUPE_RELOADED_SQL = """
SELECT gid, source_file, record_no, tipovial, nomvial, numext, nomasen, cp, geom
FROM (SELECT *, row_number() OVER (PARTITION BY source_file, record_no ORDER BY gid) AS rn FROM address_points)
WHERE rn = 1
"""

STAGE_ADDRESSES_SQL = """
SELECT gid, concat_ws(' ', tipovial, nomvial) AS via, numext AS hnum, nomasen AS nsvia, cp AS postcode_original, geom
FROM address_points
"""


STAGING_TABLE = "address_staging"


def stage_addresses(spark: SparkSession, base: str) -> DataFrame:
    """Store the narrow staging table under its name, in place of any earlier one; gid must be unique and not NULL."""
    return restage(Tables(spark, base).address_points)


def restage(points: DataFrame) -> DataFrame:
    staged = A.stage(points)
    A.require_unique_key(staged, "gid")
    return replace_table(staged, STAGING_TABLE)


def restage_cleaned_addresses(spark: SparkSession, base: str) -> DataFrame:
    """Stage all addresses, then again without the repeated file loads; later readers of the name see the second run."""
    stage_addresses(spark, base)
    restage(dedupe_reloaded_files(spark, base))
    return spark.table(STAGING_TABLE)


def classify_postcodes(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return t.address_points.select("gid", X.postcode_class("cp").alias("cp_class"))


def points_to_wgs84(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    staged = t.address_points.select("gid", G.single_point("geom").alias("_pt"))
    staged = staged.withColumn("_deg", P.to_degrees(F.col("_pt.x"), F.col("_pt.y")))
    return staged.select("gid", F.col("_deg.lon").alias("longitude"), F.col("_deg.lat").alias("latitude"))


def dedupe_reloaded_files(spark: SparkSession, base: str) -> DataFrame:
    """Keep the lowest-gid row of each (source_file, record_no): a partial min_by on both sides of the shuffle."""
    t = Tables(spark, base)
    df = t.address_points
    cols = df.columns
    best = df.groupBy("source_file", "record_no").agg(F.min_by(F.struct(*cols), F.col("gid")).alias("r"))
    return best.select(*[F.col(f"r.{c}").alias(c) for c in cols])


def point_in_postal_area(spark: SparkSession, base: str) -> DataFrame:
    """Every (address, postal row) pair with the address strictly inside, stored geometries as they are."""
    t = Tables(spark, base)
    areas = t.postal_areas.select("gid", "cp", "geom").withColumnRenamed("gid", "area_gid")
    pts = t.address_points.select("gid", "geom")
    pairs = points_in_areas(pts, areas, "gid", "geom", ["area_gid", "cp"])
    return pairs.select("gid", F.col("hit.area_gid").alias("area_gid"), F.col("hit.cp").alias("cp"))


def validated_addresses(spark: SparkSession, base: str) -> DataFrame:
    """Staging plus validation columns for every address row, stored (gid, geom and text fields kept).

    Earlier validation columns are not carried over: the staging projection
    starts from the raw address table.  Stored once per session while the
    inputs are unchanged, so the reports built on it share one validation.
    """
    def build() -> DataFrame:
        labelled = label_postal_areas_full(spark, base)
        return A.validate(staging_table(spark, base), labelled)
    inputs = [table_path(base, n) for n in LABEL_INPUTS + [ADDRESS_POINTS]]
    return stored_once(spark, "staging_validated", inputs, build)


def staging_table(spark: SparkSession, base: str) -> DataFrame:
    """The narrow staging copy of the address table, stored once per session and input state.

    The point join reads it more than once (the rare multipoints that span
    grid cells take a second path), so it reads this narrow copy rather than
    the wide source table.
    """
    def build() -> DataFrame:
        staged = A.stage(Tables(spark, base).address_points)
        A.require_unique_key(staged, "gid")
        return staged
    return stored_once(spark, "staging", [table_path(base, ADDRESS_POINTS)], build)


VALIDATION_COLUMNS = ["gid", "postcode_original", "postcode_validado", "estado_name", "municipio_name", "flag_postcode_match"]


def validate_addresses(spark: SparkSession, base: str) -> DataFrame:
    return validated_addresses(spark, base).select(*VALIDATION_COLUMNS)


def build_address_product(spark: SparkSession, base: str) -> DataFrame:
    """Repair, label, locate, correct and export; returns the product rows (also written as CSV)."""
    validated = validated_addresses(spark, base)
    A.require_unique_key(validated, "gid")
    product = A.final_projection(validated)
    write_product_csv(product, work_dir(spark, "produto_final"))
    return product


def export_address_csv(spark: SparkSession, base: str) -> DataFrame:
    """Write the product as ordered CSV part files and return what reading them back gives."""
    validated = validated_addresses(spark, base)
    product = A.final_projection(validated)
    path = work_dir(spark, "produto_final_csv")
    write_product_csv(product, path)
    return read_product_csv(spark, path)


def address_quality_report(spark: SparkSession, base: str) -> DataFrame:
    return A.quality_report(validated_addresses(spark, base))


def orphan_points(spark: SparkSession, base: str) -> DataFrame:
    v = validated_addresses(spark, base)
    return v.where(F.col("postcode_validado").isNull()).select(
        "gid", "postcode_original", X.is_zero_placeholder("postcode_original").alias("original_zero"))


def nearest_areas(orphans: DataFrame, areas: DataFrame) -> DataFrame:
    """For each address ``gid`` with a point in ``geom`` the nearest of ``areas`` (``gid, cp, geom``), as ``gid, found``.

    ``found`` holds ``key.cp``, ``key.area_gid`` and ``distance``, which is 0 for an
    address in the area or on its edge; a hole does not belong to an area.
    Among areas equally near to the millimetre the lowest postcode counts, then
    the lowest gid.
    """
    key = F.struct("cp", F.col("gid").alias("area_gid"))
    edges = areas.select(key.alias("key"), F.explode(G.geometry_edges("geom")).alias("e")).select("key", "e.*")
    members = store(orphans.select("gid", F.explode("geom").alias("p"), (F.size("geom") > 1).alias("several")).select("gid", "p", "p.x", "p.y", "several"), "orphan_members")
    near = members.join(nearest_segments(members, edges, zero_below=TIE), ["x", "y"]).select("gid", by_distance("distance", "key").alias("found"))
    # an address with several members may have one inside an area, although it is in none as a whole
    named = areas.withColumnRenamed("gid", "area_gid")
    inside = points_in_areas(members.where("several").select("gid", F.array("p").alias("geom")), named, "gid", "geom", ["cp", "area_gid"])
    inside = inside.select("gid", by_distance(F.lit(0.0), "hit").alias("found"))
    return near.union(inside).groupBy("gid").agg(F.min("found").alias("found"))


def suggest_orphan_postcodes(spark: SparkSession, base: str) -> DataFrame:
    """Suggest the postcode of the nearest named postal area for every address that lies in none."""
    orphans = validated_addresses(spark, base).where(F.col("postcode_validado").isNull()).select("gid", "postcode_original", "geom")
    areas = label_postal_areas_full(spark, base).where("cp IS NOT NULL AND size(geom) > 0").select("gid", "cp", "geom")
    found = orphans.join(nearest_areas(orphans, areas), "gid", "left")
    return found.select("gid", "postcode_original", F.col("found.key.cp").alias("suggested_cp"), F.col("found.key.area_gid").alias("area_gid"),
                        F.col("found.distance").alias("distance_m"))


def postcode_corrections(spark: SparkSession, base: str) -> DataFrame:
    v = validated_addresses(spark, base)
    return v.where(~F.col("flag_postcode_match")).select(
        "gid", "postcode_original", "postcode_validado",
        X.is_zero_placeholder("postcode_original").alias("original_zero"))


def conflicts_by_municipality(spark: SparkSession, base: str) -> DataFrame:
    v = validated_addresses(spark, base)
    flag = F.col("flag_postcode_match")
    zero = F.coalesce(X.is_zero_placeholder("postcode_original"), F.lit(False))
    return v.groupBy("estado_name", "municipio_name").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_if(flag).alias("n_matches"),
        F.count_if(~flag).alias("n_conflicts"),
        F.count_if(~flag & zero).alias("n_zero_conflicts"),
        F.count_if(F.col("postcode_original").isNull()).alias("n_null_original"),
    )


def approx_distinct_postcodes_by_state(spark: SparkSession, base: str) -> DataFrame:
    """HyperLogLog++ estimate per state (relative error 1%), mergeable across tasks."""
    v = validated_addresses(spark, base)
    return v.groupBy("estado_name").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.approx_count_distinct("postcode_original", 0.01).alias("distinct_originals"),
    )


def postal_area_point_counts(spark: SparkSession, base: str) -> DataFrame:
    """Points per labelled postal row (a point in two rows counts in both) and density per km2."""
    t = Tables(spark, base)
    labelled = label_postal_areas_full(spark, base)
    areas = labelled.select(F.col("gid").alias("area_gid"), "geom")
    pairs = points_in_areas(t.address_points.select("gid", "geom"), areas, "gid", "geom", ["area_gid"])
    counts = pairs.groupBy(F.col("hit.area_gid").alias("gid")).agg(F.count(F.lit(1)).alias("n_points"))
    out = labelled.select("gid", "cp", "estado_name", G.polygon_area("geom").alias("area_m2")).join(counts, "gid", "left")
    out = out.withColumn("n_points", F.coalesce(F.col("n_points"), F.lit(0).cast("long")))
    return out.select(
        "gid", "cp", "estado_name", "n_points", "area_m2",
        F.when(F.col("area_m2") > 0, F.col("n_points") / (F.col("area_m2") / 1_000_000.0)).alias("density_km2"),
    )


def orphan_reasons(spark: SparkSession, base: str) -> DataFrame:
    """Why each orphan found no area: no_point, multi, unnamed_area, boundary, hole or outside."""
    v = validated_addresses(spark, base)
    labelled = label_postal_areas_full(spark, base)
    orphans = v.where(F.col("postcode_validado").isNull()).select("gid", "geom")
    areas = labelled.select(F.col("cp").isNull().alias("_cp_null"), "cp", F.col("gid").alias("area_gid"), "geom")
    pts = orphans.withColumn("_pt", F.expr("CASE WHEN size(geom) = 1 THEN get(geom, 0) END"))
    joined = with_candidates(pts, "_pt", stored_index(areas, ["_cp_null", "cp", "area_gid"]))
    c1, c2, c3, e1, e2 = (G._v(n) for n in ("c", "c", "c", "e", "e"))
    def box(c):
        return f"_pt.x >= {c}.xmin AND _pt.x <= {c}.xmax AND _pt.y >= {c}.ymin AND _pt.y <= {c}.ymax"

    inside_null = f"exists(cands, {c1} -> {box(c1)} AND {c1}.k._cp_null AND {G.strictly_inside_sql('_pt.x', '_pt.y', f'{c1}.edges')})"
    on_boundary = f"exists(cands, {c2} -> {box(c2)} AND exists({c2}.edges, {e1} -> {G.on_edge_sql('_pt.x', '_pt.y', e1)}))"
    shell_only = f"filter({c3}.edges, {e2} -> {e2}.r = 0)"
    in_hole = (f"exists(cands, {c3} -> {box(c3)} AND {G.strictly_inside_sql('_pt.x', '_pt.y', shell_only)} "
               f"AND NOT {G.strictly_inside_sql('_pt.x', '_pt.y', f'{c3}.edges')})")
    reason = F.expr(
        f"CASE WHEN geom IS NULL OR size(geom) = 0 THEN 'no_point' WHEN size(geom) > 1 THEN 'multi' "
        f"WHEN {inside_null} THEN 'unnamed_area' WHEN {on_boundary} THEN 'boundary' "
        f"WHEN {in_hole} THEN 'hole' ELSE 'outside' END"
    )
    return joined.select("gid", reason.alias("reason"))


def along_curve(cell_x: str, cell_y: str) -> Column:
    """Place of a grid cell on a Z-shaped curve through all cells, on which neighbours mostly stay close; NULL without a cell.

    The bits of both cell numbers take turns.
    """
    bits = [f"shiftleft(shiftright({cell} + {1 << 29}L, {i}) & 1L, {2 * i + n})" for i in range(30) for n, cell in enumerate((cell_y, cell_x))]
    return F.expr(" | ".join(bits))


def write_clustered(points: DataFrame, path: str, cell_size: float = CELL_SIZE_M) -> None:
    """Write address points, cell by cell along a curve, to ``path/data``, and the range of each file to ``path/manifest``.

    A file's range spans all members of its addresses, so an area query knows
    which files to open before it opens any.
    """
    cell = lambda axis: F.expr(f"CASE WHEN size(geom) > 0 THEN CAST(floor(get(geom, 0).{axis} / {float(cell_size)!r}D) AS BIGINT) END")
    df = points.withColumn("cell_x", cell("x")).withColumn("cell_y", cell("y"))
    # gid in the range key splits a hot cell (a dense city) over several files; their number follows the data
    curve = along_curve("cell_x", "cell_y")
    (df.repartitionByRange(curve, "gid").sortWithinPartitions(curve, "gid")
       .write.mode("errorifexists").parquet(path + "/data"))
    end = lambda pick, axis: pick(F.transform("geom", lambda p: p[axis]))
    ranges = df.sparkSession.read.parquet(path + "/data").select(
        F.col("_metadata.file_path").alias("file"), "cell_x", "cell_y",
        *(end(pick, axis).alias(f"{name}_{axis}") for name, pick in (("min", F.array_min), ("max", F.array_max)) for axis in "xy"))
    manifest = ranges.groupBy("file").agg(
        *(pick(f"cell_{axis}").alias(f"{name}_cell_{axis}") for name, pick in (("min", F.min), ("max", F.max)) for axis in "xy"),
        *(pick(f"{name}_{axis}").alias(f"{name}_{axis}") for name, pick in (("min", F.min), ("max", F.max)) for axis in "xy"),
        F.count(F.lit(1)).alias("n_rows"))
    manifest.write.mode("errorifexists").parquet(path + "/manifest")


def cluster_points_spatially(spark: SparkSession, base: str, cell_size: float = CELL_SIZE_M) -> DataFrame:
    """Store the address points by grid cell, for area queries, and return the stored rows."""
    path = work_dir(spark, "address_points_by_cell")
    write_clustered(Tables(spark, base).address_points, path, cell_size)
    return spark.read.parquet(path + "/data")


def files_in_window(spark: SparkSession, path: str, window: tuple[float, float, float, float]) -> list[str]:
    """Files of a clustered store whose range meets the window (xmin, ymin, xmax, ymax)."""
    xmin, ymin, xmax, ymax = map(F.lit, window)
    meets = (F.col("min_x") <= xmax) & (F.col("max_x") >= xmin) & (F.col("min_y") <= ymax) & (F.col("max_y") >= ymin)
    return sorted(r.file for r in spark.read.parquet(path + "/manifest").where(meets).select("file").collect())


def read_window(spark: SparkSession, path: str, window: tuple[float, float, float, float]) -> DataFrame:
    """Addresses of a clustered store with a member in the window or on its border; other files are not opened."""
    xmin, ymin, xmax, ymax = map(F.lit, window)
    schema = spark.read.parquet(path + "/data").schema
    files = files_in_window(spark, path, window)
    rows = spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)
    inside = F.exists("geom", lambda p: p["x"].between(xmin, xmax) & p["y"].between(ymin, ymax))
    return rows.where(inside).drop("cell_x", "cell_y")


def addresses_in_window(spark: SparkSession, base: str) -> DataFrame:
    """Fetch the addresses in the bounding rectangle of the first municipality that has a shape."""
    t = Tables(spark, base)
    path = work_dir(spark, "address_points_by_cell")
    write_clustered(t.address_points, path)
    first = t.municipalities.select("cvegeo", G.envelope("geom").alias("e")).where("e IS NOT NULL").orderBy("cvegeo").select("e.*").first()
    return read_window(spark, path, tuple(first)) if first else t.address_points.where("false")


PRODUCT_VALUES = ["postcode", "estado", "cidade"]


def product_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Addresses whose postcode, state or municipality differs between two products, with both sets of values."""
    side = lambda df, name: df.select("gid", *(F.col(c).alias(f"{c}_{name}") for c in PRODUCT_VALUES))
    same = lambda c: F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after"))
    both = side(before, "before").join(side(after, "after"), "gid")
    changed = both.where(~(same("postcode") & same("estado") & same("cidade")))
    return changed.select("gid", *(f"{c}_{when}" for c in PRODUCT_VALUES for when in ("before", "after")))


def delivered_postal_areas(spark: SparkSession, base: str) -> DataFrame:
    """The polygons of the new postal delivery with repaired shapes, stored once per session and input state."""
    def build() -> DataFrame:
        return repair_geometries(load_postal_shapefiles(spark, base).select("gid", "cp", "source_file", "geom")).drop("was_valid")
    return stored_once(spark, "delivered_postal", [table_path(base, "postal_files")], build)


def edition_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per postcode of two postal layers with valid shapes: added, removed, same or redrawn, with its areas.

    Land below a square metre counts as none.
    """
    codes = before.select("cp", F.lit(1).alias("b"), F.lit(0).alias("a")).unionByName(after.select("cp", F.lit(0).alias("b"), F.lit(1).alias("a")))
    codes = codes.where("cp IS NOT NULL").groupBy("cp").agg(F.max("b").alias("b"), F.max("a").alias("a"))
    land = lambda c: F.when(F.col(c) >= 1, F.col(c)).otherwise(0.0)
    out = codes.join(territory_changes(before, after, "cp"), "cp", "left").withColumns({c: land(c) for c in ("before", "after", "changed")})
    status = F.when(F.col("b") == 0, "added").when(F.col("a") == 0, "removed").when(F.col("changed") == 0, "same").otherwise("redrawn")
    return out.select("cp", status.alias("status"), F.col("before").alias("area_before_m2"), F.col("after").alias("area_after_m2"), F.col("changed").alias("changed_m2"))


def postal_edition_changes(spark: SparkSession, base: str) -> DataFrame:
    """What the new postal delivery changes in the land of each postcode."""
    return edition_changes(repaired_inputs(spark, base)[0], delivered_postal_areas(spark, base))


def product_diff_between_runs(spark: SparkSession, base: str) -> DataFrame:
    """What the new postal delivery changes in the product; the results of both runs are stored side by side."""
    areas = labelled_layer(spark, base, delivered_postal_areas(spark, base))
    before = store(A.final_projection(validated_addresses(spark, base)), "product_before")
    after = store(A.final_projection(A.validate(staging_table(spark, base), areas)), "product_after")
    return product_changes(before, after)


def consolidate_address_sources(spark: SparkSession, base: str) -> DataFrame:
    """One stored table of all address records, with values of the postal area that holds each, else their own."""
    t = Tables(spark, base)
    columns = ["source", "source_id", "via", "hnum", "nsvia", "latitude", "longitude"]
    own = lambda postcode, estado, cidade: F.struct(*(F.col(v).alias(c) if v else F.lit(None).cast("string").alias(c)
                                                      for c, v in zip(PRODUCT_VALUES, (postcode, estado, cidade), strict=True))).alias("own")

    points = A.with_degrees(staging_table(spark, base)).select(
        F.lit("points").alias("source"), F.col("gid").cast("string").alias("source_id"), *columns[2:], own("postcode_original", None, None), "geom")

    at = F.when(F.col("x").isNotNull(), F.array(F.struct("x", "y")))
    lines = geocode_csv_addresses(spark, base).select(
        F.lit("csv").alias("source"), F.concat_ws(":", "source_file", "line_no").alias("source_id"), *columns[2:], own(None, "estado", "cidade"), at.alias("geom"))

    level = lambda i: F.get(F.col("address_levels"), F.lit(i))["value"]
    records = W.with_wkb_point(t.open_addresses.where("country = 'MX'"), "geometry", "_pt").withColumns(
        {"_plane": P.to_plane(F.col("_pt.x"), F.col("_pt.y")), "_state": level(0), "_town": level(1)})
    records = records.select(
        F.lit("open").alias("source"), F.col("id").alias("source_id"), F.col("street").alias("via"), F.col("number").alias("hnum"), F.lit(None).cast("string").alias("nsvia"),
        F.col("_pt.y").alias("latitude"), F.col("_pt.x").alias("longitude"), own("postcode", "_state", "_town"), F.when(F.col("_plane.x").isNotNull(), F.array("_plane")).alias("geom"))

    everything = points.unionByName(lines).unionByName(records).withColumn("record", F.struct("source", "source_id"))
    located = locate_points(everything, A.area_layer(label_postal_areas_full(spark, base)), "record", "geom", A.AREA_KEYS)
    found = {"postcode": "cp", "estado": "estado_name", "cidade": "municipio_name"}
    values = [F.coalesce(F.col(f"hit.{found[c]}"), F.col(f"own.{c}")).alias(c) for c in ("estado", "cidade", "postcode")]
    return store(located.select("source", "source_id", *values[:2], *columns[2:], values[2]), "consolidated_addresses")


def merge_duplicate_addresses(spark: SparkSession, base: str) -> DataFrame:
    """The consolidated addresses with each real address once, stored."""
    return store(merge_records(consolidate_address_sources(spark, base)), "merged_addresses")
