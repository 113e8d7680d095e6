"""Spatial joins expressed as equi-joins on grid cells.

A bare spatial predicate in a join condition becomes a nested-loop join in
Spark.  Both joins here turn it into a hash join on an integer grid cell:

* :func:`locate_points` / :func:`points_in_areas` (point in polygon).  Each
  area part is filed under the few cells it covers on a grid of its own size,
  carrying only the edges that meet the cell's horizontal band to the right of
  its left side -- exactly the edges a rightward ray from a point in that cell
  can cross.  A point joins one index row per grid level in use.  The index is
  built from the fixed area table, so it is broadcast when its measured size is
  under ``padron.index.broadcastMaxBytes``; grid levels beyond it shuffle both
  sides on the cell, and adaptive execution splits hot cells (a capital city
  holds a large share of all points).
* :func:`polygon_pairs` (polygon overlay).  Envelopes are exploded to cells,
  equi-joined, and each pair is kept only in the cell holding the lower-left
  corner of the envelopes' intersection, so no distinct is needed.  Overlap
  areas are integrated from edge pairs, one vertical strip at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import geometry as G
from ..session import conf_int, store

BROADCAST_KEY = "padron.index.broadcastMaxBytes"
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
MIN_OVERLAP_M2 = 0.001


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a small, compute-heavy table over the cluster before per-row geometry work.

    Boundary tables arrive as a few files, so without this one task would do
    all the vertex loops.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def spread_few_files(df: DataFrame) -> DataFrame:
    """Deal the rows out to all cores if they come from far fewer files than there are cores."""
    files = len(df.inputFiles())
    return spread(df) if 0 < 4 * files <= df.sparkSession.sparkContext.defaultParallelism else df


def materialize(df: DataFrame) -> DataFrame:
    """Make every column a plain attribute before array loops refer to it.

    The optimizer inlines a computed column into the projection that uses
    it; inside an array lambda that would recompute it for every element.
    A one-row-per-row generator is a barrier the inlining does not cross,
    at the cost of one pass over the row.
    """
    packed = df.select(F.explode(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))).alias("_row"))
    return packed.select(*[F.col(f"_row.`{c}`").alias(c) for c in df.columns])


def _cells(lo: Column, hi: Column, size: float) -> Column:
    return F.sequence(F.floor(lo / F.lit(size)).cast("long"), F.floor(hi / F.lit(size)).cast("long"))


def median_extent(df: DataFrame, geom_col: str = "geom") -> float:
    """Median of max(width, height) of the non-empty geometries (a small aggregate)."""
    row = (
        df.select(G.envelope(geom_col).alias("e"))
        .where(F.col("e").isNotNull())
        .select(F.percentile_approx(F.greatest(F.col("e.xmax") - F.col("e.xmin"), F.col("e.ymax") - F.col("e.ymin")), 0.5).alias("m"))
        .first()
    )
    value = row["m"] if row is not None else None
    if value is None or not math.isfinite(value) or value <= 0:
        return 1000.0
    return float(value)


# ---------------------------------------------------------------------------
# point in polygon
# ---------------------------------------------------------------------------

def build_area_index(areas: DataFrame, key_cols: list[str], geom_col: str = "geom") -> DataFrame:
    """One row per grid cell: ``level, cx, cy, cands``.

    The cells of level L are ``4 ** L`` wide.  Each part of an area is filed at
    the level whose cells are about as large as the part, so it covers at most
    nine of them, whatever its size.  A candidate is ``struct(k, xmin, ymin,
    xmax, ymax, edges)`` for one part of one area: ``k`` holds the key columns
    in sort order (the caller puts its preference first, e.g. "cp NULL last,
    then gid") and each edge carries its ring number ``r`` (0 for the shell).
    Candidates stand in the order of their keys.
    """
    keys = F.struct(*[F.col(c) for c in key_cols]).alias("k")
    parts = areas.select(keys, F.explode(F.col(geom_col)).alias("part")).where(F.size("part") > 0)
    parts = parts.select("k", "part", F.expr(G.envelope_sql("array(part)")).alias("env")).where(F.col("env").isNotNull())
    extent = F.greatest(F.expr("env.xmax - env.xmin"), F.expr("env.ymax - env.ymin"), F.lit(1e-9))
    parts = parts.withColumn("level", F.ceil(F.log(extent / 2) / math.log(4)).cast("int")).withColumn("s", F.pow(F.lit(4.0), "level"))
    span = lambda low, high: F.explode(F.sequence(F.floor(F.col(low) / F.col("s")).cast("long"), F.floor(F.col(high) / F.col("s")).cast("long")))
    cells = parts.select("*", span("env.xmin", "env.xmax").alias("cx")).select("*", span("env.ymin", "env.ymax").alias("cy"))
    e, r, ri, f = G._v("e"), G._v("r"), G._v("ri"), G._v("f")
    ringed = (f"flatten(transform(part, ({r}, {ri}) -> transform({G.ring_edges_sql(r)}, {f} -> "
              f"named_struct('x1', {f}.x1, 'y1', {f}.y1, 'x2', {f}.x2, 'y2', {f}.y2, 'r', {ri}))))")
    edges = F.expr(
        f"filter({ringed}, {e} -> greatest({e}.y1, {e}.y2) >= cy * s "
        f"AND least({e}.y1, {e}.y2) <= (cy + 1) * s AND greatest({e}.x1, {e}.x2) >= cx * s)"
    )
    cand = F.struct(
        F.col("k"), F.col("env.xmin").alias("xmin"), F.col("env.ymin").alias("ymin"),
        F.col("env.xmax").alias("xmax"), F.col("env.ymax").alias("ymax"), edges.alias("edges"),
    )
    return cells.groupBy("level", "cx", "cy").agg(F.sort_array(F.collect_list(cand)).alias("cands"))


def _contains_sql(pt: str, c: str) -> str:
    return (f"{pt}.x >= {c}.xmin AND {pt}.x <= {c}.xmax AND {pt}.y >= {c}.ymin AND {pt}.y <= {c}.ymax "
            f"AND {G.strictly_inside_sql(f'{pt}.x', f'{pt}.y', f'{c}.edges')}")


def member_hits_sql(pt: str, cands: str) -> str:
    """Keys of the candidates strictly containing one point, in candidate order, without repeats."""
    c, h = G._v("c"), G._v("h")
    return f"array_distinct(transform(filter({cands}, {c} -> {_contains_sql(pt, c)}), {h} -> {h}.k))"


def first_hit_sql(pt: str, cands: str) -> str:
    """Key of the first candidate strictly containing one point, or NULL; later ones are not tested."""
    acc, c = G._v("acc"), G._v("c")
    return f"aggregate({cands}, get({cands}, -1).k, ({acc}, {c}) -> CASE WHEN {acc} IS NOT NULL THEN {acc} WHEN {_contains_sql(pt, c)} THEN {c}.k END)"


def with_candidates(points: DataFrame, point: str, index: DataFrame, keep: Callable[[str, str], str] = lambda point, cands: cands,
                    merge: Callable[[Column], Column] = lambda levels: F.flatten(F.array_compact(levels))) -> DataFrame:
    """Add ``cands``, the areas of a stored index that may contain the SQL expression ``point``; one lookup per level in use.

    ``keep`` gives the SQL for what stays of each level's candidates.  It is
    applied right after the lookup, so no outlines travel to the next one.
    ``merge`` makes ``cands`` of the array of what stayed.
    """
    acc, c = G._v("acc"), G._v("c")
    size = F.expr(f"size(cands) * 64 + aggregate(cands, 0L, ({acc}, {c}) -> {acc} + size({c}.edges)) * 40")
    levels = index.groupBy("level").agg(F.sum(size).alias("bytes")).orderBy("bytes", "level").collect()
    room = conf_int(points.sparkSession, BROADCAST_KEY, DEFAULT_BROADCAST_BYTES)
    names = []
    for i, (level, used) in enumerate(levels):
        room -= used
        cells = index.where(F.col("level") == level).select(F.col("cx").alias("_cx"), F.col("cy").alias("_cy"), F.col("cands").alias("_cands"))
        width = repr(4.0 ** level)
        points = points.withColumns({"_cx": F.expr(f"CAST(floor({point}.x / {width}D) AS BIGINT)"), "_cy": F.expr(f"CAST(floor({point}.y / {width}D) AS BIGINT)")})
        points = points.join(F.broadcast(cells) if room >= 0 else cells, ["_cx", "_cy"], "left")
        points = points.withColumn(f"_cands{i}", F.expr(keep(point, "_cands"))).drop("_cx", "_cy", "_cands")
        names.append(f"_cands{i}")
    none = index.select(F.expr(keep("CAST(NULL AS STRUCT<x: DOUBLE, y: DOUBLE>)", "cands")).alias("c")).schema["c"].dataType
    return points.withColumn("cands", merge(F.array(*names) if names else F.array().cast(T.ArrayType(none)))).drop(*names)


def stored_index(areas: DataFrame, key_cols: list[str], geom_col: str = "geom") -> DataFrame:
    return store(build_area_index(areas, key_cols, geom_col), "area_index")


def area_hits(points: DataFrame, areas: DataFrame, id_col: str, geom_col: str, key_cols: list[str],
              area_geom_col: str = "geom", index: DataFrame | None = None, first_only: bool = False) -> DataFrame:
    """Per point row: ``hits``, the sorted array of area keys strictly containing it.

    ``points`` carries ``id_col`` and a multipoint ``geom_col``; every input
    row comes out exactly once (an empty array when nothing contains it).  A
    multipoint is contained when it has a member and all members are.  Rows
    with at most one member (nearly all) are looked up as they are; the others
    are exploded, looked up per member and intersected with a small aggregate.
    ``index`` may hold the stored index of the areas.  With ``first_only`` just
    the first of the ``hits`` is sure to be there, and NULL may stand for none.
    """
    index = stored_index(areas, key_cols, area_geom_col) if index is None else index
    points = materialize(spread_few_files(points))
    g = f"`{geom_col}`"
    every = F.array_sort(F.array_distinct("cands"))
    single = F.expr(f"coalesce(size({g}) <= 1, true)")

    fast = points.where(single).withColumn("_pt", F.expr(f"get({g}, 0)"))
    if first_only:
        fast = with_candidates(fast, "_pt", index, first_hit_sql, F.array_min).withColumn("hits", F.array("cands"))
    else:
        fast = with_candidates(fast, "_pt", index, member_hits_sql).withColumn("hits", every)
    fast = fast.drop("_pt", "cands")

    slow = points.where(~single)
    row = F.struct(*[F.col(f"`{c}`") for c in slow.columns]).alias("_row")
    members = slow.select(row, F.col(id_col).alias("_pid"), F.explode(geom_col).alias("_pt"))
    members = with_candidates(members, "_pt", index, member_hits_sql).withColumn("_h", every)
    a2, h2 = G._v("a"), G._v("h")
    slow = (
        members.groupBy("_pid").agg(F.first("_row").alias("_row"), F.collect_list("_h").alias("_hs"))
        .select("_row.*", F.expr(f"array_sort(aggregate(_hs, _hs[0], ({a2}, {h2}) -> array_intersect({a2}, {h2})))").alias("hits"))
    )
    return fast.unionByName(slow.select(*fast.columns))


def locate_points(points: DataFrame, areas: DataFrame, id_col: str, geom_col: str, key_cols: list[str],
                  area_geom_col: str = "geom", index: DataFrame | None = None) -> DataFrame:
    """Left join of points to the first containing area in key order: adds ``hit`` (a key struct or NULL)."""
    df = area_hits(points, areas, id_col, geom_col, key_cols, area_geom_col, index, first_only=True)
    return df.withColumn("hit", F.try_element_at(F.col("hits"), F.lit(1))).drop("hits")


def points_in_areas(points: DataFrame, areas: DataFrame, id_col: str, geom_col: str, key_cols: list[str],
                    area_geom_col: str = "geom") -> DataFrame:
    """Every (point, area) pair with the point strictly inside: one row per pair, key in ``hit``."""
    df = area_hits(points, areas, id_col, geom_col, key_cols, area_geom_col)
    return df.select("*", F.explode("hits").alias("hit")).drop("hits")


# ---------------------------------------------------------------------------
# polygon overlay
# ---------------------------------------------------------------------------

def envelope_pairs(left: DataFrame, right: DataFrame, left_key: str, right_key: str, cell_size: float, geom_col: str = "geom") -> DataFrame:
    """Pairs of shapes whose envelopes meet, each once: the keys ``lk, rk`` and the envelopes ``le, re``."""
    s = float(cell_size)

    def cells(df: DataFrame, key: str, prefix: str) -> DataFrame:
        e = df.select(F.col(key).alias(f"{prefix}k"), G.envelope(geom_col).alias(f"{prefix}e")).where(F.col(f"{prefix}e").isNotNull())
        e = e.select("*", F.explode(_cells(F.col(f"{prefix}e.xmin"), F.col(f"{prefix}e.xmax"), s)).alias("cx"))
        return e.select("*", F.explode(_cells(F.col(f"{prefix}e.ymin"), F.col(f"{prefix}e.ymax"), s)).alias("cy"))

    rx = F.greatest(F.col("le.xmin"), F.col("re.xmin"))
    ry = F.greatest(F.col("le.ymin"), F.col("re.ymin"))
    met = cells(left, left_key, "l").join(cells(right, right_key, "r"), ["cx", "cy"]).where(
        (F.col("le.xmin") <= F.col("re.xmax")) & (F.col("re.xmin") <= F.col("le.xmax"))
        & (F.col("le.ymin") <= F.col("re.ymax")) & (F.col("re.ymin") <= F.col("le.ymax"))
        & (F.floor(rx / F.lit(s)) == F.col("cx")) & (F.floor(ry / F.lit(s)) == F.col("cy")))
    return met.drop("cx", "cy")


def polygon_pairs(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  cell_size: float | None = None, geom_col: str = "geom", ordered: bool = False) -> DataFrame:
    """Intersecting (touching included) pairs of two polygon layers with their overlap area.

    Returns ``left_key, right_key, overlap`` (square units, below 0.001 as 0).
    ``ordered`` keeps only pairs whose left key is below the right one, for a
    layer compared with itself.  Inputs must already be restricted to valid
    geometries.

    Outlines are cut into vertical strips, and a pair meets strip by strip: a
    row holds the edges of one strip, never a whole outline, and the areas of
    the strips add up.
    """
    if cell_size is None:
        cell_size = max(median_extent(left, geom_col), median_extent(right, geom_col))
    s = float(cell_size)

    boxes = envelope_pairs(left, right, left_key, right_key, s, geom_col)
    pairs = boxes.where((F.col("lk") < F.col("rk")) if ordered else F.lit(True)).select(
        "lk", "rk", F.col("le.ymin").alias("oy"), F.greatest("le.xmin", "re.xmin").alias("from_x"), F.least("le.xmax", "re.xmax").alias("to_x"))
    pairs = store(pairs, "polygon_pairs").withColumn("strip", F.explode(_cells(F.col("from_x"), F.col("to_x"), s)))

    def strips(df: DataFrame, key: str, prefix: str) -> DataFrame:
        """Per strip the outline's edges that reach it: trapezoid edges for areas, all edges for touching."""
        e, f = G._v("e"), G._v("f")
        whole = df.select(F.col(key).alias(f"{prefix}k"), G.envelope(geom_col).alias("e"), G.trapezoid_edges(geom_col).alias("t"), G.geometry_edges(geom_col).alias("g"))
        cut = materialize(whole.where("e is not null")).withColumn("strip", F.explode(_cells(F.col("e.xmin"), F.col("e.xmax"), s)))
        return cut.select(
            f"{prefix}k", "strip",
            F.expr(f"filter(t, {e} -> {e}.xr > strip * {s!r}D AND {e}.xl < (strip + 1) * {s!r}D)").alias(f"{prefix}t"),
            F.expr(f"filter(g, {f} -> greatest({f}.x1, {f}.x2) >= strip * {s!r}D AND least({f}.x1, {f}.x2) <= (strip + 1) * {s!r}D)").alias(f"{prefix}g"))

    lefts, rights = store(strips(left, left_key, "l"), "outline_strips"), store(strips(right, right_key, "r"), "outline_strips")
    met = materialize(pairs.join(lefts.drop("lg"), ["lk", "strip"]).join(rights.drop("rg"), ["rk", "strip"]))
    area = F.expr(G.overlap_area_sql("lt", "rt", "oy", f"(strip * {s!r}D)", f"((strip + 1) * {s!r}D)"))
    areas = store(met.groupBy("lk", "rk").agg(F.sum(area).alias("raw")), "overlap_areas")

    # pairs without a common area still count if their outlines touch
    apart = areas.where(F.col("raw") < MIN_OVERLAP_M2).select("lk", "rk")
    near = pairs.join(apart, ["lk", "rk"], "left_semi").join(lefts.drop("lt"), ["lk", "strip"]).join(rights.drop("rt"), ["rk", "strip"])
    a, b = G._v("a"), G._v("b")
    touching = materialize(near).where(F.expr(f"exists(lg, {a} -> exists(rg, {b} -> {G.segments_intersect_sql(a, b)}))"))
    out = areas.where(F.col("raw") >= MIN_OVERLAP_M2).unionByName(touching.select("lk", "rk").distinct().withColumn("raw", F.lit(0.0)))
    return out.select(F.col("lk").alias(left_key), F.col("rk").alias(right_key), F.col("raw").alias("overlap"))
