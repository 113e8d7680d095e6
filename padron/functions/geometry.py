"""Planar geometry as Spark SQL expressions.

Geometries are plain nested types that Parquet and Catalyst understand:

* point        ``struct<x:double, y:double>``
* multipoint   ``array<point>``
* multipolygon ``array<array<array<point>>>`` (part, ring, vertex); the first
  ring of a part is its shell, later rings are holes, rings are closed.

The ``*_sql`` builders return SQL text over higher-order array functions
(``transform``, ``filter``, ``exists``, ``aggregate``); the plain-named
wrappers turn that text into a :class:`~pyspark.sql.Column`.  All arithmetic
runs inside the JVM next to the data.  Building the expression as text keeps
planning cheap: one parse instead of thousands of client round trips for the
nested lambdas.  Arguments are SQL expressions, normally column names or
lambda variables (an argument that is itself a big expression would be
re-evaluated at each use).  Divisions are guarded because ANSI mode raises on
a zero divisor.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
MULTIPOINT = T.ArrayType(POINT)
RING = T.ArrayType(POINT)
POLYGON = T.ArrayType(RING)
MULTIPOLYGON = T.ArrayType(POLYGON)

_ids = itertools.count()


def _v(prefix: str) -> str:
    """A fresh lambda variable name, so nested lambdas never shadow each other."""
    return f"{prefix}_{next(_ids)}"


# ---------------------------------------------------------------------------
# rings and edges
# ---------------------------------------------------------------------------

def indexes_sql(n: str) -> str:
    """0 .. n-1 as an array; empty when n <= 0."""
    k = _v("k")
    return f"filter(sequence(0, greatest(({n}) - 1, 0)), {k} -> {k} < ({n}))"


def clean_ring_sql(ring: str) -> str:
    """Drop repeated consecutive vertices, which simple-features geometry allows."""
    p, i = _v("p"), _v("i")
    return f"filter({ring}, ({p}, {i}) -> {i} = 0 OR {p} != {ring}[greatest({i} - 1, 0)])"


def ring_edges_sql(ring: str) -> str:
    """Consecutive vertex pairs of a ring as ``struct<x1,y1,x2,y2>``."""
    k = _v("k")
    return (
        f"transform({indexes_sql(f'size({ring}) - 1')}, {k} -> named_struct("
        f"'x1', {ring}[{k}].x, 'y1', {ring}[{k}].y, 'x2', {ring}[{k} + 1].x, 'y2', {ring}[{k} + 1].y))"
    )


def part_edges_sql(part: str) -> str:
    r = _v("r")
    return f"flatten(transform({part}, {r} -> {ring_edges_sql(r)}))"


def geometry_edges_sql(geom: str) -> str:
    p = _v("pt")
    return f"flatten(transform({geom}, {p} -> {part_edges_sql(p)}))"


def ring_signed_area_sql(ring: str) -> str:
    """Signed shoelace area (positive counter-clockwise), relative to the first vertex for precision."""
    acc, e = _v("acc"), _v("e")
    return (
        f"(aggregate({ring_edges_sql(ring)}, 0D, ({acc}, {e}) -> {acc} + "
        f"(({e}.x1 - {ring}[0].x) * ({e}.y2 - {ring}[0].y) - ({e}.x2 - {ring}[0].x) * ({e}.y1 - {ring}[0].y))) / 2D)"
    )


def polygon_area_sql(geom: str) -> str:
    """Per part, shell minus holes (absolute ring areas); empty gives 0, NULL gives NULL."""
    p, r, i, a, b, c, d = (_v(n) for n in ("p", "r", "i", "a", "b", "c", "d"))
    ring_area = f"abs({ring_signed_area_sql(r)})"
    part = f"aggregate(transform({p}, ({r}, {i}) -> CASE WHEN {i} = 0 THEN {ring_area} ELSE -{ring_area} END), 0D, ({a}, {b}) -> {a} + {b})"
    return f"aggregate(transform({geom}, {p} -> {part}), 0D, ({c}, {d}) -> {c} + {d})"


def points_envelope_sql(points: str) -> str:
    """``struct<xmin,ymin,xmax,ymax>`` of an array of points in one pass; NULL when empty."""
    acc, q = _v("acc"), _v("q")
    init = ("named_struct('xmin', CAST('Infinity' AS DOUBLE), 'ymin', CAST('Infinity' AS DOUBLE), "
            "'xmax', CAST('-Infinity' AS DOUBLE), 'ymax', CAST('-Infinity' AS DOUBLE))")
    step = (f"named_struct('xmin', least({acc}.xmin, {q}.x), 'ymin', least({acc}.ymin, {q}.y), "
            f"'xmax', greatest({acc}.xmax, {q}.x), 'ymax', greatest({acc}.ymax, {q}.y))")
    fin = _v("f")
    return (f"aggregate({points}, {init}, ({acc}, {q}) -> {step}, "
            f"{fin} -> CASE WHEN {fin}.xmin = CAST('Infinity' AS DOUBLE) THEN NULL ELSE {fin} END)")


def envelope_sql(geom: str) -> str:
    return points_envelope_sql(f"flatten(flatten({geom}))")


def oriented_sql(geom: str) -> str:
    """Shells counter-clockwise, holes clockwise: the orientation the overlap integral needs."""
    p, r, i = _v("p"), _v("r"), _v("i")
    a1 = ring_signed_area_sql(r)
    a2 = ring_signed_area_sql(r)
    ring = (f"CASE WHEN {i} = 0 THEN (CASE WHEN {a1} < 0 THEN reverse({r}) ELSE {r} END) "
            f"ELSE (CASE WHEN {a2} > 0 THEN reverse({r}) ELSE {r} END) END")
    return f"transform({geom}, {p} -> transform({p}, ({r}, {i}) -> {ring}))"


def trapezoid_edges_sql(geom: str) -> str:
    """Non-vertical edges of the oriented multipolygon as ``struct<xl,yl,xr,yr,s,m>``.

    ``s`` is +1 for edges running right to left (the upper side of a shell)
    and -1 for edges running left to right; ``m`` is the slope.  A polygon's
    indicator function is the signed sum of the regions below its edges,
    which is what :func:`overlap_area_sql` integrates.
    """
    e, f = _v("e"), _v("f")
    return (
        f"transform(filter({geometry_edges_sql(oriented_sql(geom))}, {f} -> {f}.x1 != {f}.x2), {e} -> named_struct("
        f"'xl', least({e}.x1, {e}.x2), 'yl', CASE WHEN {e}.x1 < {e}.x2 THEN {e}.y1 ELSE {e}.y2 END, "
        f"'xr', greatest({e}.x1, {e}.x2), 'yr', CASE WHEN {e}.x1 < {e}.x2 THEN {e}.y2 ELSE {e}.y1 END, "
        f"'s', CASE WHEN {e}.x1 > {e}.x2 THEN 1D ELSE -1D END, "
        f"'m', ({e}.y2 - {e}.y1) / ({e}.x2 - {e}.x1)))"
    )


def overlap_area_sql(edges_a: str, edges_b: str, oy: str, x0: str, x1: str) -> str:
    """Area of the intersection of two valid polygons between ``x0`` and ``x1``, from the trapezoid edges that reach there.

    Each edge pair sharing an x-range adds the signed integral of the lower
    of the two edges over that range (split where they cross).  ``oy`` is a
    baseline near both shapes, for precision.  No intersection shape is built.
    """
    acc, a, acc2, b, t, b2 = (_v(n) for n in ("acc", "a", "acc2", "b", "t", "bb"))
    lo = f"greatest({a}.xl, {b}.xl, {x0})"
    hi = f"least({a}.xr, {b}.xr, {x1})"

    def y_at(e, x):
        return f"({e}.yl + ({x} - {e}.xl) * {e}.m - {oy})"

    terms = (
        f"named_struct('w', {hi} - {lo}, 's', {a}.s * {b}.s, "
        f"'fal', {y_at(a, lo)}, 'far', {y_at(a, hi)}, 'fbl', {y_at(b, lo)}, 'fbr', {y_at(b, hi)})"
    )
    dl = f"({t}.fal - {t}.fbl)"
    dr = f"({t}.far - {t}.fbr)"
    ml = f"least({t}.fal, {t}.fbl)"
    mr = f"least({t}.far, {t}.fbr)"
    u = f"({dl} / ({dl} - {dr}))"
    ym = f"({t}.fal + {u} * ({t}.far - {t}.fal))"
    straight = f"{t}.w * ({ml} + {mr}) / 2D"
    split = f"({u} * {t}.w) * ({ml} + {ym}) / 2D + ((1D - {u}) * {t}.w) * ({ym} + {mr}) / 2D"
    integral = f"{t}.s * (CASE WHEN {dl} * {dr} >= 0 THEN {straight} ELSE {split} END)"
    near = f"filter({edges_b}, {b2} -> least({b2}.xr, {x1}) > greatest({a}.xl, {x0}) AND greatest({b2}.xl, {x0}) < least({a}.xr, {x1}))"
    inner = f"aggregate(transform({near}, {b} -> {terms}), 0D, ({acc2}, {t}) -> {acc2} + {integral})"
    return f"aggregate({edges_a}, 0D, ({acc}, {a}) -> {acc} + {inner})"


def _orient(ax, ay, bx, by, cx, cy) -> str:
    return f"(({bx} - {ax}) * ({cy} - {ay}) - ({by} - {ay}) * ({cx} - {ax}))"


def _o4(a: str, b: str):
    return (
        f"signum({_orient(f'{a}.x1', f'{a}.y1', f'{a}.x2', f'{a}.y2', f'{b}.x1', f'{b}.y1')})",
        f"signum({_orient(f'{a}.x1', f'{a}.y1', f'{a}.x2', f'{a}.y2', f'{b}.x2', f'{b}.y2')})",
        f"signum({_orient(f'{b}.x1', f'{b}.y1', f'{b}.x2', f'{b}.y2', f'{a}.x1', f'{a}.y1')})",
        f"signum({_orient(f'{b}.x1', f'{b}.y1', f'{b}.x2', f'{b}.y2', f'{a}.x2', f'{a}.y2')})",
    )


def segments_intersect_sql(a: str, b: str) -> str:
    """True when two closed segments share a point, touching included."""
    o1, o2, o3, o4 = _o4(a, b)
    box = (
        f"least({a}.x1, {a}.x2) <= greatest({b}.x1, {b}.x2) AND least({b}.x1, {b}.x2) <= greatest({a}.x1, {a}.x2) AND "
        f"least({a}.y1, {a}.y2) <= greatest({b}.y1, {b}.y2) AND least({b}.y1, {b}.y2) <= greatest({a}.y1, {a}.y2)"
    )
    return f"({box} AND {o1} * {o2} <= 0 AND {o3} * {o4} <= 0)"


# ---------------------------------------------------------------------------
# point in polygon
# ---------------------------------------------------------------------------

def crosses_ray_sql(px: str, py: str, e: str) -> str:
    """A rightward ray from (px, py) crosses edge ``e`` (half-open in y)."""
    side = f"(({e}.x2 - {e}.x1) * ({py} - {e}.y1) - ({e}.y2 - {e}.y1) * ({px} - {e}.x1))"
    return f"(({e}.y1 > {py}) != ({e}.y2 > {py}) AND {side} * ({e}.y2 - {e}.y1) > 0)"


def on_edge_sql(px: str, py: str, e: str) -> str:
    side = f"(({e}.x2 - {e}.x1) * ({py} - {e}.y1) - ({e}.y2 - {e}.y1) * ({px} - {e}.x1))"
    return (
        f"({side} = 0 AND {px} >= least({e}.x1, {e}.x2) AND {px} <= greatest({e}.x1, {e}.x2) "
        f"AND {py} >= least({e}.y1, {e}.y2) AND {py} <= greatest({e}.y1, {e}.y2))"
    )


def strictly_inside_sql(px: str, py: str, edges: str) -> str:
    """Odd number of ray crossings and on no edge: strict containment in one polygon part.

    One pass over the edges counts crossings and watches for a boundary hit.
    """
    acc, e, r = _v("acc"), _v("e"), _v("r")
    step = (f"named_struct('c', {acc}.c + CASE WHEN {crosses_ray_sql(px, py, e)} THEN 1 ELSE 0 END, "
            f"'o', {acc}.o OR {on_edge_sql(px, py, e)})")
    return (f"aggregate({edges}, named_struct('c', 0, 'o', false), ({acc}, {e}) -> {step}, "
            f"{r} -> {r}.c % 2 = 1 AND NOT {r}.o)")


def point_in_geometry_sql(pt: str, geom: str) -> str:
    """Strict containment of a point in a multipolygon (inside any part)."""
    p = _v("p")
    return f"exists({geom}, {p} -> {strictly_inside_sql(f'{pt}.x', f'{pt}.y', part_edges_sql(p))})"


# ---------------------------------------------------------------------------
# Column wrappers
# ---------------------------------------------------------------------------

def _name(col: str) -> str:
    return col if ("`" in col or "." in col or "(" in col) else f"`{col}`"


def polygon_area(geom: str) -> Column:
    """Planar area of a multipolygon; winding ignored; empty 0, NULL NULL."""
    return F.expr(polygon_area_sql(_name(geom)))


def envelope(geom: str) -> Column:
    """``struct<xmin,ymin,xmax,ymax>`` of a multipolygon; NULL without vertices."""
    return F.expr(envelope_sql(_name(geom)))


def trapezoid_edges(geom: str) -> Column:
    return F.expr(trapezoid_edges_sql(_name(geom)))


def geometry_edges(geom: str) -> Column:
    return F.expr(geometry_edges_sql(_name(geom)))


def single_point(multipoint) -> Column:
    """The only member of a multipoint; NULL for NULL, empty or multi-member input."""
    mp = F.col(multipoint) if isinstance(multipoint, str) else multipoint
    return F.when(F.size(mp) == 1, mp[0])
