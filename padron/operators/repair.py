"""Validity audit and even-odd repair of polygon layers.

The audit checks shapes in Arrow batches (see :mod:`padron.functions.validity`).
Repair touches only the rows the audit rejects: the valid rows pass through
untouched (vertex for vertex); the few invalid rows are rebuilt on executors in
Arrow batches (``mapInArrow``).

Rebuilding follows the even-odd rule over the geometry's linework: a point is
inside when it lies inside an odd number of the input rings.  The edges are
split at every crossing, segments covered an even number of times cancel,
the remaining ones are oriented with the inside on their left, traced into
rings, split at repeated vertices into simple loops, and loops are sorted
into shells (counter-clockwise) and holes (clockwise, given to the smallest
shell containing them).  Point and line debris drops out by construction; a
shape covering no area becomes an empty multipolygon.
"""

from __future__ import annotations

import math
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.validity import with_validity
from ..session import store
from .spatial import spread

# ---------------------------------------------------------------------------
# per-geometry ring rebuilding (small helper run inside mapInArrow)
# ---------------------------------------------------------------------------


def _segments(geom):
    segs = []
    for part in geom or []:
        for ring in part or []:
            pts = [(float(p["x"]), float(p["y"])) for p in ring or [] if p is not None]
            if len(pts) > 1 and pts[0] != pts[-1]:
                pts.append(pts[0])
            for a, b in zip(pts, pts[1:]):
                if a != b:
                    segs.append((a, b))
    return segs


def _cross(o, a, b):
    return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])


def _on_segment(p, a, b):
    return (
        _cross(a, b, p) == 0
        and min(a[0], b[0]) <= p[0] <= max(a[0], b[0])
        and min(a[1], b[1]) <= p[1] <= max(a[1], b[1])
    )


def _split_points(segs):
    cuts = [set([a, b]) for a, b in segs]
    boxes = [(min(a[0], b[0]), max(a[0], b[0]), min(a[1], b[1]), max(a[1], b[1])) for a, b in segs]
    order = sorted(range(len(segs)), key=lambda i: boxes[i][0])
    for ii, i in enumerate(order):
        a, b = segs[i]
        bi = boxes[i]
        for j in order[ii + 1:]:
            bj = boxes[j]
            if bj[0] > bi[1]:
                break
            if bj[2] > bi[3] or bi[2] > bj[3]:
                continue
            c, d = segs[j]
            for p in (c, d):
                if _on_segment(p, a, b):
                    cuts[i].add(p)
            for p in (a, b):
                if _on_segment(p, c, d):
                    cuts[j].add(p)
            d1, d2 = _cross(a, b, c), _cross(a, b, d)
            d3, d4 = _cross(c, d, a), _cross(c, d, b)
            if ((d1 > 0 > d2) or (d1 < 0 < d2)) and ((d3 > 0 > d4) or (d3 < 0 < d4)):
                t = d3 / (d3 - d4)
                p = (a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1]))
                cuts[i].add(p)
                cuts[j].add(p)
    return cuts


def _inside_even_odd(p, segs):
    x, y = p
    inside = False
    for (x1, y1), (x2, y2) in segs:
        if (y1 > y) != (y2 > y):
            xi = x1 + (y - y1) * (x2 - x1) / (y2 - y1)
            if x < xi:
                inside = not inside
    return inside


def _ring_area(ring):
    x0, y0 = ring[0]
    s = 0.0
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        s += (x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0)
    return s / 2.0


def _simple_loops(vertices):
    """Split a closed vertex walk at repeated vertices into simple closed loops."""
    loops, stack, seen = [], [], {}
    for v in vertices[:-1]:
        if v in seen:
            k = seen[v]
            loop = stack[k:] + [v]
            for w in stack[k + 1:]:
                seen.pop(w, None)
            del stack[k + 1:]
            loops.append(loop)
        else:
            seen[v] = len(stack)
            stack.append(v)
    if len(stack) >= 3:
        loops.append(stack + [stack[0]])
    return [lp for lp in loops if len(lp) >= 4]


def rebuild_even_odd(geom):
    """A valid multipolygon covering the points inside an odd number of rings of ``geom``."""
    if geom is None:
        return None
    segs = _segments(geom)
    if not segs:
        return []
    cuts = _split_points(segs)
    count = defaultdict(int)
    for (a, b), pts in zip(segs, cuts):
        dx, dy = b[0] - a[0], b[1] - a[1]
        along = sorted(pts, key=lambda p: (p[0] - a[0]) * dx + (p[1] - a[1]) * dy)
        for p, q in zip(along, along[1:]):
            if p != q:
                count[(min(p, q), max(p, q))] += 1
    odd = [k for k, n in count.items() if n % 2 == 1]
    out_edges = defaultdict(list)
    for p, q in odd:
        mx, my = (p[0] + q[0]) / 2.0, (p[1] + q[1]) / 2.0
        length = math.hypot(q[0] - p[0], q[1] - p[1])
        nx, ny = -(q[1] - p[1]) / length, (q[0] - p[0]) / length
        eps = length * 1e-7
        left_in = _inside_even_odd((mx + nx * eps, my + ny * eps), segs)
        right_in = _inside_even_odd((mx - nx * eps, my - ny * eps), segs)
        if left_in and not right_in:
            out_edges[p].append(q)
        elif right_in and not left_in:
            out_edges[q].append(p)
    used = set()
    rings = []
    for start in list(out_edges):
        for first in list(out_edges[start]):
            if (start, first) in used:
                continue
            walk = [start]
            u, v = start, first
            used.add((u, v))
            while True:
                walk.append(v)
                if v == start and len(walk) > 2:
                    break
                back = math.atan2(u[1] - v[1], u[0] - v[0])
                best, best_turn = None, None
                for w in out_edges[v]:
                    if (v, w) in used:
                        continue
                    ang = math.atan2(w[1] - v[1], w[0] - v[0])
                    turn = (back - ang) % (2 * math.pi)
                    if turn == 0:
                        turn = 2 * math.pi
                    if best_turn is None or turn < best_turn:
                        best, best_turn = w, turn
                if best is None:
                    break
                used.add((v, best))
                u, v = v, best
            if walk[-1] == walk[0] and len(walk) >= 4:
                rings.extend(_simple_loops(walk))
    shells, holes = [], []
    for r in rings:
        a = _ring_area(r)
        if a > 0:
            shells.append((a, r))
        elif a < 0:
            holes.append(r)
    parts = [[r] for _, r in shells]
    for h in holes:
        (x1, y1), (x2, y2) = h[0], h[1]
        probe = ((x1 + x2) / 2.0, (y1 + y2) / 2.0)
        best = None
        for idx, (a, s) in enumerate(shells):
            if _inside_even_odd(probe, list(zip(s, s[1:]))) and (best is None or a < shells[best][0]):
                best = idx
        if best is not None:
            parts[best].append(h)
    return [[[{"x": x, "y": y} for x, y in ring] for ring in part] for part in parts]


# ---------------------------------------------------------------------------
# distributed jobs
# ---------------------------------------------------------------------------


def audit_validity(df: DataFrame, geom_col: str = "geom") -> DataFrame:
    """Adds ``is_valid`` (NULL for a NULL geometry)."""
    return with_validity(spread(df), geom_col, "is_valid")


def repair_geometries(df: DataFrame, geom_col: str = "geom") -> DataFrame:
    """Replace invalid geometries by their even-odd repair; valid and NULL rows are untouched.

    Adds ``was_valid`` (the audit result).  The output has the input columns
    in the same order.  The audited table is stored, since both branches of the
    split read it.
    """
    cols = df.columns
    audited = store(with_validity(spread(df), geom_col, "was_valid"), "audited_shapes")
    keep = audited.where(F.col("was_valid") | F.col("was_valid").isNull())
    bad = audited.where(~F.col("was_valid"))
    schema = bad.schema

    def fix(batches):
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                row[geom_col] = rebuild_even_odd(row[geom_col])
            yield pa.RecordBatch.from_pylist(rows, schema=batch.schema)

    fixed = bad.mapInArrow(fix, schema)
    return keep.unionByName(fixed).select(*cols, "was_valid")
