"""Validity of multipolygons in the simple-features sense.

A multipolygon is valid when its rings are closed, have at least four points
and neither cross nor touch themselves; when different rings meet at single
points only; when holes lie in their shell and outside each other; when the
interiors of its parts are disjoint; and when the interior of each part is
connected.  Repeated consecutive vertices are allowed and winding is free.

One method serves every size: edges are compared only where their boxes
overlap, found by sorting; all decisions are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

_CHUNK = 1 << 20
_ROUNDING = 8 * np.finfo(float).eps


def side(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Sign of the turn a, b, c for rows of points: 1 left, -1 right, 0 exactly straight."""
    left, right = (b[:, 0] - a[:, 0]) * (c[:, 1] - a[:, 1]), (b[:, 1] - a[:, 1]) * (c[:, 0] - a[:, 0])
    turn = left - right
    sign = np.sign(turn)
    for i in np.flatnonzero(np.abs(turn) <= _ROUNDING * (np.abs(left) + np.abs(right))):
        if (a[i] == b[i]).all() or (a[i] == c[i]).all() or (b[i] == c[i]).all():
            sign[i] = 0
            continue
        (ax, ay), (bx, by), (cx, cy) = ((Fraction(float(x)), Fraction(float(y))) for x, y in (a[i], b[i], c[i]))
        exact = (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)
        sign[i] = (exact > 0) - (exact < 0)
    return sign


def box_pairs(low: np.ndarray, high: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs whose boxes meet, some at a time; sorted along the axis that leaves fewer to compare."""
    best = None
    for axis in (0, 1):
        order = np.argsort(low[:, axis], kind="stable")
        count = np.searchsorted(low[order, axis], high[order, axis], side="right") - np.arange(1, len(order) + 1)
        if best is None or count.sum() < best[1].sum():
            best = order, count
    order, count = best
    total, start = np.concatenate([[0], np.cumsum(count)]), 0
    while start < len(order):
        end = max(start + 1, int(np.searchsorted(total, total[start] + _CHUNK, side="right")) - 1)
        first = np.repeat(np.arange(start, end), count[start:end])
        second = first + 1 + np.arange(len(first)) - np.repeat(total[start:end] - total[start], count[start:end])
        i, j = order[first], order[second]
        meet = ((low[i] <= high[j]) & (low[j] <= high[i])).all(axis=1)
        yield i[meet], j[meet]
        start = end


def inside(point: np.ndarray, ring: np.ndarray) -> bool:
    """Whether a point that is not on the closed ring lies within it."""
    start, end = ring[:-1], ring[1:]
    spans = (start[:, 1] > point[1]) != (end[:, 1] > point[1])
    start, end = start[spans], end[spans]
    turn = side(start, end, np.broadcast_to(point, start.shape))
    return bool(((turn > 0) == (end[:, 1] > start[:, 1])).sum() % 2)


def is_valid(parts: list[list[np.ndarray]]) -> bool:
    """Validity of a multipolygon given as rings of ``(x, y)`` rows; one without parts is valid."""
    rings, part_of, first_of_part = [], [], []
    for number, part in enumerate(parts):
        first_of_part.append(len(rings))
        if not part:
            return False
        for ring in part:
            if not len(ring) or not np.isfinite(ring).all():
                return False
            ring = ring[np.r_[True, (ring[1:] != ring[:-1]).any(axis=1)]]
            if len(ring) < 4 or (ring[0] != ring[-1]).any():
                return False
            rings.append(ring)
            part_of.append(number)
    if not rings:
        return True
    sizes = np.array([len(r) - 1 for r in rings])
    start, end = np.concatenate([r[:-1] for r in rings]), np.concatenate([r[1:] for r in rings])
    ring_of, place = np.repeat(np.arange(len(rings)), sizes), np.concatenate([np.arange(n) for n in sizes])

    touches: dict[tuple[int, int], list[tuple[int, int, float, float]]] = {}
    for i, j in box_pairs(np.minimum(start, end), np.maximum(start, end)):
        a, b, c, d = start[i], end[i], start[j], end[j]
        turns = side(a, b, c), side(a, b, d), side(c, d, a), side(c, d, b)
        if ((turns[0] * turns[1] < 0) & (turns[2] * turns[3] < 0)).any():
            return False
        straight = (turns[0] == 0) & (turns[1] == 0)
        shared = np.minimum(np.maximum(a, b), np.maximum(c, d)) - np.maximum(np.minimum(a, b), np.minimum(c, d))
        if (straight & (shared.max(axis=1) > 0)).any():
            return False
        gap = np.abs(place[i] - place[j])
        neighbours = (ring_of[i] == ring_of[j]) & ((gap == 1) | (gap == sizes[ring_of[i]] - 1))
        for turn, point, low, high in ((turns[0], c, np.minimum(a, b), np.maximum(a, b)), (turns[1], d, np.minimum(a, b), np.maximum(a, b)),
                                       (turns[2], a, np.minimum(c, d), np.maximum(c, d)), (turns[3], b, np.minimum(c, d), np.maximum(c, d))):
            on = np.flatnonzero((turn == 0) & ((low <= point) & (point <= high)).all(axis=1) & ~neighbours)
            if (ring_of[i[on]] == ring_of[j[on]]).any():
                return False
            for k in on:
                x, y = map(float, point[k])
                touches.setdefault((int(ring_of[i[k]]), int(ring_of[j[k]])), []).append((int(i[k]), int(j[k]), x, y))
                touches.setdefault((int(ring_of[j[k]]), int(ring_of[i[k]])), []).append((int(j[k]), int(i[k]), x, y))

    # rings of a part and the points where they meet: a cycle cuts the interior in two
    root: dict[object, object] = {}

    def find(node: object) -> object:
        while root.setdefault(node, node) != node:
            node = root[node]
        return node

    for ring, point in {(a, (part_of[a], x, y)) for (a, b), found in touches.items() if part_of[a] == part_of[b] for _, _, x, y in found}:
        one, two = find(ring), find(point)
        if one == two:
            return False
        root[one] = two

    def after(a: int, b: int, edge: int, origin: np.ndarray) -> bool:
        """Whether ring a is inside ring b just after ``origin``, a point of a's ``edge`` before its end."""
        ahead = [end[edge], *(np.array(p[2:]) for p in touches.get((a, b), ()) if p[0] == edge)]
        past = np.abs(origin - start[edge]).sum()
        stop = min((p for p in ahead if np.abs(p - start[edge]).sum() > past), key=lambda p: np.abs(p - start[edge]).sum())
        return inside((origin + stop) / 2, rings[b])

    # rings that meet at two points or more may still cross there
    for (a, b), found in touches.items():
        if a < b and len({p[2:] for p in found}) > 1:
            starts = {(p[0], p[2:]) for p in found if p[2:] != tuple(end[p[0]])}
            if len({after(a, b, edge, np.array(point)) for edge, point in starts}) > 1:
                return False

    first_edge = np.concatenate([[0], np.cumsum(sizes)])
    within = lambda a, b: after(a, b, first_edge[a], rings[a][0])

    low, high = np.array([r.min(axis=0) for r in rings]), np.array([r.max(axis=0) for r in rings])
    shell = np.zeros(len(rings), dtype=bool)
    shell[first_of_part] = True
    owner = np.array(first_of_part)[part_of]
    if any((low[h] < low[owner[h]]).any() or (high[h] > high[owner[h]]).any() or not within(h, owner[h]) for h in np.flatnonzero(~shell)):
        return False
    holes = {s: [h for h in range(s + 1, len(rings)) if owner[h] == s] for s in first_of_part} if len(rings) > len(parts) else {}
    for i, j in box_pairs(low, high):
        alike = (shell[i] & shell[j]) | (~shell[i] & ~shell[j] & (owner[i] == owner[j]))
        for a, b in zip(i[alike].tolist(), j[alike].tolist(), strict=True):
            for inner, outer in ((a, b), (b, a)):
                if (low[inner] >= low[outer]).all() and (high[inner] <= high[outer]).all() and within(inner, outer):
                    if not shell[inner] or not any(within(inner, h) for h in holes.get(outer, ())):
                        return False
    return True


def _geometries(column: pa.Array) -> Iterator[list[list[np.ndarray]] | None]:
    """Multipolygons of an Arrow column as rings of ``(x, y)`` rows; null stays None."""
    # a list column without rows may come without the buffer that flatten() reads
    inner = lambda lists: lists.flatten() if len(lists) else pa.array([], lists.type.value_type)
    rings_column = inner(column)
    points_column = inner(rings_column)
    points = inner(points_column)
    xy = np.stack([np.asarray(points.field(k).cast(pa.float64()).to_numpy(zero_copy_only=False), dtype=float) for k in (0, 1)], axis=1)
    if points.null_count:
        xy[~np.asarray(points.is_valid())] = np.nan
    counts = [np.nan_to_num(c.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64) for c in (column, rings_column, points_column)]
    part = ring = point = 0
    for known, n_parts in zip(column.is_valid().to_pylist(), counts[0], strict=True):
        parts = []
        for n_rings in counts[1][part:part + n_parts]:
            rings = []
            for n_points in counts[2][ring:ring + n_rings]:
                rings.append(xy[point:point + n_points])
                point += n_points
            ring += n_rings
            parts.append(rings)
        part += n_parts
        yield parts if known else None


@F.arrow_udf(BooleanType())
def _valid(column: pa.Array) -> pa.Array:
    return pa.array([None if g is None else is_valid(g) for g in _geometries(column)], pa.bool_())


def valid_geometry(geom: Column | str) -> Column:
    """Validity of a multipolygon column; NULL for NULL, true when empty."""
    return _valid(geom)


def with_validity(df: DataFrame, geom_col: str = "geom", out_col: str = "is_valid") -> DataFrame:
    """Add ``out_col``, the validity of ``geom_col``."""
    return df.withColumn(out_col, valid_geometry(F.col(f"`{geom_col}`")))
