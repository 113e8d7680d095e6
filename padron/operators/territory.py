"""Land covered by groups of polygons: before and after a change, or within the borders of a frame.

The polygons of a group may repeat or overlap; land under any of them counts
once.  A group's land is cut into cells, as many as its edges need, and each cell
into upright strips in which no two edges cross.  Going up through a strip, every
edge enters or leaves its polygon, so the number of polygons over each piece of
the strip is known, for all owners at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..session import store
from .spatial import envelope_pairs, median_extent

EDGES_PER_CELL = 2000
_AT_ONCE = 1 << 21  # pairs of edges, or of strips and edges, looked at together


def _crossings(x1: np.ndarray, y1: np.ndarray, x2: np.ndarray, y2: np.ndarray) -> np.ndarray:
    """Where edges that run from left to right cross each other, as x."""
    slope, out, step = (y2 - y1) / (x2 - x1), [], max(1, _AT_ONCE // len(x1))
    for start in range(0, len(x1), step):
        i = slice(start, start + step)
        low, high = np.maximum(x1[i, None], x1), np.minimum(x2[i, None], x2)
        a, b = np.nonzero(low < high)
        low, high = low[a, b], high[a, b]
        a += start
        above = lambda x: y1[a] + (x - x1[a]) * slope[a] - y1[b] - (x - x1[b]) * slope[b]
        left, right = above(low), above(high)
        met = left * right < 0
        out.append(low[met] + (high - low)[met] * left[met] / (left - right)[met])
    return np.concatenate(out)


def _strips(polygon: np.ndarray, edges: np.ndarray, width: float, height: float) -> Iterator[tuple[np.ndarray, ...]]:
    """Cut the cell between (0, 0) and (width, height) into strips, and list the edges over each one from bottom to top.

    ``edges`` has the columns x1, y1, x2, y2 and holds every edge of the
    polygons that reaches over the width, however high or low.  Yields, for some
    strips at a time, the strip and the index of each edge met, 1 where the edge
    enters its polygon and -1 where it leaves, and the area between it and the next edge.
    """
    sloped = np.flatnonzero(edges[:, 0] != edges[:, 2])
    polygon, edges = polygon[sloped], edges[sloped]
    if not len(edges):
        return
    turned = edges[:, 0] > edges[:, 2]
    x1, y1, x2, y2 = np.where(turned[:, None], edges[:, [2, 3, 0, 1]], edges).T
    slope = (y2 - y1) / (x2 - x1)
    level = slope == 0
    borders = [x1 + (h - y1) / np.where(level, 1, slope) for h in (0, height)]  # where edges leave the cell at its bottom or top
    borders = [b[~level & (b > x1) & (b < x2)] for b in borders]
    cuts = np.unique(np.clip(np.concatenate([[0, width], x1, x2, *borders, _crossings(x1, y1, x2, y2)]), 0, width))
    middle, wide, step = (cuts[1:] + cuts[:-1]) / 2, np.diff(cuts), max(1, _AT_ONCE // len(x1))
    for start in range(0, len(middle), step):
        x = middle[start:start + step]
        strip, edge = np.nonzero((x1 <= x[:, None]) & (x2 > x[:, None]))  # an even number of each polygon's edges, also on a vertex
        if not len(edge):
            continue
        y = np.clip(y1[edge] + (x[strip] - x1[edge]) * slope[edge], 0, height)
        order = np.lexsort((y, polygon[edge], strip))
        first = np.r_[True, (np.diff(strip[order]) != 0) | (np.diff(polygon[edge][order]) != 0)]
        place = np.arange(len(order)) - np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))
        enters = np.empty(len(order), dtype=np.int64)
        enters[order] = 1 - 2 * (place % 2)
        order = np.lexsort((y, strip))
        strip, y = strip[order], y[order]
        piece = np.r_[np.where(np.diff(strip) == 0, np.diff(y), 0) * wide[start:start + step][strip[:-1]], 0]
        yield strip, sloped[edge[order]], enters[order], piece


def covered(side: np.ndarray, polygon: np.ndarray, edges: np.ndarray, width: float, height: float) -> tuple[float, float, float]:
    """Area under the polygons of side 0, of side 1, and under those of exactly one side; see ``_strips``."""
    total = np.zeros(3)
    for _, edge, enters, piece in _strips(polygon, edges, width, height):
        over = [np.cumsum(np.where(side[edge] == s, enters, 0)) > 0 for s in (0, 1)]
        total += [piece[over[0]].sum(), piece[over[1]].sum(), piece[over[0] != over[1]].sum()]
    return tuple(total.tolist())


def claimed(owner: np.ndarray, polygon: np.ndarray, edges: np.ndarray, width: float, height: float) -> tuple[float, float]:
    """Area of the frame under no owner's polygons, and under those of two or more owners; see ``_strips``.

    The frame's own edges have the owner -1.
    """
    total = np.zeros(2)
    for strip, edge, enters, piece in _strips(polygon, edges, width, height):
        whose, frame = owner[edge], owner[edge] < 0
        order = np.lexsort((np.arange(len(edge)), strip, whose))
        depth = np.cumsum(enters[order])  # back at 0 after each owner's last edge in a strip
        begins = np.empty(len(edge), dtype=np.int64)
        begins[order] = (depth > 0).astype(int) - (depth - enters[order] > 0)
        inside = np.cumsum(np.where(frame, begins, 0)) > 0
        owners = np.cumsum(np.where(frame, 0, begins))
        total += [piece[inside & (owners == 0)].sum(), piece[inside & (owners > 1)].sum()]
    return tuple(total.tolist())


def _cell(group: pa.Table) -> tuple[np.ndarray, np.ndarray, float, float]:
    """Polygon numbers, edges seen from the cell's corner, and the cell's size."""
    x, y, width, height = (group[name][0].as_py() for name in ("x", "y", "width", "height"))
    edges = np.stack([group[name].to_numpy() - corner for name, corner in (("x1", x), ("y1", y), ("x2", x), ("y2", y))], axis=1)
    return group["polygon"].to_numpy(), edges, width, height


def _row(group: pa.Table, **areas: float) -> pa.Table:
    return pa.Table.from_arrays([group["key"].slice(0, 1), *(pa.array([a]) for a in areas.values())], names=["key", *areas])


def _changes(group: pa.Table) -> pa.Table:
    before, after, changed = covered(group["side"].to_numpy(), *_cell(group))
    return _row(group, before=before, after=after, changed=changed)


def _claims(group: pa.Table) -> pa.Table:
    owner = pc.fill_null(group["owner"].combine_chunks().dictionary_encode().indices, -1).to_numpy(zero_copy_only=False)
    unclaimed, contested = claimed(owner, *_cell(group))
    return _row(group, unclaimed=unclaimed, contested=contested)


def _by_cell(shapes: DataFrame, label: str, framing: str = "true"):
    """The edges of ``shapes`` (``key, polygon, box, edges`` and a label), grouped by key and cell.

    The cells of a key divide the box around its ``framing`` shapes.
    """
    end = lambda pick, name: pick(F.expr(f"CASE WHEN {framing} THEN box.{name} END"))
    whole = shapes.groupBy("key").agg(end(F.min, "xmin").alias("x0"), end(F.min, "ymin").alias("y0"), end(F.max, "xmax").alias("x9"), end(F.max, "ymax").alias("y9"),
                                      F.ceil(F.sqrt(F.sum(F.size("edges")) / EDGES_PER_CELL)).alias("n"))
    whole = whole.select("key", "x0", "y0", "n", ((F.col("x9") - F.col("x0")) / F.col("n")).alias("width"), ((F.col("y9") - F.col("y0")) / F.col("n")).alias("height"))
    whole = whole.where("width > 0 AND height > 0")
    cell = lambda axis, end, size: F.greatest(F.lit(0), F.least(F.col("n") - 1, F.floor((F.col(f"box.{axis}{end}") - F.col(f"{axis}0")) / F.col(size)))).cast("int")
    span = lambda axis, size: F.explode(F.sequence(cell(axis, "min", size), cell(axis, "max", size)))
    placed = shapes.join(whole, "key").select("*", span("x", "width").alias("cx")).select("*", span("y", "height").alias("cy"))
    placed = placed.withColumns({"x": F.expr("x0 + cx * width"), "y": F.expr("y0 + cy * height")})
    e = G._v("e")
    reaching = F.expr(f"filter(edges, {e} -> greatest({e}.x1, {e}.x2) >= x AND least({e}.x1, {e}.x2) <= x + width)")
    edges = placed.select("key", "cx", "cy", label, "polygon", "x", "y", "width", "height", F.explode(reaching).alias("e")).select("*", "e.*").drop("e")
    return edges.groupBy("key", "cx", "cy")


def territory_changes(before: DataFrame, after: DataFrame, key: str, geom: str = "geom") -> DataFrame:
    """Areas of each key's land in two polygon tables: ``key, before, after, changed``.

    ``changed`` is the land that exactly one of the tables gives to the key.
    Geometries must be valid.  Keys without land on either side, and rows
    without a key, are left out.
    """
    sides = [df.select(F.col(key).alias("key"), F.lit(i).alias("side"), F.col(geom).alias("geom")) for i, df in enumerate((before, after))]
    shapes = sides[0].unionByName(sides[1]).where("key IS NOT NULL AND size(geom) > 0").distinct()
    shapes = shapes.select("key", "side", G.envelope("geom").alias("box"), G.geometry_edges("geom").alias("edges")).where("box IS NOT NULL")
    shapes = store(shapes.withColumn("polygon", F.monotonically_increasing_id()), "territory_shapes")

    parts = _by_cell(shapes, "side").applyInArrow(_changes, f"key {shapes.schema['key'].dataType.simpleString()}, before double, after double, changed double")
    return parts.groupBy(F.col("key").alias(key)).agg(*(F.sum(c).alias(c) for c in ("before", "after", "changed")))


def land_claims(frames: DataFrame, claims: DataFrame, key: str, owner: str, geom: str = "geom") -> DataFrame:
    """How polygons with an owner cover the land of each frame: ``key, unclaimed, contested``.

    ``unclaimed`` is the land of the frame that no owner's polygon covers,
    ``contested`` that under polygons of several owners.  ``key`` is unique among
    ``frames``.  Geometries must be valid.  Polygons without an owner count as
    none; frames without land are left out.
    """
    measured = lambda df, *names: df.where(f"size({geom}) > 0").select(*names, G.envelope(geom).alias("box"), G.geometry_edges(geom).alias("edges"), geom)
    frames = store(measured(frames, F.col(key).alias("key")), "land_frames")
    claims = claims.where(F.col(owner).isNotNull()).select(F.col(owner).alias("owner"), geom).distinct()
    claims = store(measured(claims, "owner").withColumn("polygon", F.monotonically_increasing_id()), "land_claims")
    if frames.isEmpty():
        return frames.select(F.col("key").alias(key), F.lit(0.0).alias("unclaimed"), F.lit(0.0).alias("contested"))
    met = envelope_pairs(frames, claims, "key", "polygon", median_extent(frames, geom), geom).select(F.col("lk").alias("key"), F.col("rk").alias("polygon"))
    columns = ["key", "owner", "polygon", "box", "edges"]
    own = frames.withColumns({"owner": F.lit(None).cast(claims.schema["owner"].dataType), "polygon": F.lit(-1).cast("long")})
    shapes = store(own.select(columns).unionByName(met.join(claims, "polygon").select(columns)), "framed_claims")
    parts = _by_cell(shapes, "owner", framing="owner IS NULL").applyInArrow(_claims, f"key {shapes.schema['key'].dataType.simpleString()}, unclaimed double, contested double")
    return parts.groupBy(F.col("key").alias(key)).agg(F.sum("unclaimed").alias("unclaimed"), F.sum("contested").alias("contested"))
