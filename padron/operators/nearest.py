"""Nearest-neighbour joins from places to points or outlines, however far away.

The things to find are line segments (a point is a segment of no length).  They
are filed under the cells of a fine grid, and the occupied cells under ever
coarser ones, each with the box around its contents.  A place first looks at the
few coarse cells around it.  When the nearest box there is surely nearer than
anything outside, the search goes down again, following only boxes that can hold
the nearest segment; otherwise it widens to the next coarser grid.  Each step is
an equi-join on cells, so neither side is ever compared with all of the other.

Most places are settled by the first ring.  Equal places are searched once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geometry import _v
from ..session import store
from .spatial import materialize

RATIO = 8  # a cell of the next grid spans this many on either side
PER_CELL = 8  # segments in the cell of an average segment
SAMPLE_CELL = 1000.0
TIE = 0.001  # distances are compared in whole multiples of this
_BOX = "xmin", "ymin", "xmax", "ymax"


def segment_distance(x: Column, y: Column, x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Distance from a point to the nearest point of a segment."""
    dx, dy = x2 - x1, y2 - y1
    along = F.coalesce(F.try_divide((x - x1) * dx + (y - y1) * dy, dx * dx + dy * dy), F.lit(0.0))
    along = F.least(F.lit(1.0), F.greatest(F.lit(0.0), along))
    return F.hypot(x - x1 - along * dx, y - y1 - along * dy)


def by_distance(distance: Column | str, key: Column | str) -> Column:
    """What to take the minimum of: the distance in steps of ``TIE``, then the key."""
    distance, key = (F.col(c) if isinstance(c, str) else c for c in (distance, key))
    return F.struct(F.round(distance / TIE).alias("steps"), key.alias("key"), distance.alias("distance"))


def _within(box: str) -> str:
    """Least distance from the row's place to a box."""
    return f"hypot(greatest({box}.xmin - x, x - {box}.xmax, 0D), greatest({box}.ymin - y, y - {box}.ymax, 0D))"


def _reaches(box: str) -> str:
    """Distance from the row's place within which the box surely has a segment."""
    return f"hypot(greatest(x - {box}.xmin, {box}.xmax - x), greatest(y - {box}.ymin, {box}.ymax - y))"


def _cell_size(middles: DataFrame) -> float:
    """Cell width that puts ``PER_CELL`` segments into the cell of an average one; at least their mean length."""
    crowd = middles.groupBy(F.floor(F.col("mx") / SAMPLE_CELL), F.floor(F.col("my") / SAMPLE_CELL)).agg(F.count("*").alias("n"), F.sum("length").alias("length"))
    row = crowd.agg((F.sum(F.col("n") * F.col("n").cast("double")) / F.sum("n")).alias("crowd"), (F.sum("length") / F.sum("n")).alias("length")).first()
    return max(SAMPLE_CELL * (PER_CELL / row.crowd)**0.5, row.length, 0.01) if row.crowd else SAMPLE_CELL


def _filed(segments: DataFrame) -> tuple[DataFrame, float]:
    """Segments under the cells of their pieces, which are at most as long as a cell is wide."""
    length = F.hypot(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1"))
    measured = segments.select("*", length.alias("length"), ((F.col("x1") + F.col("x2")) / 2).alias("mx"), ((F.col("y1") + F.col("y2")) / 2).alias("my"))
    size = _cell_size(measured)
    pieces = F.greatest(F.lit(1), F.ceil(F.col("length") / size)).cast("int")
    cut = measured.withColumn("pieces", pieces).withColumn("piece", F.explode(F.expr("sequence(0, pieces - 1)")))
    at = lambda axis, step: F.col(f"{axis}1") + (F.col(f"{axis}2") - F.col(f"{axis}1")) * (F.col("piece") + step) / F.col("pieces")
    cut = cut.select("key", "x1", "y1", "x2", "y2", *(F.floor(at(axis, 0.5) / size).cast("long").alias(f"c{axis}") for axis in "xy"),
                     *(pick(at(axis, 0), at(axis, 1)).alias(f"{axis}{name}") for name, pick in (("min", F.least), ("max", F.greatest)) for axis in "xy"))
    return store(cut, "filed_segments"), size


def _grids(filed: DataFrame) -> list[DataFrame]:
    """For each coarser grid its occupied cells with the boxes of the cells below; the last one has few cells."""
    box = [pick(name).alias(name) for name, pick in zip(_BOX, (F.min, F.min, F.max, F.max), strict=True)]
    below, grids = filed.groupBy("cx", "cy").agg(*box), []
    while True:
        up = lambda name: F.floor(F.col(name) / RATIO).cast("long").alias(name)
        cells = below.select(F.struct("cx", "cy", *_BOX).alias("box"), up("cx"), up("cy"), *_BOX)
        grids.append(store(cells.groupBy("cx", "cy").agg(F.collect_list("box").alias("boxes"), *box), "grid"))
        below = grids[-1].drop("boxes")
        if below.count() <= RATIO:
            return grids


def _promising(boxes: DataFrame) -> DataFrame:
    """Add ``reach``, within which the place surely has a segment, and keep the boxes that come as near."""
    acc, b, c = _v("acc"), _v("b"), _v("c")
    reach = F.expr(f"aggregate(boxes, CAST('Infinity' AS DOUBLE), ({acc}, {b}) -> least({acc}, {_reaches(b)}))")
    # once per place, not once per box
    return materialize(boxes.withColumn("reach", reach)).withColumn("boxes", F.expr(f"filter(boxes, {c} -> {_within(c)} <= reach + {2 * TIE})"))


def _promising_in(places: DataFrame, grid: DataFrame) -> DataFrame:
    """The promising boxes of all cells ``cx, cy`` that a place looks at, as ``x, y, boxes, reach``.

    Each cell is thinned out before the cells of a place come together, so few boxes travel.
    """
    cells = _promising(places.join(grid.select("cx", "cy", "boxes"), ["cx", "cy"]).select("x", "y", "boxes"))
    return _promising(cells.groupBy("x", "y").agg(F.flatten(F.collect_list("boxes")).alias("boxes")))


def nearest_segments(places: DataFrame, segments: DataFrame, zero_below: float = 0.0) -> DataFrame:
    """For each distinct place ``x, y`` the nearest of ``segments`` (``key, x1, y1, x2, y2``), as ``x, y, key, distance``.

    Among distances that are equal after rounding to a thousandth, the lowest
    ``key`` wins; distances under ``zero_below`` count as 0.  Coordinates are
    planar, in metres.  Places and segments with a missing or non-finite
    coordinate take no part; without segments no place has a row.
    """
    finite = lambda *names: reduce(Column.__and__, (F.col(n).isNotNull() & (F.abs(n) < float("inf")) for n in names))
    places = store(places.select("x", "y").where(finite("x", "y")).distinct(), "places")
    # of segments in one spot only the lowest key can win
    segments = segments.where(finite("x1", "y1", "x2", "y2")).groupBy("x1", "y1", "x2", "y2").agg(F.min("key").alias("key"))
    filed, size = _filed(segments)
    grids = _grids(filed)

    waiting, settled = places, []
    for level, grid in enumerate(grids, 1):
        width = size * RATIO**level
        corner = lambda axis: F.floor(F.col(axis) / width - 0.5).cast("long")
        around = waiting.select("x", "y", F.explode(F.sequence(corner("x"), corner("x") + 1)).alias("cx"), corner("y").alias("low"))
        around = around.select("x", "y", "cx", F.explode(F.expr("sequence(low, low + 1)")).alias("cy"))
        # a segment may reach out of its cell by half its piece's length
        sure = store(_promising_in(around, grid).where(F.col("reach") + 2 * TIE <= width / 2 - size / 2), "settled_places")
        settled.append(sure.select("x", "y", "boxes"))
        waiting = store(waiting.join(sure, ["x", "y"], "left_anti"), "waiting_places")
        if waiting.isEmpty():
            break
    else:
        top = [F.struct(*(F.lit(r[n]).alias(n) for n in ("cx", "cy", *_BOX))) for r in grids[-1].drop("boxes").collect()]  # at most RATIO cells
        if top:
            settled.append(_promising(waiting.withColumn("boxes", F.array(*top))).select("x", "y", "boxes"))

    pairs = None
    for level in range(len(settled) - 1, -1, -1):
        here = [s for s in (settled[level], pairs) if s is not None]
        here = reduce(DataFrame.union, here).select("x", "y", F.explode("boxes").alias("box")).select("x", "y", "box.cx", "box.cy")
        if level:
            pairs = _promising_in(here, grids[level - 1]).select("x", "y", "boxes")
        else:
            pairs = here
    distance = segment_distance(*map(F.col, ("x", "y", "x1", "y1", "x2", "y2")))
    met = pairs.join(filed.select("cx", "cy", "key", "x1", "y1", "x2", "y2"), ["cx", "cy"]).select("x", "y", "key", distance.alias("distance"))
    met = met.withColumn("distance", F.when(F.col("distance") < zero_below, 0.0).otherwise(F.col("distance")))
    best = met.groupBy("x", "y").agg(F.min(by_distance("distance", "key")).alias("best"))
    return best.select("x", "y", "best.key", "best.distance")
