"""Land of postcodes before and after a change, against counting small squares and exact cases."""

import random

import numpy as np
import pytest

from padron.functions.geometry import polygon_area
from padron.operators import territory
from padron.plans.addresses import edition_changes

LAYER = "gid long, cp string, geom array<array<array<struct<x:double,y:double>>>>"


def box(x, y, w, h):
    x, y, w, h = map(float, (x, y, w, h))
    return [(x, y), (x + w, y), (x + w, y + h), (x, y + h), (x, y)]


def triangle(*corners):
    return [[[(float(x), float(y)) for x, y in (*corners, corners[0])]]]


def cells(boxes, size=60):
    """Unit squares under at least one of some boxes with whole corners."""
    land = np.zeros((size, size), dtype=bool)
    for x, y, w, h in boxes:
        land[x:x + w, y:y + h] = True
    return land


@pytest.mark.parametrize("edges_per_cell", [2000, 12])
def test_overlapping_boxes_match_counted_squares(spark, monkeypatch, edges_per_cell):
    monkeypatch.setattr(territory, "EDGES_PER_CELL", edges_per_cell)
    rng = random.Random(3)
    pick = lambda: (rng.randrange(40), rng.randrange(40), rng.randrange(1, 20), rng.randrange(1, 20))
    sides = [{cp: [pick() for _ in range(rng.randrange(1, 9))] for cp in "abcdefgh"} for _ in range(2)]
    sides[0]["a"] += sides[0]["a"]  # repeated rows count once
    tables = [spark.createDataFrame([(i, cp, [[box(*b)]]) for cp, boxes in side.items() for i, b in enumerate(boxes)], LAYER) for side in sides]
    got = {r.cp: (r.before, r.after, r.changed) for r in territory.territory_changes(*tables, "cp").collect()}
    for cp in "abcdefgh":
        before, after = (cells(side[cp]) for side in sides)
        assert got[cp] == pytest.approx((before.sum(), after.sum(), (before != after).sum()), abs=1e-6)


def test_crossing_slopes_and_holes(spark):
    star = [(1, "s", triangle((0, 0), (6, 0), (3, 6))), (2, "s", triangle((0, 4), (3, -2), (6, 4)))]  # share a hexagon
    ring = [(3, "h", [[box(0, 0, 9, 9), box(3, 3, 3, 3)]]), (4, "h", [[box(4, 4, 1, 1)]])]
    table = spark.createDataFrame(star + ring, LAYER)
    got = {r.cp: r.before for r in territory.territory_changes(table, table.where("false"), "cp").collect()}
    assert got == {"s": pytest.approx(24.0), "h": pytest.approx(73.0)}


def test_single_polygons_have_their_own_area(spark):
    """Rings around whole and odd coordinates, whose corners lie on the borders of their cell."""
    rng = random.Random(4)
    rows = []
    for i in range(300):
        angles = sorted(rng.uniform(0, 6.28) for _ in range(9))
        x, y = rng.uniform(1e6, 4e6), rng.uniform(1e5, 2e6)
        ring = [(x + (r := rng.uniform(2e4, 5e4)) * np.cos(a).item(), y + r * np.sin(a).item()) for a in angles]
        rows.append((i, str(i), [[[*ring, ring[0]]]]))
    table = spark.createDataFrame(rows, LAYER)
    own = {r.cp: r.a for r in table.select("cp", polygon_area("geom").alias("a")).collect()}
    for r in territory.territory_changes(table, table, "cp").collect():
        assert (r.before, r.after, r.changed) == (pytest.approx(own[r.cp], rel=1e-9), pytest.approx(own[r.cp], rel=1e-9), 0)


def test_status_of_each_postcode(spark):
    before = [(1, "01", [[box(0, 0, 10, 10)]]), (2, "02", [[box(20, 0, 10, 10)]]), (3, "03", [[box(40, 0, 10, 10)]]), (4, None, [[box(0, 0, 5, 5)]]), (5, "05", None), (6, "06", [])]
    after = [(1, "01", [[box(0, 0, 5, 10)]]), (2, "01", [[box(5, 0, 5, 10)]]), (3, "02", [[box(20, 0, 10, 12)]]), (4, "04", [[box(60, 0, 0.5, 0.5)]]), (5, "05", [])]
    before, after = (spark.createDataFrame(rows, LAYER) for rows in (before, after))
    rows = {r.cp: tuple(r)[1:] for r in edition_changes(before, after).collect()}
    assert rows == {"01": ("same", 100, 100, 0), "02": ("redrawn", 100, 120, 20), "03": ("removed", 100, 0, 100), "04": ("added", 0, 0, 0), "05": ("same", 0, 0, 0), "06": ("removed", 0, 0, 0)}
    swapped = {r.cp: tuple(r)[1:] for r in edition_changes(after, before).collect()}
    turned = {"added": "removed", "removed": "added"}
    assert swapped == {cp: (turned.get(s, s), a, b, c) for cp, (s, b, a, c) in rows.items()}
