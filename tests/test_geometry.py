"""Geometry expressions on hand-made shapes with closed-form answers."""

import pyspark.sql.functions as F
import pyspark.sql.types as T
import pytest

from padron.functions import geometry as G
from padron.functions import projection as P
from padron.functions.validity import with_validity
from padron.operators.repair import rebuild_even_odd


def ring(*pts):
    return [{"x": float(a), "y": float(b)} for a, b in pts]


SQUARE_HOLE = [[ring((0, 0), (10, 0), (10, 10), (0, 10), (0, 0)), ring((4, 4), (6, 4), (6, 6), (4, 6), (4, 4))]]
CONCAVE = [[ring((0, 0), (10, 0), (10, 4), (4, 4), (4, 10), (0, 10), (0, 0))]]
INNER = [[ring((2, 2), (8, 2), (8, 8), (2, 8), (2, 2))]]
BOW_TIE = [[ring((0, 0), (10, 10), (10, 0), (0, 10), (0, 0))]]
COLLAPSED = [[ring((0, 0), (5, 0), (10, 0), (0, 0))]]
CLOCKWISE = [[ring((0, 0), (0, 10), (10, 10), (10, 0), (0, 0))]]
ISLAND = [[ring((0, 0), (10, 0), (10, 10), (0, 10), (0, 0)), ring((2, 2), (8, 2), (8, 8), (2, 8), (2, 2))],
          [ring((4, 4), (6, 4), (6, 6), (4, 6), (4, 4))]]
NESTED_PARTS = [[ring((0, 0), (10, 0), (10, 10), (0, 10), (0, 0))], [ring((4, 4), (6, 4), (6, 6), (4, 6), (4, 4))]]
REPEATED_VERTEX = [[ring((0, 0), (10, 0), (10, 0), (10, 10), (0, 10), (0, 0))]]

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("g", G.MULTIPOLYGON), T.StructField("h", G.MULTIPOLYGON)])


@pytest.fixture(scope="module")
def shapes(spark):
    rows = [(1, SQUARE_HOLE, INNER), (2, CONCAVE, INNER), (3, BOW_TIE, INNER), (4, COLLAPSED, INNER),
            (5, [], INNER), (6, None, INNER), (7, CLOCKWISE, INNER), (8, ISLAND, INNER),
            (9, NESTED_PARTS, INNER), (10, REPEATED_VERTEX, INNER)]
    return spark.createDataFrame(rows, SCHEMA)


def _pt(x, y):
    return f"named_struct('x', {float(x)}D, 'y', {float(y)}D)"


def test_area_validity_overlap(shapes):
    df = with_validity(shapes, "g", "valid").select(
        "id", G.polygon_area("g").alias("area"), "valid",
        F.expr(G.overlap_area_sql(G.trapezoid_edges_sql("g"), G.trapezoid_edges_sql("h"), "0D", "-1000D", "1000D")).alias("ov"),
    )
    got = {r.id: (r.area, r.valid, r.ov) for r in df.collect()}
    assert got[1] == (96.0, True, 32.0)
    assert got[2] == (64.0, True, 20.0)
    assert got[3][1] is False
    assert got[4][1] is False
    assert got[5] == (0.0, True, 0.0)
    assert got[6] == (None, None, None)
    assert got[7] == (100.0, True, 36.0)
    assert got[8] == (68.0, True, 4.0)
    assert got[9][1] is False
    assert got[10][1] is True


@pytest.mark.parametrize("x,y,expected", [(5, 5, False), (2, 4, True), (0, 5, False), (10, 10, False), (7, 7, True)])
def test_point_in_square_with_hole(shapes, x, y, expected):
    row = shapes.where("id = 1").select(F.expr(G.point_in_geometry_sql(_pt(x, y), "g")).alias("inside")).first()
    assert row.inside is expected


def test_concave_point_outside(shapes):
    row = shapes.where("id = 2").select(F.expr(G.point_in_geometry_sql(_pt(7, 7), "g")).alias("inside")).first()
    assert row.inside is False


def test_projection_vectors(spark):
    # (longitude, latitude) -> EPSG:6362 metres, from the published formulas
    vectors = [(-102.0, 12.0, 2500000.000, 0.000), (-99.1332, 19.4326, 2800163.326, 829057.519),
               (-103.3496, 20.6597, 2359958.859, 962073.578), (-117.0382, 32.5149, 1079572.045, 2346591.653),
               (-86.8515, 21.1619, 4063148.877, 1099400.855)]
    df = spark.createDataFrame([v[:2] for v in vectors], "lon double, lat double")
    out = df.select(P.to_plane("lon", "lat").alias("p")).select("p", P.to_degrees("p.x", "p.y").alias("q")).collect()
    for (lon, lat, x, y), r in zip(vectors, out):
        assert abs(r.p.x - x) < 1e-3 and abs(r.p.y - y) < 1e-3
        assert abs(r.q.lon - lon) < 1e-9 and abs(r.q.lat - lat) < 1e-9


def _area(geom):
    total = 0.0
    for part in geom:
        for i, r in enumerate(part):
            pts = [(p["x"], p["y"]) for p in r]
            a = abs(sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in zip(pts, pts[1:]))) / 2
            total += a if i == 0 else -a
    return total


def test_repair_bow_tie_and_collapse():
    fixed = rebuild_even_odd(BOW_TIE)
    assert len(fixed) == 2 and abs(_area(fixed) - 50.0) < 1e-9
    assert rebuild_even_odd(COLLAPSED) == []
    assert rebuild_even_odd(None) is None


def test_repaired_shapes_are_valid(spark):
    overlapping = [[ring((0, 0), (10, 0), (10, 10), (0, 10), (0, 0))], [ring((5, 5), (15, 5), (15, 15), (5, 15), (5, 5))]]
    touching_hole = [[ring((0, 0), (10, 0), (10, 10), (0, 10), (0, 0)), ring((5, 0), (4, 5), (6, 5), (5, 0))]]
    rows = [(i, rebuild_even_odd(g), None) for i, g in enumerate([BOW_TIE, overlapping, touching_hole, NESTED_PARTS])]
    df = with_validity(spark.createDataFrame(rows, SCHEMA), "g", "valid")
    assert all(r.valid for r in df.collect())
    areas = {r.id: r.a for r in df.select("id", G.polygon_area("g").alias("a")).collect()}
    assert areas == {0: 50.0, 1: 150.0, 2: 95.0, 3: 96.0}
