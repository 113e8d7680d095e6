"""Polygon shapefile sets that the tests make up."""

from shapefiles import dbf, shp

from padron.plans.postal_files import load_postal_files

SHELL = [(0, 0), (0, 10), (10, 10), (10, 0), (0, 0)]
HOLE = [(2, 2), (8, 2), (8, 8), (2, 8), (2, 2)]
ISLAND = [(3, 3), (3, 7), (7, 7), (7, 3), (3, 3)]
POND = [(4, 4), (5, 4), (5, 5), (4, 4)]
TOUCHING = [(0, 0), (1, 0), (0, 1), (0, 0)]


def sets():
    first = [[POND, HOLE, SHELL, ISLAND], None, [HOLE], [SHELL, TOUCHING]]
    yield "d/b.shp", shp(first, 5)
    yield "d/b.dbf", dbf(["CP", "OFICINA"], [("01000", "Peña"), ("", "x"), ("01002", ""), ("01003", "y")], "utf-8")
    yield "d/b.cpg", b"UTF-8"
    yield "d/c.shp", shp([[SHELL]], 5)
    yield "d/c.dbf", dbf(["ZONA", "CP"], [("1", "Peñ")])
    yield "d/a.shp", shp([[SHELL]], 5, declared_extra=4)
    yield "d/a.dbf", dbf(["CP"], [("1",)])
    yield "d/e.shp", shp([[SHELL]], 5)
    yield "d/f.shp", shp([[SHELL]], 5)
    yield "d/f.dbf", dbf(["CP"], [("1",), ("2",)])
    yield "d/notes.txt", b"text"


def test_load(spark, tmp_path):
    table, report = load_postal_files(spark.createDataFrame([*sets()], "path string, content binary").repartition(3), str(tmp_path / "out"))
    rows = table.orderBy("gid").collect()
    assert [(r.gid, r.cp, r.source_file) for r in rows] == [(1, "01000", "b.shp"), (2, None, "b.shp"), (3, "01002", "b.shp"), (4, "01003", "b.shp"), (5, "Peñ", "c.shp")]
    assert rows[0].attributes == {"cp": "01000", "oficina": "Peña"} and rows[4].attributes == {"cp": "Peñ", "oficina": None}
    shapes = [r.geom and [[[(p.x, p.y) for p in ring] for ring in part] for part in r.geom] for r in rows]
    assert shapes == [[[SHELL, HOLE], [ISLAND, POND]], None, [[HOLE]], [[SHELL, TOUCHING]], [[SHELL]]]
    status = {r.path[2]: (r.status, r.n_rows, r.error is None) for r in report.collect()}
    assert status == {"a": ("failed", None, False), "b": ("loaded", 4, True), "c": ("loaded", 1, True), "e": ("failed", None, False), "f": ("failed", None, False)}


def test_nothing_loadable(spark, tmp_path):
    table, report = load_postal_files(spark.createDataFrame([("x.txt", b"")], "path string, content binary"), str(tmp_path / "out"))
    assert table.columns == ["gid", "cp", "source_file", "geom", "attributes"] and table.count() == report.count() == 0
