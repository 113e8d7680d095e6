"""Independent check of validity, overlap areas and repair with the JTS library shipped with Spark."""

import os

import pytest

from padron.plans import postal


def _wkt(g):
    if not g:
        return "MULTIPOLYGON EMPTY"
    parts = ",".join("(" + ",".join("(" + ",".join(f"{p.x!r} {p.y!r}" for p in r) + ")" for r in part) + ")" for part in g)
    return f"MULTIPOLYGON ({parts})"


@pytest.fixture(scope="module")
def jts(spark):
    jvm = spark._jvm
    reader = jvm.org.locationtech.jts.io.WKTReader(jvm.org.locationtech.jts.geom.GeometryFactory())
    return lambda g: reader.read(_wkt(g))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_validity_matches_jts(spark, data_dir, jts, folder):
    base = os.path.join(data_dir, folder)
    flags = {r.gid: r.is_valid for r in postal.audit_postal_validity(spark, base).collect()}
    for r in spark.read.parquet(f"{base}/postal_areas.parquet").collect():
        expected = None if r.geom is None else bool(jts(r.geom).isValid())
        assert flags[r.gid] == expected, r.gid


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_overlaps_match_jts(spark, data_dir, jts, folder):
    base = os.path.join(data_dir, folder)
    got = {(r.gid, r.cvegeo): r.overlap_m2 for r in postal.postal_municipality_overlaps(spark, base).collect()}
    areas = [(r.gid, jts(r.geom)) for r in spark.read.parquet(f"{base}/postal_areas.parquet").collect() if r.geom is not None]
    muns = [(r.cvegeo, jts(r.geom)) for r in spark.read.parquet(f"{base}/municipalities.parquet").collect()]
    expected = {}
    for gid, a in areas:
        if not a.isValid():
            continue
        for cve, b in muns:
            if b.isValid() and a.intersects(b):
                area = a.intersection(b).getArea()
                expected[(gid, cve)] = 0.0 if area < 0.001 else area
    assert set(got) == set(expected)
    for key, area in expected.items():
        assert got[key] == pytest.approx(area, rel=1e-9, abs=1e-3)


def test_repairs_are_valid_for_jts(spark, data_dir, jts):
    base = os.path.join(data_dir, "odd")
    for r in postal.repair_postal_geometries(spark, base).collect():
        if r.geom is not None:
            assert jts(r.geom).isValid(), r.gid


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_layer_labels_match_brute_force(spark, data_dir, jts, folder):
    base = os.path.join(data_dir, folder)
    got = {r.gid: (r.estado_name, r.municipio_name) for r in postal.enrich_postal_by_layers(spark, base).collect()}
    rows = spark.read.parquet(f"{base}/postal_areas.parquet").collect()
    shapes = {r.gid: jts(r.geom) for r in rows if r.geom is not None}

    def best(table):
        regions = [(r.cvegeo, r.nomgeo, jts(r.geom)) for r in spark.read.parquet(f"{base}/{table}.parquet").collect()]
        regions = [x for x in regions if x[2].isValid()]
        winners = {}
        for r in rows:
            a = shapes.get(r.gid)
            if r.cp is None or a is None or not a.isValid():
                continue
            for cve, name, b in regions:
                if a.intersects(b):
                    area = a.intersection(b).getArea()
                    area = 0.0 if area < 0.001 else area
                    key = (-round(area, 3), cve)
                    if r.cp not in winners or key < winners[r.cp][0]:
                        winners[r.cp] = (key, name)
        return {cp: w[1] for cp, w in winners.items()}

    states, muns = best("states"), best("municipalities")
    for r in rows:
        assert got[r.gid] == (states.get(r.cp), muns.get(r.cp)), r.gid
