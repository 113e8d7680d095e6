"""Every address and postal job on a made-up country of two municipalities and four postal areas.

Areas are squares of one kilometre, counted from the corner ``(X, Y)``; the
expected rows follow by hand from the drawing:

    y
    2  +----B----+----C----+        A: postcode 01000, with a hole in it
    1  |         |         |        B: 01001, C: no postcode, D: 02000, far away
    1  +----A----+  empty  |        west of x = 1: Oeste, east of it: Este
    0  +---------+---------+
"""

import struct

import pytest
from pyspark.sql import functions as F

from padron.functions import projection as P
from padron.functions.text import folded
from padron.plans import addresses, hierarchy, postal
from padron.sources.tables import read_table

X, Y, KM = 2_500_000.0, 800_000.0, 1000.0
GEOM = "geom array<array<array<struct<x:double,y:double>>>>"


def at(x, y):
    return {"x": X + x * KM, "y": Y + y * KM}


def box(x, y, w=1.0, h=1.0):
    return [at(x, y), at(x + w, y), at(x + w, y + h), at(x, y + h), at(x, y)]


POSTAL = [(1, "01000", "a.shp", [[box(0, 0), box(0.4, 0.4, 0.2, 0.2)]]), (2, "01001", "a.shp", [[box(0, 1)]]), (3, None, "a.shp", [[box(1, 1)]]),
          (4, "02000", "a.shp", [[box(50, 50)]]), (5, "01009", "a.shp", None)]
STATES = [("01", "NORTE", [[box(0, 0, 2, 2)]])]
TOWNS = [("01001", "01", "001", "Oeste", [[box(0, 0, 1, 2)]]), ("01002", "01", "002", "Este", [[box(1, 0, 1, 2)]])]
PLACES = [(1, None, "MX", "México"), (2, 1, "MX-NOR", "Norté"), (3, 2, "MX-NOR-Oeste", "Oeste"), (4, 2, "MX-NOR-Lejos", "Lejos")]
POINTS = [  # gid, street type, street, number, postcode, members
    (1, "CALLE", "Sol", "1", "01000", [at(0.2, 0.2)]), (2, None, "Sol", None, "00000", [at(0.2, 1.5)]), (3, "CALLE", None, "3", "01001", [at(0.8, 0.2)]),
    (4, None, None, "4", None, [at(0.1, 0.1)]), (5, "", "Luna", "5", "01000", [at(0.5, 0.5)]), (6, "A", "B", "6", "0", [at(1.5, 1.5)]), (7, "A", "B", "7", "01000", [at(0, 0.5)]),
    (8, "A", "B", "8", "01000", [at(1.5, 0.5)]), (9, "A", "B", "9", "01000", []), (10, "A", "B", "10", "01000", [at(0.2, 0.2), at(5, 5)]), (11, "A", "B", "1", "01000", [at(0.3, 0.3)])]


@pytest.fixture(scope="module")
def country(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("country"))
    save = lambda df, name: df.write.parquet(f"{base}/{name}.parquet")
    make = spark.createDataFrame
    save(make(POSTAL, f"gid long, cp string, source_file string, {GEOM}"), "postal_areas")
    save(make(STATES, f"cvegeo string, nomgeo string, {GEOM}"), "states")
    save(make(TOWNS, f"cvegeo string, cve_ent string, cve_mun string, nomgeo string, {GEOM}"), "municipalities")
    save(make(PLACES, "osm_id long, parent_id long, isolabel_ext string, name string"), "jurisdictions")
    shapes = make([(2, "MX-NOR", [[box(0, 0, 2, 2)]]), (3, "MX-NOR-Oeste", [[box(0, 0, 2, 2)]]), (4, "MX-NOR-Lejos", [[box(49, 49, 3, 3)]])], f"osm_id long, isolabel_ext string, {GEOM}")
    degrees = F.transform("geom", lambda part: F.transform(part, lambda ring: F.transform(ring, lambda p: P.to_degrees(p["x"], p["y"]))))
    renamed = F.transform(degrees, lambda part: F.transform(part, lambda ring: F.transform(ring, lambda p: F.struct(p["lon"].alias("x"), p["lat"].alias("y")))))
    save(shapes.withColumn("geom", renamed), "jurisdiction_shapes")
    points = [(g, "1ne.shp", g if g < 11 else 1, t, v, n, "Centro", cp, m) for g, t, v, n, cp, m in POINTS]
    save(make(points, "gid long, source_file string, record_no long, tipovial string, nomvial string, numext string, nomasen string, cp string, geom array<struct<x:double,y:double>>"), "address_points")
    spot = make([(at(0.3, 1.5)["x"], at(0.3, 1.5)["y"])], "x double, y double").select(P.to_degrees("x", "y").alias("d")).first().d
    line = f'7,Norte,Oeste,"Calle 1, int 2",,"",{spot.lat!r},{spot.lon!r}'
    save(make([("f.csv", 1, "gid,estado,cidade,via,hnum,nsvia,latitude,longitude"), ("f.csv", 2, line), ("f.csv", 3, "7,a,b,c,d,e,,"), ("f.csv", 4, "8,a")], "source_file string, line_no long, line string"), "csv_address_lines")
    record = [(f"r{i}", c, "99999", "Sol", "1", None, None, 1, [("Norte viejo",), ("Oeste viejo",)], None, g) for i, (c, g) in enumerate([("MX", True), ("GT", True), ("MX", False)])]
    opened = make(record, "id string, country string, postcode string, street string, number string, unit string, postal_city string, version int, address_levels array<struct<value:string>>, sources array<struct<property:string>>, there boolean")
    wkb = struct.pack("<BIdd", 1, 1, spot.lon, spot.lat)
    opened = opened.withColumns({"geometry": F.when(F.col("there"), F.lit(bytearray(wkb))), "bbox": F.struct(F.lit(1.0).cast("float").alias("xmin")), "theme": F.lit("addresses"), "type": F.lit("address"), "filename": F.lit("f")})
    save(opened.drop("there"), "open_addresses")
    return base


def rows(df, *columns):
    return {tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]] for r in df.collect()}


def test_postal_labels(spark, country):
    want = {(1, "NORTE", "Oeste"), (2, "NORTE", "Oeste"), (3, None, None), (4, "Norté", "Lejos"), (5, None, None)}
    assert rows(postal.label_postal_areas(spark, country), "gid", "estado_name", "municipio_name") == want
    compared = {r.gid: (r.same_state, r.same_municipality) for r in postal.compare_labeling_methods(spark, country).collect()}
    assert compared[1] == compared[2] == (True, True) and compared[3] == compared[5] == (None, None)


def test_names_differ_unless_canonically_equal(spark):
    pairs = [("Peñón", "PEÑON", True), ("Norté", "norte", True), ("1º", "1o", False), ("Ø", "o", False)]
    got = spark.createDataFrame(pairs, "a string, b string, same boolean").select((folded("a") == folded("b")).alias("got"), "same").collect()
    assert all(r.got == r.same for r in got)


def test_validated_addresses(spark, country):
    west, none = ("NORTE", "Oeste"), (None, None)
    want = {(1, "01000", *west, True), (2, "01001", *west, False), (3, "01000", *west, False), (4, "01000", *west, None), (11, "01000", *west, True),
            *((g, None, *none, None) for g in (5, 6, 7, 8, 9, 10))}
    assert rows(addresses.validate_addresses(spark, country), "gid", "postcode_validado", "estado_name", "municipio_name", "flag_postcode_match") == want
    reasons = {(5, "hole"), (6, "unnamed_area"), (7, "boundary"), (8, "outside"), (9, "no_point"), (10, "multi")}
    assert rows(addresses.orphan_reasons(spark, country), "gid", "reason") == reasons
    product = {r.gid: r for r in addresses.build_address_product(spark, country).collect()}
    assert len(product) == 11 and [product[g].via for g in (1, 2, 3, 4, 5)] == ["CALLE Sol", "Sol", "CALLE", "", " Luna"]
    assert (product[2].postcode, product[2].estado, product[2].cidade, product[2].hnum, product[2].nsvia) == ("01001", *west, None, "Centro")
    assert 18 < product[1].latitude < 20 and abs(product[1].longitude + 102) < 0.1 and product[10].latitude is None


def test_reports(spark, country):
    areas = {r.gid: (r.n_points, r.area_m2, r.density_km2) for r in addresses.postal_area_point_counts(spark, country).collect()}
    assert areas[1] == (4, pytest.approx(960_000), pytest.approx(4 / 0.96)) and areas[2][0] == 1 and areas[4] == (0, pytest.approx(1e6), 0) and areas[5] == (0, None, None)
    found = rows(addresses.conflicts_by_municipality(spark, country), "estado_name", "municipio_name", "n_points", "n_matches", "n_conflicts", "n_zero_conflicts", "n_null_original")
    assert found == {("NORTE", "Oeste", 5, 2, 2, 1, 1), (None, None, 6, 0, 0, 0, 0)}


def test_staging_table_is_replaced(spark, country):
    addresses.stage_addresses(spark, country)
    assert spark.table(addresses.STAGING_TABLE).count() == 11
    kept = addresses.restage_cleaned_addresses(spark, country)
    assert rows(kept, "gid") == rows(spark.table(addresses.STAGING_TABLE), "gid") == {*range(1, 11)}
    with pytest.raises(ValueError):
        addresses.restage(read_table(spark, country, "address_points").union(read_table(spark, country, "address_points")))


def test_product_changes(spark):
    schema = "gid long, postcode string, estado string, cidade string"
    one, two = (spark.createDataFrame(r, schema) for r in ([(1, "1", "a", None), (2, "1", "a", "b"), (3, None, None, None)], [(1, "1", "a", None), (2, "1", "A", "b"), (3, "", None, None)]))
    assert rows(addresses.product_changes(one, two), "gid") == {2, 3} and addresses.product_changes(one, one).count() == 0


def test_parents(spark, country):
    assert rows(hierarchy.jurisdiction_parent_lookup(spark, country), "osm_id", "state_name") == {(3, "Norté"), (4, "Norté")}
