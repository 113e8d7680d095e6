"""Text rules, natural file order, WKB/WKT and the CSV export round trip."""

import struct

import pyspark.sql.functions as F

from padron.functions import text as X
from padron.sinks.csv_export import read_product_csv, write_product_csv


def test_street_name_rules(spark):
    df = spark.createDataFrame([("Calle", None), (None, None), ("", "Sol"), ("AV ", "Juárez")], "t string, n string")
    got = [r.v for r in df.select(X.street_name("t", "n").alias("v")).collect()]
    assert got == ["Calle", "", " Sol", "AV  Juárez"]


def test_postcode_classes(spark):
    codes = [None, "0", "00000", "00000 ", "0\n", "01000", "", "00a"]
    df = spark.createDataFrame([(c,) for c in codes], "cp string")
    got = [r.c for r in df.select(X.postcode_class("cp").alias("c")).collect()]
    assert got == ["null", "zero", "zero", "other", "other", "other", "other", "other"]


def test_csv_export_round_trip(spark, tmp_path):
    # made-up product rows with every quoting case: comma, quote, CR, LF, blanks, empty, NULL, accents
    rows = [(1, "a,b", None, " lead", "trail ", "", 19.4326, -99.1, "00000"),
            (2, 'a"b', "ñ", "r\rs", "plain", None, None, 1e-7, ""),
            (3, "x\ny", "z", "z", "z", "z", 1.0, 2.0, None)]
    schema = ("gid long, estado string, cidade string, via string, hnum string, nsvia string, "
              "latitude double, longitude double, postcode string")
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "out")
    write_product_csv(df, path, rows_per_file=2)
    back = read_product_csv(spark, path)
    assert sorted(back.collect()) == sorted(df.collect())
    files = sorted(p for p in (tmp_path / "out").rglob("part-*"))
    assert len(files) == 2
    first = files[0].read_bytes().decode("utf-8")
    assert first.startswith("gid,estado,cidade,via,hnum,nsvia,latitude,longitude,postcode\n")
    assert '" lead"' in first and '"trail "' in first and '"a,b"' in first and ',"",' in first
