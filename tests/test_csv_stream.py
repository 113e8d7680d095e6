"""The CSV stream over made-up lines and one postal area."""

from padron.functions import geometry as G
from padron.functions import projection as P
from padron.operators import spatial
from padron.streaming import pipelines as S


def test_postal_areas_are_indexed_once(spark, tmp_path, monkeypatch):
    built = []
    build = spatial.build_area_index
    monkeypatch.setattr(spatial, "build_area_index", lambda *args: built.append(1) or build(*args))
    ring = [{"x": 2.5e6 + a, "y": 8e5 + b} for a, b in ((0.0, 0.0), (9e3, 0.0), (9e3, 9e3), (0.0, 9e3), (0.0, 0.0))]
    postal = spark.createDataFrame([(1, "01000", [[ring]])], f"gid long, cp string, geom {G.MULTIPOLYGON.simpleString()}")
    d = spark.createDataFrame([(2.504e6, 8.04e5)], "x double, y double").select(P.to_degrees("x", "y").alias("d")).first().d
    schema = "source_file string, line_no long, line string"
    inbox = str(tmp_path / "inbox")
    for name in "ab":
        lines = [(name, 1, "header"), (name, 2, f"1,E,C,V,1,N,{d.lat},{d.lon}")]
        spark.createDataFrame(lines, schema).coalesce(1).write.mode("append").parquet(inbox)
    records, _ = S.stream_geocode(spark, inbox, spark.read.parquet(inbox).schema, postal, str(tmp_path / "out"), str(tmp_path / "checkpoint"), 1)
    assert sorted((r.source_file, r.postcode) for r in records.collect()) == [("a", "01000"), ("b", "01000")]
    assert len(built) == 1
