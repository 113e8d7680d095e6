"""Hierarchy labelling rules on made-up jurisdictions: capital exception and the orphan patch."""

import pyspark.sql.types as T
import pytest

from padron.functions import geometry as G
from padron.functions import projection as P
from padron.operators import labeling as L


def box(x0, y0, x1, y1):
    return [[[{"x": float(x), "y": float(y)} for x, y in ((x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0))]]]


SHAPES = T.StructType([T.StructField("osm_id", T.LongType()), T.StructField("isolabel_ext", T.StringType()),
                       T.StructField("geom", G.MULTIPOLYGON)])
JURIS = "osm_id long, parent_id long, isolabel_ext string, name string"
POSTAL = T.StructType([T.StructField("gid", T.LongType()), T.StructField("cp", T.StringType()),
                       T.StructField("geom", G.MULTIPOLYGON)])


@pytest.fixture(scope="module")
def world(spark):
    # made-up jurisdictions: a capital state, an ordinary state, and a municipality whose parent is missing
    juris = spark.createDataFrame([
        (1, None, "MX", "Pais"), (10, 1, "MX-CMX", "Capital"), (11, 1, "MX-ABC", "Norte"),
        (100, 10, "MX-CMX-Centro", "Centro"), (101, 11, "MX-ABC-Uno", "Uno"), (102, 999, "MX-ABC-Dos", "Dos"),
    ], JURIS)
    shapes = spark.createDataFrame([
        (10, "MX-CMX", box(-100, 19, -99, 20)), (11, "MX-ABC", box(-103, 19, -102, 21)),
        (100, "MX-CMX-Centro", box(-100, 19, -99, 20)), (101, "MX-ABC-Uno", box(-103, 19, -102, 21)),
        (102, "MX-ABC-Dos", box(-102, 19, -101, 21)),
    ], SHAPES)
    degrees = spark.createDataFrame([
        (1, "A", box(-99.8, 19.2, -99.2, 19.8)), (2, "B", box(-102.8, 19.5, -102.2, 20.5)),
        (3, "C", box(-101.8, 19.5, -101.2, 20.5)), (4, None, box(-102.8, 19.5, -102.2, 20.5)),
    ], POSTAL)
    postal = degrees.select("gid", "cp", P.project_geometry("geom").alias("geom"))
    return juris, shapes, postal


def test_hierarchy_capital_rule(world):
    juris, shapes, postal = world
    got = {r.gid: (r.estado_isolabel, r.estado_name, r.municipio_name)
           for r in L.enrich_by_hierarchy(postal, shapes, juris).collect()}
    assert got[1] == ("MX-CMX", "Capital", None)
    assert got[2] == ("MX-ABC", "Norte", "Uno")
    assert got[3] == (None, None, None)
    assert got[4] == (None, None, None)


def test_orphan_patch_needs_a_parent(spark, world):
    juris, shapes, postal = world
    empty = spark.createDataFrame([], "cvegeo string, nomgeo string, geom array<array<array<struct<x:double,y:double>>>>")
    labelled = L.enrich_by_layers(postal, empty, empty)
    got = {r.gid: (r.estado_name, r.municipio_name, r.patched)
           for r in L.patch_orphans(labelled, postal, shapes, juris).collect()}
    assert got[2] == ("Norte", "Uno", True)
    assert got[3] == (None, None, False)
    assert got[1] == ("Capital", "Centro", True)
    assert got[4] == (None, None, False)
