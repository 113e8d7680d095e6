"""Area queries on the spatially clustered store."""

import random

from padron.plans import addresses as A

SCHEMA = "gid long, cp string, geom array<struct<x:double,y:double>>"


def test_windows_match_a_full_scan_and_skip_files(spark, tmp_path):
    rng = random.Random(5)
    place = lambda: (rng.uniform(0, 3e6), rng.uniform(0, 2e6))
    rows = [(i, "1", [place()]) for i in range(4000)]
    rows += [(4000, "2", [(5.0, 5.0), (2.9e6, 1.9e6)]), (4001, "3", []), (4002, "4", None), (4003, "5", [(1000.0, 2000.0)]), (4004, "5", [(1000.0, 2000.0)])]
    path = str(tmp_path / "store")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, False)  # so few rows would end up in one file
    A.write_clustered(spark.createDataFrame(rows, SCHEMA), path)
    spark.conf.unset(key)
    files = spark.read.parquet(path + "/manifest").count()
    everything = (-1.0, -1.0, 3e6, 2e6)
    for window in [(1000.0, 2000.0, 1000.0, 2000.0), (2.8e6, 1.8e6, 3e6, 2e6), (0.0, 0.0, 1e5, 1e5), everything, (9e6, 9e6, 9.1e6, 9.1e6)]:
        xmin, ymin, xmax, ymax = window
        want = {i for i, _, geom in rows if any(xmin <= x <= xmax and ymin <= y <= ymax for x, y in geom or [])}
        found = A.read_window(spark, path, window)
        assert found.columns == ["gid", "cp", "geom"] and sorted(r.gid for r in found.collect()) == sorted(want)
    assert len(A.files_in_window(spark, path, everything)) == files > 3
    assert len(A.files_in_window(spark, path, (1e6, 1e5, 1.01e6, 1.1e5))) < files / 2
