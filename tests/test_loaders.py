"""CSV line parsing, shapefile decoding, archive expansion and the hierarchy walk on made-up inputs."""

import io
import struct
import zipfile

import pytest
from padron.plans.hierarchy import ancestors


def _shp(points, declared_extra=0):
    body = b""
    for i, (x, y) in enumerate(points):
        content = struct.pack("<idd", 1, x, y)
        body += struct.pack(">ii", i + 1, len(content) // 2) + content
    length = (100 + len(body)) // 2 + declared_extra
    header = struct.pack(">i", 9994) + b"\x00" * 20 + struct.pack(">i", length) + struct.pack("<ii", 1000, 1) + b"\x00" * 64
    return header + body


def _dbf(names, records, encoding="latin-1"):
    n_fields = len(names)
    header_len = 32 + 32 * n_fields + 1
    widths = [20] * n_fields
    record_len = 1 + sum(widths)
    out = struct.pack("<BBBBIHH", 3, 24, 1, 1, len(records), header_len, record_len) + b"\x00" * 20
    for name, w in zip(names, widths):
        out += name.encode("ascii").ljust(11, b"\x00") + b"C" + b"\x00" * 4 + bytes([w, 0]) + b"\x00" * 14
    out += b"\x0d"
    for rec in records:
        out += b" " + b"".join(str(v).encode(encoding).ljust(w, b" ")[:w] for v, w in zip(rec, widths))
    return out


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


def test_ancestors_with_broken_links_and_cycles(spark):
    rows = [(1, None), (2, 1), (3, 2), (4, 99), (5, 4), (6, 7), (7, 6), (8, 6), (9, 9)]
    df = spark.createDataFrame(rows, "osm_id long, parent_id long")
    got = {r.osm_id: (r.root_osm_id, r.depth, r.complete) for r in ancestors(df).collect()}
    assert got[1] == (1, 0, True)
    assert got[3] == (1, 2, True)
    assert got[4] == (4, 0, False)
    assert got[5] == (4, 1, False)
    assert got[6] == (None, None, False) and got[8] == (None, None, False) and got[9] == (None, None, False)


def test_ancestors_of_a_broad_hierarchy_take_few_rounds(spark):
    n = 3000
    parent = lambda i: None if i == 0 else 0 if i < 50 else i % 49 + 1
    df = spark.createDataFrame([(i, parent(i)) for i in range(n)], "osm_id long, parent_id long")
    spark.sparkContext.setJobGroup("broad-hierarchy", "ancestors")
    got = {r.osm_id: (r.root_osm_id, r.depth, r.complete) for r in ancestors(df).collect()}
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("broad-hierarchy")
    spark.sparkContext.setJobGroup("", "")
    assert got == {i: (0, 0 if i == 0 else 1 if i < 50 else 2, True) for i in range(n)}
    assert len(jobs) < 40


def test_ancestors_of_a_long_chain(spark):
    df = spark.createDataFrame([(i, i - 1 if i else None) for i in range(37)], "osm_id long, parent_id long")
    assert sorted(map(tuple, ancestors(df).collect())) == [(i, 0, i, True) for i in range(37)]


def test_text_lines_and_append(spark, tmp_path):
    from padron.sources.tables import append_layers, read_text_lines
    (tmp_path / "a.csv").write_bytes("gid,estado\r\n1,Peña\r\n2,\"x,y\"\r\n".encode("utf-8"))
    (tmp_path / "b.csv").write_bytes(b"gid,estado\n")
    lines = sorted((r.source_file, r.line_no, r.line) for r in read_text_lines(spark, str(tmp_path)).collect())
    assert lines == [("a.csv", 1, "gid,estado\r"), ("a.csv", 2, "1,Peña\r"), ("a.csv", 3, '2,"x,y"\r'), ("b.csv", 1, "gid,estado")]
    one = spark.createDataFrame([(1, "a")], "id long, x string")
    two = spark.createDataFrame([(2, "b", 3.0)], "id long, y string, x2 double")
    got = append_layers([one, two]).orderBy("id").collect()
    assert [tuple(r) for r in got] == [(1, "a"), (2, None)]
