"""Updating a stored validation after a postal delivery, against validating every address anew."""

import random

from padron.operators import addresses as A
from padron.plans import deliveries as D

AREAS = "gid long, cp string, geom array<array<array<struct<x:double,y:double>>>>, estado_name string, municipio_name string"
POINTS = "gid long, postcode_original string, geom array<struct<x:double,y:double>>"
SIDE = 20_000.0


def square(col, row, wide=1.0, start=0, turned=False):
    """A ring around one square of a board, from any corner and in either direction."""
    x, y = col * SIDE, row * SIDE
    ring = [(x, y), (x + wide * SIDE, y), (x + wide * SIDE, y + SIDE), (x, y + SIDE)]
    ring = ring[start:] + ring[:start]
    ring = ring[::-1] if turned else ring
    return [[[*ring, ring[0]]]]


def layer(spark, rows, town):
    """Every row of a postcode has the same names; rows without a postcode have none."""
    return spark.createDataFrame([(gid, cp, geom, cp and "Norte", cp and f"{town} {cp}") for gid, cp, geom in rows], AREAS)


def updated(spark, tmp_path, name, stored, before, after):
    changed = D.changed_areas(before, after)
    shapes = [df.selectExpr(f"'{edition}' AS edition", "gid", "geom") for edition, df in (("before", before), ("after", after))]
    changed = shapes[0].unionByName(shapes[1]).join(changed, ["edition", "gid"], "left_semi")
    return D.update_validation(spark, stored, str(tmp_path / name), changed, after), changed


def test_equals_a_full_run_and_searches_few_files(spark, tmp_path):
    rng = random.Random(8)
    board = [(c, r) for c in range(12) for r in range(12)]
    before = [(i, None if i == 5 else f"{i // 2:05d}", square(*at)) for i, at in enumerate(board)] + [(900, "00000", None)]
    # numbered and wound differently; one square is split, one gets another postcode, one is gone, one is new
    after = [(500 - i, cp, square(*at, start=i % 4, turned=i % 3 == 0)) for (i, cp, _), at in zip(before, board) if i not in (0, 1, 2)]
    after += [(600, "00000", square(0, 0, 0.5)), (601, "77777", square(0.5, 0, 0.5)), (602, "88888", square(0, 1)), (603, "99999", square(13, 0))]
    before, after = layer(spark, before, "Old"), layer(spark, after, "New")
    spot = lambda: (rng.uniform(-SIDE, 14 * SIDE), rng.uniform(-SIDE, 12.5 * SIDE))
    points = [(i, f"{rng.randrange(72):05d}", [spot()]) for i in range(3000)]
    points += [(3000, None, None), (3001, "1", []), (3002, "00000", [(5.0, 5.0), (6.0, 6.0)]), (3003, "00000", [(5.0, 5.0), (SIDE - 5, 5.0)]), (3004, "1", [(0.0, 5.0)]), (3005, "1", [(13.5 * SIDE, 5.0)])]
    points = spark.createDataFrame(points, POINTS)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, False)  # so few rows would end up in one file
    D.write_validation(A.validate(points, before), str(tmp_path / "first"))
    spark.conf.unset(key)

    got, changed = updated(spark, tmp_path, "second", str(tmp_path / "first"), before, after)
    values = lambda df: {r.gid: (r.postcode_original, r.postcode_validado, r.estado_name, r.municipio_name, r.flag_postcode_match) for r in df.collect()}
    assert values(got) == values(A.validate(points, after)) and got.count() == points.count()
    assert sorted((r.edition, r.gid) for r in changed.collect()) == [("after", g) for g in (600, 601, 602, 603)] + [("before", g) for g in (0, 1, 2, 900)]
    inside = lambda x, y: any(c * SIDE < x < (c + w) * SIDE and r * SIDE < y < (r + 1) * SIDE for c, r, w in ((0, 0, 1), (0, 1, 1), (0, 2, 1), (13, 0, 1)))
    flagged = {r.gid for r in got.where("area_changed").collect()}
    assert flagged == {r.gid for r in points.collect() if r.geom and all(inside(p.x, p.y) for p in r.geom)}
    near, far = D.files_near(spark, str(tmp_path / "first"), changed)
    assert near and len(far) >= len(near)

    again, changed = updated(spark, tmp_path, "third", str(tmp_path / "second"), after, after)
    assert values(again) == values(got) and changed.count() == 0 and again.where("area_changed").count() == 0
