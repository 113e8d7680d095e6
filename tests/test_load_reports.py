"""The quality report by load, against counting in plain Python."""

import random

from padron.plans import load_reports as R

ROWS = "gid long, source_file string, postcode_original string, postcode_validado string"


def expected(rows):
    """One tuple per load; ``rows`` are in gid order."""
    loads, seen, totals, last = [], set(), [0, 0, 0, 0], object()
    for gid, file, original, found in rows:
        if file != last:
            loads.append([gid, file, 0, 0, 0, 0, 0, 0, None])
            last = file
        load = loads[-1]
        both = original is not None and found is not None
        values = [1, original is None, bool(original) and not original.strip("0"), found is None, both and original == found, both and original != found]
        load[2:8] = [a + b for a, b in zip(load[2:8], values, strict=True)]
        totals = [a + b for a, b in zip(totals, (values[0], *values[3:]), strict=True)]
        seen |= {original} - {None}
        load[8] = (*totals, len(seen))
    return [(*load[:8], *load[8]) for load in loads]


def test_loads_in_turn_equal_a_full_count(spark, tmp_path):
    rng = random.Random(2)
    code = lambda: rng.choice([None, "", "0", "00000", "00000 ", *(f"{rng.randrange(900):05d}" for _ in range(6))])
    files = ["a"] * 5 + ["b"] + ["big"] * 1500 + ["a"] * 3 + [f"f{i // 7}" for i in range(400)] + [None] * 4 + ["b"] * 2
    rows, gid = [], 0
    for file in files:  # gids leave gaps
        gid += rng.randrange(1, 4)
        rows.append((gid, file, code(), code()))
    want = expected(rows)
    partials, cut = str(tmp_path / "partials"), 5 + 1 + 1500
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, False)  # so that one load spans several blocks
    reports = []
    for part in (rows[:cut], rows[cut:]):
        df = spark.createDataFrame(rng.sample(part, len(part)), ROWS).selectExpr("*", "postcode_original = postcode_validado AS flag_postcode_match")
        R.add_loads(df, partials)
        reports.append([tuple(r) for r in R.report_by_load(spark, partials).orderBy("first_gid").collect()])
    spark.conf.unset(key)
    assert reports[1][:len(reports[0])] == reports[0]
    assert [r[:-1] for r in reports[1]] == [w[:-1] for w in want]
    assert all(abs(r[-1] - w[-1]) <= 0.05 * w[-1] for r, w in zip(reports[1], want, strict=True))
