"""The quality report's counts and shares on a hand-made validation table."""

from padron.operators.addresses import quality_report


def test_quality_counts_add_up(spark):
    # made-up validation rows: original, validated
    rows = [
        ("01000", "01000"),   # match
        ("00000", "01000"),   # zero conflict
        ("0", "02000"),       # zero conflict
        ("1000", "01000"),    # non-zero conflict (lost leading zero)
        ("00000", None),      # zero orphan
        ("01000 ", None),     # orphan, not zero
        (None, "03000"),      # located, NULL original
        (None, None),         # orphan, NULL original
    ]
    df = spark.createDataFrame(rows, "postcode_original string, postcode_validado string")
    df = df.selectExpr("*", "postcode_original = postcode_validado AS flag_postcode_match")
    r = quality_report(df).first()
    assert (r.total, r.null_original, r.zero_original, r.orphans, r.matches, r.conflicts) == (8, 2, 3, 3, 1, 3)
    assert (r.zero_conflicts, r.nonzero_conflicts, r.zero_orphans, r.located_null_original) == (2, 1, 1, 1)
    assert r.matches + r.conflicts + r.orphans + r.located_null_original == r.total
    assert (r.zero_pct, r.orphan_pct, r.match_pct, r.conflict_pct) == (37.5, 37.5, 12.5, 37.5)
    assert (r.zero_conflict_pct, r.nonzero_conflict_pct) == (66.67, 33.33)


def test_quality_shares_without_conflicts(spark):
    df = spark.createDataFrame([("01000", "01000")], "postcode_original string, postcode_validado string")
    df = df.selectExpr("*", "postcode_original = postcode_validado AS flag_postcode_match")
    r = quality_report(df).first()
    assert r.conflicts == 0 and r.zero_conflict_pct is None and r.nonzero_conflict_pct is None
