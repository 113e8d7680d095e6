"""Hard negatives against a comparison with every vector."""

import numpy as np
import pytest

from padron.llm import negatives as N


def expected(ids, labels, vectors, anchors, positives=5, negatives=10):
    out = set()
    for a in anchors:
        score = vectors.astype(object) @ vectors[a].astype(object)
        order = sorted(range(len(ids)), key=lambda i: (-score[i], ids[i]))
        alike = [i for i in order if labels[i] == labels[a] and i != a][:positives]
        others = [i for i in order if labels[i] != labels[a]]
        for p in alike:
            hard = [i for i in others if 30 * score[p] <= 100 * score[i] <= 90 * score[p]][:negatives]
            out |= {(ids[a], ids[p], rank, ids[i], score[p], score[i]) for rank, i in enumerate(hard, 1)}
    return out


@pytest.mark.parametrize("block", [32768, 37])
def test_matches_all_comparisons(spark, monkeypatch, block):
    monkeypatch.setattr(N, "BLOCK", block)
    rng = np.random.default_rng(5)
    vectors = rng.integers(-3, 4, (300, 6))  # small numbers, so that many scores tie
    vectors[100:200] = vectors[100]  # a third of all rows are equal
    labels = rng.integers(0, 3, 300)
    rows = [(i, int(y), v.tolist(), "x") for i, (y, v) in enumerate(zip(labels, vectors, strict=True))]
    odd = [(300, None, [1] * 6, "x"), (310, 1, None, "x"), (None, 1, [1] * 6, "x"), (320, 1, [1, 2], "x")]
    table = spark.createDataFrame(rows + odd, "id long, label int, grid array<long>, lane string")
    got = {tuple(r) for r in N.hard_negatives(table, "id % 10 = 0").collect()}
    assert got == expected(range(300), labels, vectors, range(0, 300, 10)) and len(got) > 300


@pytest.mark.parametrize("low, high, fields", [(-9, 9, 3), (0, 200, 2), (-2**25, 2**25, 1)])
def test_packed_products_are_exact(low, high, fields):
    rng = np.random.default_rng(6)
    vectors, others = rng.integers(low, high + 1, (11, 40)), rng.integers(low, high + 1, (4, 40))
    packed = N.PackedVectors(vectors, int(others.min()), int(others.max()))
    assert packed.fields >= fields
    assert packed.products(others).tolist() == (others.astype(object) @ vectors.astype(object).T).tolist()


def test_empty_table_and_lone_labels(spark):
    schema = "id long, label int, grid array<int>"
    assert N.hard_negatives(spark.createDataFrame([], schema), "id = 0").collect() == []
    assert N.hard_negatives(spark.createDataFrame([(0, 1, [1, 2]), (1, 2, [1, 2])], schema), "id = 0").collect() == []
