"""Vector operators against comparisons of all pairs."""

import numpy as np
import pyarrow as pa
import pytest

from padron.llm import near_vectors, neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, id string"
ODD = [None, [], [0.0] * 24, [1.0, None] + [0.0] * 22, [float("nan")] + [1.0] * 23, [float("inf")] * 24]


def table(spark, vectors, labels):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], y, "x") for i, (v, y) in enumerate(zip(vectors, labels, strict=True))]
    return spark.createDataFrame(rows, SCHEMA)


def made_up_vectors(rng, count):
    base = rng.normal(size=(8, 24))
    near = base[rng.integers(0, 8, count)] + rng.normal(size=(count, 24)) * rng.uniform(0.1, 0.4, (count, 1))
    return np.concatenate([near, near[:20], near[:5], near[:10] * 3, rng.normal(size=(count, 24))]).astype(np.float32)


@pytest.mark.parametrize("tile", [2048, 16])
def test_links_match_all_pairs(spark, tile, monkeypatch):
    monkeypatch.setattr(near_vectors, "TILE", tile)
    rng = np.random.default_rng(9)
    vectors = made_up_vectors(rng, 120)
    labels = [None if x == 3 else int(x) for x in rng.integers(0, 4, len(vectors))]
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    known = np.array([-1 if y is None else y for y in labels])
    linked = (unit @ unit.T >= 0.93) & (known[:, None] == known) & (known >= 0)
    np.fill_diagonal(linked, False)
    group = np.arange(len(vectors))
    for _ in group:
        group = np.minimum(group, np.where(linked, group, len(group)).min(axis=1))
    rows = near_vectors.near_duplicate_vectors(table(spark, [*vectors, *ODD], [*labels, *[1] * len(ODD)])).collect()
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in rows}
    want = {i: (int(linked[i].sum()), int(group[i]), group[i] == i) for i in range(len(vectors))}
    assert got == want | {i: (0, i, True) for i in range(len(vectors), len(vectors) + len(ODD))}
    assert linked.sum() > 300


def test_vectors_are_sent_to_few_cells():
    vectors = np.random.default_rng(12).normal(size=(1000, 64)).astype(np.float32)
    rows = pa.table({"id": range(1000), "copies": [1] * 1000, "label": ["1"] * 1000, "vector": pa.array(list(vectors), pa.list_(pa.float32()))})
    sent = sum(b.num_rows for b in near_vectors._cells(0.93, seeking=True)(rows.to_batches()))
    assert sent <= 2.5 * 1000 * len(near_vectors.parts(64, 0.93))


def test_neighbours_against_all_distances(spark):
    vectors = made_up_vectors(np.random.default_rng(10), 900)
    rows = neighbours.nearest_neighbours(table(spark, [*vectors, *ODD], [0] * (len(vectors) + len(ODD))), "id % 20 = 0").collect()
    exact = vectors.astype(float)
    found = {q: sorted((r for r in rows if r.query_id == q), key=lambda r: r["rank"]) for q in range(0, len(vectors), 20)}
    assert sum(map(len, found.values())) == len(rows)
    hits = 0
    for q, near in found.items():
        far = np.sqrt(((exact - exact[q])**2).sum(axis=1))
        assert [r["rank"] for r in near] == [*range(1, 11)] and q not in [r.vec_id for r in near]
        assert all(r.score == pytest.approx(far[r.vec_id], abs=1e-12) for r in near)
        assert [(r.score, r.vec_id) for r in near] == sorted((r.score, r.vec_id) for r in near)
        far[q] = np.inf
        hits += len({r.vec_id for r in near} & {*np.lexsort((np.arange(len(far)), far))[:10].tolist()})
    assert hits >= 0.95 * len(rows)


@pytest.mark.parametrize("spread", [0, 0.05])
def test_large_group_hides_no_neighbour(spark, spread):
    """A third of all vectors are equal or nearly so; both they and the others find their neighbours."""
    rng = np.random.default_rng(11)
    vectors = rng.normal(size=(6000, 24))
    vectors[::3] = vectors[0] + spread * rng.normal(size=(2000, 24))
    vectors = vectors.astype(np.float32)
    exact, hits = vectors.astype(float), {True: [], False: []}
    found = {}
    for r in neighbours.nearest_neighbours(table(spark, vectors, [0] * len(vectors)), "id % 50 = 0").collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    for q in range(0, len(vectors), 50):
        far = np.sqrt(((exact - exact[q])**2).sum(axis=1))
        far[q] = np.inf
        hits[q % 3 == 0].append(len(found[q] & {*np.lexsort((np.arange(len(far)), far))[:10].tolist()}) / 10)
    assert np.mean(hits[True]) == 1 and np.mean(hits[False]) >= 0.95


def test_lengths_are_searched_apart(spark):
    vectors = [[1, 0], [1, 1, 1], [2, 0], [1, 1, 2], [1, 1, 9]]
    rows = neighbours.nearest_neighbours(table(spark, vectors, [0] * 5), "id < 2").collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in rows) == [(0, 1, 2, 1.0), (1, 1, 3, 1.0), (1, 2, 4, 8.0)]


def test_few_and_no_vectors(spark):
    assert neighbours.nearest_neighbours(table(spark, [], []), "id % 2 = 0").collect() == []
    assert near_vectors.near_duplicate_vectors(table(spark, [], [])).collect() == []
    rows = neighbours.nearest_neighbours(table(spark, [[1, 0], [0, 1], [1, 0]], [0] * 3), "id = 0").collect()
    assert [(r["rank"], r.vec_id, r.score) for r in rows] == [(1, 2, 0.0), (2, 1, 2**0.5)]
