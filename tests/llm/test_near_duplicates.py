"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from padron.llm import near_duplicates as nd
from padron.llm.shingles import shingle_set


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def made_up_texts(seed):
    """Random words: a family of edited copies, exact copies, unrelated and odd texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé", k=4))
    base = [word() for _ in range(150)]
    texts = [" ".join(word() if rng.random() < share else w for w in base) for share in [0.03] * 40 + [0.06] * 20]
    texts += [texts[0].upper() if "é" not in texts[0] else texts[0], texts[0] + "\n", " ".join(base[:100])]
    texts += [" ".join(word() for _ in range(rng.randint(1, 80))) for _ in range(20)]
    texts += ["", None, "  \t\n", "one two", "ONE\ttwo", "one two three", "x y", "x y ", "a b c d e f", "long " * 3000]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_match_all_pairs(spark, seed, monkeypatch):
    rows = made_up_texts(seed)
    monkeypatch.setattr(nd, "BLOCK", 16 if seed == 2 else nd.BLOCK)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, key string, n int")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in nd.near_duplicates(docs).collect()}
    assert got == expected(rows)


def test_empty_table_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert nd.near_duplicates(spark.createDataFrame([], schema)).collect() == []
    rows = nd.near_duplicates(spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b")], schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in rows if r.doc_id) == [(3, 3, True)] * 2
    assert [(r.component_id, r.kept) for r in rows if r.doc_id is None] == [(None, True)]


def test_signature_estimates_similarity():
    a = np.arange(1, 2001, dtype=np.uint64)
    sets = [np.unique(nd.mix(a)), np.unique(nd.mix(a + np.uint64(250)))]
    bits = [np.frombuffer(nd.packed(nd.minima(s, nd.FINE)), np.uint64)[None] for s in sets]
    assert abs(nd.similarity(*bits)[0] - 1750 / 2250) < 0.07
    assert nd.similarity(bits[0], bits[0])[0] == 1


@pytest.mark.parametrize("count", [nd.COARSE, nd.FINE])
def test_short_texts_are_not_underrated(count):
    """Texts of 7 and 8 words that share 3 of 4 shingles lie exactly at 0.75."""
    pairs = [[shingle_set(" ".join(f"w{i}x{j}" for j in range(n))) for n in (7, 8)] for i in range(2000)]
    assert all(len(np.intersect1d(*p)) == 3 and len(np.union1d(*p)) == 4 for p in pairs)
    left, right = (np.stack([np.frombuffer(nd.packed(nd.minima(p[side], count)), np.uint64) for p in pairs]) for side in (0, 1))
    assert nd.similarity(left, right).min() >= nd.least_estimate(0.75, count)


def test_members_that_are_nobodys_closest_stay_in_sight():
    rng = np.random.default_rng(4)
    last = rng.integers(0, 2**32, nd.COARSE, dtype=np.uint32)
    early, closer = last.copy(), last.copy()
    early[:64], closer[-56:] = rng.integers(0, 2**32, 64, dtype=np.uint32), rng.integers(0, 2**32, 56, dtype=np.uint32)
    bits = [nd.packed(v) for v in (early, closer, last)]
    batch = pa.RecordBatch.from_pydict({"g": [1, 1, 1], "id": [10, 11, 12], "n": [90, 90, 90], "bits": bits})
    pairs = {(a, b) for out in nd._closest_predecessors(0.75)(iter([batch])) for a, b in zip(*out.to_pydict().values(), strict=True)}
    assert pairs == {(11, 12), (10, 10)}


def test_shingle_hashes_follow_words():
    assert len(shingle_set("A b\tC d e f")) == len(shingles("A b\tC d e f")) == 2
    assert (shingle_set("A b C d e f") == shingle_set(" a  b c\nd E f ")).all()


@pytest.mark.parametrize("batch", [1000, 7001, 10000])
def test_groups_stay_whole_over_batches(batch):
    rng = np.random.default_rng(3)
    values = np.sort(np.concatenate([np.repeat(rng.integers(0, 10**6, 4000), rng.integers(1, 9, 4000)), np.full(20000, 5 * 10**5)]))
    batches = [pa.RecordBatch.from_arrays([pa.array(values[i:i + batch])], names=["g"]) for i in range(0, len(values), batch)]
    seen = []
    for table, edges in nd._whole_groups(iter(batches)):
        column = table.column(0).to_numpy()
        assert not {*column.tolist()} & {*seen}
        assert list(column[edges[:-1]]) == sorted({*column.tolist()})
        seen += column.tolist()
    assert seen == values.tolist()
