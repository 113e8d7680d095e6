import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from helpers import DOCS, documents

from padron.llm.mixing import drawn_counts, mix_sources, mixed_documents, permuted, targets


def test_targets_share_the_whole_under_the_cap():
    assert targets([100, 100, 100], [5, 2, 1], 3) == pytest.approx([187.5, 75, 37.5])
    assert targets([10, 100, 100], [5, 2, 1], 3) == pytest.approx([30, 120, 60])
    assert targets([10, 10, 1000, 0], [5, 2, 1, 5], 3) == pytest.approx([30, 30, 960, 0])
    assert targets([], [5], 3) == [] and targets([0], [5], 3) == [0]


def test_permutations_and_counts():
    for count in (1, 2, 5, 64, 1000):
        rows = [permuted(np.arange(count), np.full(count, count), np.full(count, key)).tolist() for key in (1, 2)]
        assert sorted(rows[0]) == sorted(rows[1]) == [*range(count)]
        assert count < 64 or rows[0] != rows[1] and rows[0] != [*range(count)]
    drawn = drawn_counts([1000, 50, 0, 7], 8, seed=1)
    assert drawn.sum(axis=0).tolist() == [1000, 50, 0, 7] and drawn.min() >= 0 and np.ptp(drawn.sum(axis=1)) <= 1


def test_mix_takes_what_its_table_says(spark):
    rng = random.Random(5)
    texts = [" ".join(f"w{i}.{k}" for k in range(int(rng.expovariate(1 / 150)))) for i in range(300)] + ["", None, " \t\n", "x " * 20000]
    sources = [rng.choice(["a", "a", "a", "b", "ß", None]) for _ in texts]
    docs = documents(spark, texts, sources)
    per_doc, uses = mix_sources(docs, [5, 2, 1])
    size = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
    whole, names = Counter(), sorted({*sources} - {None}) + [None]
    for s, n in zip(sources, size, strict=True):
        whole[s] += n
    want = dict(zip(names, targets([whole[s] for s in names], [5, 2, 1, 5], 3), strict=True))
    rows = {r.doc_id: r for r in per_doc.collect()}
    assert len(rows) == len(texts)
    assert all((r.size, r.source_size, r.target) == (size[i], whole[sources[i]], pytest.approx(want[sources[i]])) for i, r in rows.items())

    uses = uses.collect()
    taken, by_source = Counter(), Counter()
    for r in uses:
        assert 0 <= r.first_word < r.first_word + r.words <= size[r.doc_id]
        taken[r.doc_id] += r.words
        by_source[sources[r.doc_id]] += r.words
    assert all(n <= 3 * size[i] for i, n in taken.items())
    assert all(by_source[s] == pytest.approx(want[s], rel=0.03) for s in names)
    again = mix_sources(docs.repartition(7), [5, 2, 1])[1].collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, uses))

    mixed = mixed_documents(docs, mix_sources(docs, [5, 2, 1])[1])
    assert mixed.columns == docs.columns
    words = defaultdict(int)
    for r in mixed.collect():
        words[r.doc_id] += len(r.text.split())
        assert r.text in texts[r.doc_id]
    assert words == taken


def test_nothing_to_mix(spark):
    for rows in ([], [(1, None, None, None, None), (2, " ", None, "a", 1)]):
        per_doc, uses = mix_sources(spark.createDataFrame(rows, DOCS), [5, 2, 1])
        assert per_doc.count() == len(rows) and uses.collect() == []
