"""Quality scores on texts that the model has not seen."""

import numpy as np

from padron.llm import quality as Q

WORDS = "the river runs past old mills where people once made paper and rope for ships that sailed far north".split()


def made_up_texts(rng, count):
    """Good texts are sentences, poor ones repeat a word, shout or are lists; all are made up for the test."""
    out = []
    for i in range(count):
        words = rng.choice(WORDS, rng.integers(5, 200)).tolist()
        text = " ".join(words).capitalize() + "."
        poor = i % 4 == 0
        if poor:
            text = [" ".join(words[:1] * len(words)), " ".join(words).upper() + "!!!", " | ".join(words)][i // 4 % 3]
        out.append((i, text, int(not poor)))
    return out


def test_unseen_texts_are_ranked_and_cut(spark):
    rows = made_up_texts(np.random.default_rng(7), 900)
    odd = [(900, None, 1), (901, "", 0), (902, "word " * 300_000, None), (903, " \n ", 2)]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, quality int")
    model = Q.train_quality_model(table.select("doc_id", "text"), table.where("doc_id % 3 != 0 or doc_id >= 900").select("doc_id", "quality"))
    found = {r.doc_id: r.s for r in table.select("doc_id", model.column(table.text).alias("s")).collect()}
    unseen = [(found[i], y) for i, _, y in rows if i % 3 == 0]
    assert all(0 <= s <= 1 for s in found.values()) and len(found) == 904
    assert np.mean([(s >= Q.THRESHOLD) == y for s, y in unseen]) > 0.97
    assert min(s for s, y in unseen if y) > np.median([s for s, y in unseen if not y])
    assert found[902] < Q.THRESHOLD


def test_every_labelled_text_counts(spark):
    short = spark.range(12_000).selectExpr("id as doc_id", "repeat('some words ', int(2 + id % 9)) as text", "int(id % 2) as quality")
    longest = spark.range(12_000, 12_010).selectExpr("id as doc_id", "repeat('some words ', int(id - 11900)) as text", "1 as quality")
    table = short.union(longest)
    model = Q.train_quality_model(table.select("doc_id", "text"), table.select("doc_id", "quality"))
    assert np.isclose(model.knots[0][0], np.log(4)) and np.isclose(model.knots[-1][0], np.log(218))


def test_one_or_no_label(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    for labels, score in (([(1, 0)], 0.0), ([(1, 1), (2, 1)], 1.0), ([(1, None)], 1.0)):
        model = Q.train_quality_model(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert [r[0] for r in docs.select(model.column(docs.text)).collect()] == [score] * 2


def test_pairs_join_good_with_poor(spark):
    rows = spark.createDataFrame([(i, int(i > 3), [float(i)]) for i in range(50)], "id long, label int, features array<double>")
    pairs = Q.preference_pairs(rows, partners=5).collect()
    assert len(pairs) == 250 and all(p.good[0] > 3 >= p.poor[0] for p in pairs)
    assert {p.good[0] for p in pairs} | {p.poor[0] for p in pairs} == set(range(50))


def test_cut_lies_in_the_gap():
    scores, label = np.array([5.0, 1, 2, 6, 7, 8]), np.array([1, 0, 0, 1, 1, 1])
    assert 2 < Q.quantile_cut(scores, label, {0: 1.0, 1: 1.0}) < 5
    assert 2 < Q.quantile_cut(scores, label, {0: 9.0, 1: 2.0}) < 5
