"""The whole pipeline on a small made-up corpus with odd rows."""

import random

from helpers import DOCS
from test_classifiers import sentence, toxic_texts

import corpus_pipeline


def test_stages_drop_what_they_should(spark, tmp_path):
    rng = random.Random(12)
    texts, labels = toxic_texts(rng, 400)
    toxic = {i for i, _, y in labels if y}
    copied = sentence(rng, "de", 300)
    texts += [copied, copied, copied + " ende", None, "", "123 %%", sentence(rng, "fr", 5000)]
    rows = [(i, t, None if i % 7 == 0 else "de" if 400 <= i < 403 else "en", rng.choice(["a", "b", None]), len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[5], (None, sentence(rng, "en", 50), "en", "a", 1)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, str(tmp_path)).persist()
        left[name] = [r.doc_id for r in docs.collect()]
        assert docs.columns == before.columns or name == "packing"
    assert len(toxic & {*left["toxicity"]}) <= 5 and len({*range(400)} - toxic - {*left["toxicity"]}) <= 5
    assert {*left["toxicity"]} - {*left["language"]} == {403, 404, 405}
    assert {400, 401, 402} & {*left["near duplicates"]} == {400} and left["near duplicates"].count(5) == 1 and None in left["near duplicates"]
    assert {*left["packing"]} == {*left["source mix"]} <= {*left["near duplicates"]}


def test_missing_and_repeated_ids_lose_no_text(spark):
    rng = random.Random(13)
    texts = [sentence(rng, "en", 60) for _ in range(6)]
    ids = [None, None, 7, 7, 8, 9]
    rows = [(i, t, "en", "a", len(t)) for i, t in zip(ids, texts, strict=True)]
    docs = spark.createDataFrame([*rows, (3, texts[4], "en", "a", len(texts[4]))], DOCS)
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == sorted((3 if i == 8 else i or 0, t) for i, t in zip(ids, texts, strict=True))
    named = docs.selectExpr("*", "'r' AS row", "'n' AS number")
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix_by_source):
        assert {(r.row, r.number) for r in stage(spark, named, "").collect()} == {("r", "n")}
    mixed = corpus_pipeline.mix_by_source(spark, left, "").collect()
    assert sorted(w for r in mixed for w in r.text.split()) == sorted(w for t in texts for w in t.split())


def test_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
