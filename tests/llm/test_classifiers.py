"""Language and toxicity models on made-up labelled texts, measured on texts they have not seen."""

import random

from helpers import DOCS, documents

from padron.llm import queries
from padron.llm.language import train_language_model
from padron.llm.toxicity import Terms, features, train_toxicity_model
from pyspark.sql import functions as F

SOUNDS = {"en": "th ing er the and ow", "de": "sch ung ein ch pf ü", "fr": "eau oi é ç que ou"}


def sentence(rng, lang, words=None):
    return " ".join("".join(rng.choices(SOUNDS[lang].split(), k=rng.randint(1, 4))) for _ in range(words or rng.randint(3, 60)))


def test_language_of_unseen_texts(spark):
    rng = random.Random(7)
    rows = [(sentence(rng, lang), lang) for lang in SOUNDS for _ in range(60)] + [(None, "en"), ("", "de"), ("text", None)]
    model = train_language_model(spark.createDataFrame(rows, "text string, lang string"))
    assert set(model.languages) == {*SOUNDS}
    asked = [(sentence(rng, lang).upper(), lang) for lang in SOUNDS for _ in range(40)] + [(sentence(rng, "fr", 40000), "fr")]
    asked += [(t, "und") for t in (None, "", " 12 %% ²", "_")]
    table = spark.createDataFrame(asked, "text string, want string").select("*", model.column(F.col("text")).alias("found"))
    got = table.collect()
    assert sum(r.found.lang == r.want for r in got) >= len(got) - 2
    assert all(r.found.lang == "und" and r.found.score == 0 for r in got[-4:]) and all(0 <= r.found.score <= 1 for r in got)


def test_no_language_to_learn(spark):
    model = train_language_model(spark.createDataFrame([("a", None)], "text string, lang string"))
    assert model.languages == ()
    assert spark.createDataFrame([("abc",)], "text string").select(model.column(F.col("text")).alias("f")).first().f.lang == "und"


def toxic_texts(rng, count):
    """Made up for the test: one text in four has some insults, a known one or an invented one."""
    texts, labels = [], []
    for i in range(count):
        words, toxic = sentence(rng, "en", rng.randint(10, 80)).split(), i % 4 == 0
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["you idiot", "grobnik", "grobniks!"]))
        texts.append(" ".join(words))
        labels.append((i, 1, int(toxic)))
    return texts, labels


def test_toxicity_of_unseen_texts(spark):
    rng = random.Random(8)
    texts, labels = toxic_texts(rng, 600)
    labels += [(9999, 1, 1), (1, None, None)]
    docs = documents(spark, texts)
    model = train_toxicity_model(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    texts, labels = toxic_texts(rng, 200)
    scored = model.score(documents(spark, [*texts, None, "", "you " * 30000]), output_col="SIZE")
    assert scored.columns == [c for c in docs.columns if c != "size"] + ["SIZE"]
    score = {r.doc_id: r.SIZE for r in scored.collect()}
    assert all(0 <= s <= 1 for s in score.values()) and len(score) == 203
    assert sum((score[i] >= 0.5) == bool(y) for i, _, y in labels) >= 194
    assert score[200] < 0.5 and score[201] < 0.5


def test_labels_of_one_kind(spark):
    docs = documents(spark, ["a", None])
    for labels, want in (([], 0.0), ([(0, 1, 1)], 1.0), ([(0, 1, 0)], 0.0)):
        model = train_toxicity_model(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
        assert [r.score for r in model.score(docs, output_col="score").collect()] == [want, want]


def test_features_see_disguises_and_pronouns():
    plain, insult, disguised = (features(t, Terms({})) for t in ("a fine day for you", "you idiot", "you 1d10t id*ot"))
    assert plain[1] == 0 and plain[8] == 0 and insult[1] == 1 and insult[8] > 0
    assert disguised[-2] > 0 and Terms({"grob": 2.0})["grobnik"] == 2.0


def test_queries_on_empty_tables(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for job in (queries.document_languages, queries.document_toxicity, queries.mixed_sources, queries.balanced_document_shards, queries.token_counts):
        assert job(spark, str(tmp_path)).collect() == []
