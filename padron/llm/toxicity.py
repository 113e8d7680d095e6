"""Toxicity scores by gradient-boosted trees over a few dense text features.

The features are rates of listed and of learned insults, how near they stand to
a second-person pronoun, capitals, punctuation and disguised spellings.  The
trees' probabilities are calibrated by isotonic regression on rows that the
trees have not seen.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.llm.storage import bound_batches, stored

ROWS_PER_CLASS = 4000
TREES, DEPTH = 30, 4
LEARNED_TERMS = 400  # insults taken from the labelled rows
STEMS = range(3, 9)  # a learned term is a whole word or the first letters of one
NEAR = 4  # words between an insult and a pronoun that count as near

# Common insults in English, German, Spanish and French.
INSULTS = """
    idiot idiots idiotic moron morons stupid dumb dumbass loser losers scum trash garbage filth pathetic worthless
    disgusting clown fool imbecile cretin jerk bastard bitch asshole shit crap fuck fucking damn dickhead whore slut
    dummkopf arschloch scheisse scheiße trottel depp blödmann wichser hurensohn abschaum
    idiota estúpido estúpida imbécil pendejo mierda cabrón puta gilipollas basura
    connard connasse salope merde putain crétin débile abruti ordure
""".split()
# Second-person pronouns in the same languages.
PRONOUNS = frozenset("""
    you your yours yourself u ur du dich dir dein deine ihr euch tú tu te ti usted ustedes vosotros toi ton ta tes vous votre vos
""".split())
# Signs that stand for letters in disguised spellings.
DISGUISES = str.maketrans("013457@$!", "oieastasi")

_WORD = re.compile(r"[^\W\d_]+")
_DISGUISED = re.compile(r"(?<![^\s])[^\W_]*[^\W\d_][\d@$!*.]+[^\W\d_][\w@$!*.]*")
_STRETCHED = re.compile(r"([^\W\d_])\1\1")
_CAPITALS = re.compile(r"(?<!\w)[A-ZÀ-ÖØ-Þ]{3,}(?!\w)")
_MARKS = re.compile(r"[^\w\s]")
_CACHE = 200_000


class Terms(dict):
    """Weight of a word: of the strongest learned term that it equals or begins with, else 0."""

    def __init__(self, learned: dict[str, float]):
        super().__init__()
        self.learned = learned

    def __missing__(self, word: str) -> float:
        if len(self) > _CACHE:
            self.clear()
        found = max((self.learned.get(s, 0.0) for s in stems(word)), default=0.0)
        self[word] = found
        return found


def stems(word: str) -> list[str]:
    return [word + "$", *(word[:n] for n in STEMS if n <= len(word))]


def features(text: str | None, terms: Terms) -> list[float]:
    """The dense features of one whole text; all 0 for a text without words."""
    text = text or ""
    low = text.lower()
    words = _WORD.findall(low)
    if not words:
        return [0.0] * 14
    n = len(words)
    weights = [terms[w] for w in words]
    hits = [i for i, w in enumerate(weights) if w]
    listed = [i for i, w in enumerate(words) if w in _INSULTS]
    near = sum(not PRONOUNS.isdisjoint(words[max(0, i - NEAR):i + NEAR + 1]) for i in {*hits, *listed})
    disguised = _DISGUISED.findall(low)
    plain = sum(w.translate(DISGUISES).replace("*", "").replace(".", "") in _INSULTS for w in disguised)
    capitals, marks = len(_CAPITALS.findall(text)), Counter(_MARKS.findall(text))
    return [
        math.log(n), len(listed), len(listed) / n, len(hits), len(hits) / n, max(weights), sum(weights), sum(weights) / math.sqrt(n),
        near / n, capitals / n, marks["!"] / n, marks.total() / n, (len(disguised) + len(_STRETCHED.findall(low))) / n, plain,
    ]


_INSULTS = frozenset(INSULTS)


def _terms_seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of toxic and of other texts with each term, for the terms of this part's texts."""
    seen: tuple[Counter, Counter] = Counter(), Counter()
    for batch in batches:
        for label, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            seen[label].update({s for w in set(_WORD.findall((text.as_py() or "").lower())) for s in stems(w)})
        if len(seen[0]) + len(seen[1]) > 5 * _CACHE:
            yield _terms_batch(seen)
            seen = Counter(), Counter()
    yield _terms_batch(seen)


def _terms_batch(seen: tuple[Counter, Counter]) -> pa.RecordBatch:
    terms = list(seen[0] | seen[1])
    columns = [pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in seen)]
    return pa.RecordBatch.from_arrays(columns, names=["term", "clean", "toxic"])


def learned_terms(rows: DataFrame) -> dict[str, float]:
    """Terms whose share of toxic texts stands out most from their share of the others, with the log of the ratio.

    A term must occur in three toxic texts; its ratio is taken two standard
    errors to the safe side, so rare ones need a clear difference.
    """
    totals = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    clean, toxic = F.col("clean") + 0.5, F.col("toxic") + 0.5
    ratio = F.log(toxic / (totals.get(1, 0) + 1)) - F.log(clean / (totals.get(0, 0) + 1))
    safe = ratio - 2 * F.sqrt(1 / toxic + 1 / clean)
    counts = rows.select("label", "text").mapInArrow(_terms_seen, "term string, clean long, toxic long")
    counts = counts.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("toxic >= 3")
    top = counts.select("term", ratio.alias("ratio"), safe.alias("safe")).where("safe > 0.5").orderBy(F.desc("safe"), "term").limit(LEARNED_TERMS)
    return {r.term: r.ratio for r in top.collect()}


@dataclass
class ToxicityModel:
    """Learned terms, trees and calibration; without trees every text gets the ``base`` score."""

    terms: dict[str, float]
    base: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame, text_col: str = "text", output_col: str = "toxicity") -> DataFrame:
        """Add a score from 0 to 1 for each whole text; null and empty texts get one too."""
        if self.trees is None:
            return docs.withColumn(output_col, F.lit(self.base))
        work = "toxicity work column"
        names = [c for c in docs.columns if c.lower() != output_col.lower()]
        out = docs.select("*", array_to_vector(_features(F.col(f"`{text_col}`"), self.terms)).alias(f"{work} 1"))
        trees = self.trees.copy().setFeaturesCol(f"{work} 1").setRawPredictionCol("").setPredictionCol("").setProbabilityCol(f"{work} 2")
        out = trees.transform(out).withColumn(f"{work} 3", vector_to_array(f"{work} 2")[1])
        if self.calibration is None:
            return out.select(*(f"`{c}`" for c in names), F.col(f"{work} 3").alias(output_col))
        out = self.calibration.copy().setFeaturesCol(f"{work} 3").setPredictionCol(f"{work} 4").transform(out)
        # where the calibration is flat, the trees still order the texts
        score = F.least(F.lit(1.0), F.greatest(F.lit(0.0), 0.98 * F.col(f"{work} 4") + 0.02 * F.col(f"{work} 3")))
        return out.select(*(f"`{c}`" for c in names), score.alias(output_col))


def _features(text: Column, learned: dict[str, float]) -> Column:
    spark = SparkSession.active()
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(learned)

    @F.arrow_udf("array<double>")
    def found(texts: pa.Array) -> pa.Array:
        terms = Terms(shared.value)
        return pa.array([features(t.as_py(), terms) for t in texts], pa.list_(pa.float64()))

    return found.asNondeterministic()(text)  # keeps the optimizer from copying the call


def train_toxicity_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                         per_class: int = ROWS_PER_CLASS) -> ToxicityModel:
    """Fit terms, trees and calibration on the documents that ``labels`` marks 1 (toxic) or 0; other labels are left out.

    At most about ``per_class`` documents of each label are used, chosen by a
    hash of their id and weighted back to the labels' true shares.  Two thirds
    of them train, the rest calibrate.  If only one label occurs, every text
    gets that label as its score; without labels it gets 0.
    """
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    totals = {r.label: r["count"] for r in labels.groupBy("label").count().collect()}
    if len(totals) < 2:
        return ToxicityModel({}, float(max(totals, default=0)))
    share = {y: min(1.0, per_class / n) for y, n in totals.items()}
    draw = F.pmod(F.xxhash64("id"), F.lit(3_000_000))
    limit = F.when(F.col("label") == 1, share[1]).otherwise(share[0])
    chosen = labels.where(draw / 3 < limit * 1_000_000).withColumns({"weight": 1 / limit, "fold": draw % 3})
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(chosen), "id")  # at most about twice per_class labels
    rows = stored(rows, "labelled-texts")
    terms = learned_terms(rows.where("fold > 0"))
    made = rows.select("label", "weight", "fold", array_to_vector(_features(F.col("text"), terms)).alias("features"))
    made = stored(made, "toxicity-features")
    train, check = made.where("fold > 0"), made.where("fold = 0")
    base = totals[1] / (totals[0] + totals[1])
    if train.select("label").distinct().count() < 2:
        return ToxicityModel(terms, base)
    trees = GBTClassifier(labelCol="label", weightCol="weight", maxIter=TREES, maxDepth=DEPTH, stepSize=0.2, seed=1, minInstancesPerNode=3).fit(train)
    if check.where("label = 1").count() < 10:
        return ToxicityModel(terms, base, trees)
    rated = trees.transform(check).select(vector_to_array("probability")[1].alias("p"), F.col("label").cast("double"), "weight")
    return ToxicityModel(terms, base, trees, IsotonicRegression(featuresCol="p", labelCol="label", weightCol="weight").fit(rated))
