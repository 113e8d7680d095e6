"""Quality scores learned from preference pairs (Bradley-Terry).

A labelled good document is preferred to a labelled poor one.  The chance of
that preference is the logistic function of the difference of both scores, and
a score is linear in a few dense features of the text, so the weights are fitted
by logistic loss on feature differences.  The threshold is a quantile of the
labelled documents' scores: as many lie below it as are labelled poor.  Every
labelled document takes part in the pairs, the features' knots and the threshold.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from padron.llm.running import running_totals
from padron.llm.storage import bound_batches, stored

PARTNERS = 12  # good documents that each poor one is compared with, and the other way round
PAIRS = 100_000  # with more labelled documents than a twelfth of this, fewer partners each give as many pairs; all have one at least
KNOTS = [0.02, 0.15, 0.5, 0.85, 0.98]  # quantiles at which a feature's slope may change
THRESHOLD = 0.7  # score at the cut between poor and good
MARGIN = 0.02  # share of either class that may lie on the wrong side of the cut without moving it
PENALTY = 0.001
STEPS = 1000  # evenly spaced quantiles that describe the scores of a class
ACCURACY = 100_000  # a quantile is off by at most one row in so many

_ENDS, _COMMON = b".!?", b".,;:!?'\"()-"
_LETTERS = np.array([chr(b).isalpha() for b in range(128)] + [False] * 128)
_UPPER = np.array([chr(b).isupper() for b in range(128)] + [False] * 128)
_DIGITS = np.array([48 <= b <= 57 for b in range(256)])
_SYMBOLS = np.array([33 <= b < 127 and not chr(b).isalnum() and b not in _COMMON for b in range(256)])
_PLAIN = np.array([b in _COMMON for b in range(256)])
FEATURES = 14


def features(text: str | None) -> list[float]:
    """The dense features of one whole text; all 0 for a text without words."""
    words = text.split() if text else []
    if not words:
        return [0.0] * FEATURES
    data = text.encode("utf-8", "surrogatepass")
    bytes_seen = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    n, seen = len(words), Counter(words)
    lines = [line for line in text.split("\n") if line.strip()]
    repeated = sum(len(line) * (c - 1) for line, c in Counter(lines).items())
    letters = int(bytes_seen[_LETTERS].sum()) + 1
    return [
        math.log(n),
        math.log(n / len(seen)),
        max(seen.values()) / n,
        sum(a == b for a, b in zip(words, words[1:], strict=False)) / n,
        repeated / len(text),
        math.log(len(data) / len(zlib.compress(data, 1))),
        math.log(len(data) / n),
        math.log(len(text) / len(lines)),
        bytes_seen[_UPPER].sum() / letters,
        bytes_seen[_DIGITS].sum() / len(data),
        bytes_seen[_SYMBOLS].sum() / n,
        bytes_seen[_PLAIN].sum() / n,
        sum(int(bytes_seen[b]) for b in _ENDS) / n,
        sum(line.rstrip()[-1] not in ".!?:\"'" for line in lines) / len(lines),
    ]


@F.arrow_udf(ArrayType(DoubleType()))
def _features(texts: pa.Array) -> pa.Array:
    return pa.array([features(t.as_py()) for t in texts], pa.list_(pa.float64()))


def basis(rows: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Each feature as a piecewise linear function: the part of it between each two neighbouring knots, from 0 to 1."""
    low, high = knots[:-1].T[None], knots[1:].T[None]
    width = np.where(high > low, high - low, 1)
    return np.clip((rows[:, :, None] - low) / width, 0, 1).reshape(len(rows), -1)


@dataclass
class QualityModel:
    """Weights of the features' pieces and the cut; without weights every text gets the ``base`` score."""

    base: float
    knots: np.ndarray = field(default_factory=lambda: np.empty((0, 0)))
    weights: np.ndarray = field(default_factory=lambda: np.empty(0))
    cut: float = 0.0

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return basis(rows, self.knots) @ self.weights

    def column(self, text: Column) -> Column:
        """A score from 0 to 1 for each whole text, ``THRESHOLD`` at the cut; null and empty texts get one too."""
        if not len(self.weights):
            return F.lit(self.base)
        spark = SparkSession.active()
        bound_batches(spark)
        shared = spark.sparkContext.broadcast(self)

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            model = shared.value
            found = np.array([features(t.as_py()) for t in texts], dtype=float).reshape(-1, FEATURES)
            above = np.clip(model.raw(found) - model.cut, -30, 30)
            return pa.array(1 / (1 + (1 - THRESHOLD) / THRESHOLD * np.exp(-above)), pa.float64())

        return score(text)


def preference_pairs(rows: DataFrame, partners: int = PARTNERS) -> DataFrame:
    """Pairs ``good, poor`` of feature vectors: each row of a class with ``partners`` rows of the other.

    ``rows`` has ``id, label, features``.  The column ``first`` tells which row
    looked for the other: 1 for the good one, 0 for the poor one.
    """
    sizes = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    numbered = running_totals(rows.select("id", "label", "features", F.xxhash64("id").alias("turn"), F.lit(1).alias("one")), ["turn", "id"], {"place": "one"}, group="label")
    placed = stored(numbered.select("label", "features", "place"), "numbered-features")
    sides = []
    for label, name in ((0, "poor"), (1, "good")):
        other = "good" if name == "poor" else "poor"
        mine = placed.where(F.col("label") == label).select(F.col("features").alias(name), F.explode(F.sequence(F.lit(0), F.lit(partners - 1))).alias("turn"), "place")
        partner = F.pmod(F.xxhash64("place", "turn", F.lit(label)), F.lit(sizes[1 - label]))
        theirs = placed.where(F.col("label") == 1 - label).select(F.col("features").alias(other), F.col("place").alias("partner"))
        sides.append(mine.withColumn("partner", partner).join(theirs, "partner").select("good", "poor", F.lit(label).alias("first")))
    return sides[0].union(sides[1])


def _matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, FEATURES)


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Learn to rank the documents that ``labels`` marks 1 (good) above those it marks 0 (poor); other labels are left out.

    All labelled documents are used.  If only one label occurs, every text gets
    that label as its score; without labels it gets 1.
    """
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    totals = {r.label: r["count"] for r in labels.groupBy("label").count().collect()}
    if len(totals) < 2:
        return QualityModel(float(min(totals, default=1)))
    bound_batches(docs.sparkSession)
    # features are taken before the join, so that no text is sent between tasks
    found = docs.select(F.col(id_col).alias("id"), _features(F.coalesce(F.col(text_col), F.lit(""))).alias("features"))
    rows = stored(found.join(labels, "id").select("id", "label", "features"), "quality-features")
    sizes = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return QualityModel(totals[1] / (totals[0] + totals[1]))

    feature = [F.col("features")[i] for i in range(FEATURES)]
    places = [F.concat(F.array(F.min(x)), F.percentile_approx(x, KNOTS, ACCURACY), F.array(F.max(x))) for x in feature]
    knots = np.array(rows.agg(F.array(*places)).first()[0]).T
    shared = docs.sparkSession.sparkContext.broadcast(knots)

    @F.arrow_udf("array<double>")
    def difference(good: pa.Array, poor: pa.Array) -> pa.Array:
        found = basis(_matrix(good), shared.value) - basis(_matrix(poor), shared.value)
        return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], found.ravel())

    # a pair counts the same from either end, so each is given once, as won (1) or as lost (0)
    pairs = preference_pairs(rows, min(PARTNERS, math.ceil(PAIRS / sum(sizes.values()))))
    signed = F.transform(difference("good", "poor"), lambda x: x * (2 * F.col("first") - 1))
    compared = pairs.select(F.col("first").cast("double").alias("label"), array_to_vector(signed).alias("features"))
    fitted = LogisticRegression(fitIntercept=False, standardization=False, regParam=PENALTY, maxIter=100).fit(stored(compared, "preference-pairs"))
    model = QualityModel(0.0, knots, fitted.coefficients.toArray())
    weights = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def raw(rows: pa.Array) -> pa.Array:
        return pa.array(weights.value.raw(_matrix(rows)), pa.float64())

    scores = rows.select("label", raw("features").alias("score"))
    steps = {y: min(n, STEPS) for y, n in sizes.items()}
    spread = [F.percentile_approx(F.when(F.col("label") == y, F.col("score")), [(i + 0.5) / steps[y] for i in range(steps[y])], ACCURACY) for y in (0, 1)]
    poor, good = scores.agg(*(q.alias(f"class {y}") for y, q in enumerate(spread))).first()
    label = np.repeat([0, 1], [len(poor), len(good)])
    model.cut = quantile_cut(np.array(poor + good), label, {y: totals[y] / steps[y] for y in totals})
    return model


def quantile_cut(scores: np.ndarray, label: np.ndarray, weight: dict[int, float]) -> float:
    """The score with as much weight below it as is labelled 0, halfway over the gap that a small margin opens there."""
    order = scores.argsort(kind="stable")
    weights = np.where(label == 1, weight[1], weight[0])[order]
    level, poor = weights.cumsum() / weights.sum(), weights[label[order] == 0].sum() / weights.sum()
    low, high = poor - MARGIN * poor, poor + MARGIN * (1 - poor)
    last = len(scores) - 1
    return float(scores[order[min(last, np.searchsorted(level, low))]] + scores[order[min(last, np.searchsorted(level, high, side="right"))]]) / 2
