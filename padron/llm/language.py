"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.llm.shingles import mix
from padron.llm.storage import bound_batches

ORDERS = (1, 2, 3)
BUCKETS = 1 << 15
ROWS_PER_LANGUAGE = 5000
SMOOTHING = 0.5
UNKNOWN = "und"
_CHUNK = 1 << 16
_OTHER = re.compile(r"[\W\d_]+")


def grams(text: str | None) -> Iterator[np.ndarray]:
    """Bucket numbers of all n-grams of a text's letters, a part of the text at a time; nothing if it has no letter."""
    letters = _OTHER.sub(" ", text or "").lower()
    if not any(map(str.isalpha, letters)):
        return
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    for i in range(0, len(codes), _CHUNK):
        part = codes[i:i + _CHUNK + max(ORDERS) - 1]
        for order in ORDERS:
            count = min(_CHUNK, len(part) - order + 1)
            if count > 0:
                key = np.full(count, np.uint64(order))
                for k in range(order):
                    key = (key << np.uint64(20)) + part[k:k + count]
                yield (mix(key) % np.uint64(BUCKETS)).astype(np.int64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            for found in grams(text.as_py()):
                counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
                counts[lang] += np.bincount(found, minlength=BUCKETS)
    for lang, row in counts.items():
        at = np.flatnonzero(row)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(row[at])], names=["lang", "bucket", "n"])


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of the n-gram buckets (rows) for each language (columns)."""

    languages: tuple[str, ...]
    table: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most likely language and its probability; ``und`` and 0 for a text without letters."""
        total, seen = np.zeros(len(self.languages)), False
        for found in grams(text):
            seen = True
            total += self.table[found].sum(axis=0, dtype=np.float64)
        if not seen or not len(total):
            return UNKNOWN, 0.0
        share = np.exp(total - total.max())
        best = int(share.argmax())
        return self.languages[best], float(share[best] / share.sum())

    def column(self, text: Column) -> Column:
        """A struct of ``lang`` and ``score`` for a text column."""
        spark = SparkSession.active()
        bound_batches(spark)
        shared = spark.sparkContext.broadcast(self)

        @F.arrow_udf("lang string, score double")
        def predicted(texts: pa.Array) -> pa.Array:
            found = [shared.value.predict(t.as_py()) for t in texts]
            return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], names=["lang", "score"])

        return predicted.asNondeterministic()(text)  # keeps the optimizer from copying the call


def train_language_model(rows: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Fit the model on labelled rows; those without a language are left out.

    At most about ``per_language`` rows of a language are used, chosen by a
    hash of their text.  All languages count as equally likely beforehand.
    Without any labelled row the model knows no language.  The counts that come
    to the driver are at most ``BUCKETS`` per language.
    """
    bound_batches(rows.sparkSession)
    rows = rows.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32))
    share = F.create_map(*(x for lang, n in sizes.items() for x in (F.lit(lang), F.lit(min(1.0, per_language / n)))))
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    counts = chosen.mapInArrow(_counted, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(counts["lang"].unique()))
    table = np.full((BUCKETS, len(languages)), SMOOTHING)
    table[counts["bucket"], counts["lang"].map(languages.index)] += counts["n"]
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32) if languages else table.astype(np.float32))
