"""Hard negatives for contrastive training: similar vectors with another label.

For some rows, the anchors, the most similar rows of the same label are the
positives.  A hard negative is a row of another label whose score lies within
given shares of the positive's.

Vectors are compared by exact whole-number products.  Several candidates are
packed into one wide number: their components are made non-negative by a bias
and put into separate bit fields.  One multiplication with an anchor's component
then serves them all, and the sum over the components holds each candidate's
product in its own field.  The wide numbers stay below 2**53, so that floating
point holds them exactly and fast matrix products can be used.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from padron.llm.storage import stored

EXACT_BITS = 53  # whole numbers below 2**53 are exact in a double
BLOCK = 32768  # vectors of either side that meet in one task
AT_ONCE = 1 << 22  # scores held in memory at a time
LARGEST = 2.0**26  # components on the grid stay below this, so that a long holds every product


class PackedVectors:
    """Candidates whose products with other vectors are taken several at a time."""

    def __init__(self, vectors: np.ndarray, other_low: int, other_high: int):
        """``other_low`` and ``other_high`` bound the components of the vectors to multiply with."""
        self.count, length = vectors.shape
        self.bias, self.other_bias = -min(int(vectors.min()), 0), -min(other_low, 0)
        largest = length * (int(vectors.max()) + self.bias) * (other_high + self.other_bias)
        self.width = max(1, largest.bit_length())
        self.fields = EXACT_BITS // self.width
        self.kind = np.float64 if self.fields else object  # very large components are multiplied as Python's own integers
        self.fields = max(1, self.fields)
        raised = np.zeros((-(-self.count // self.fields) * self.fields, length), dtype=np.int64 if self.kind is np.float64 else object)
        raised[:self.count] = vectors
        raised[:self.count] += self.bias
        self.wide = sum(raised[i::self.fields] << (i * self.width) for i in range(self.fields)).astype(self.kind).T
        self.sums = raised[:self.count].sum(axis=1)

    def products(self, others: np.ndarray) -> np.ndarray:
        """Inner products of every row of ``others`` with every candidate, exactly."""
        others = others.astype(np.int64 if self.kind is np.float64 else object)
        packed = (others + self.other_bias).astype(self.kind) @ self.wide
        if self.kind is np.float64:
            packed = packed.astype(np.int64)
        out = np.empty((len(others), packed.shape[1], self.fields), dtype=packed.dtype)
        for i in range(self.fields):
            out[:, :, i] = packed >> (i * self.width) & ((1 << self.width) - 1)
        # (a + A)(b + B) = ab + A(b + B) + B a
        out = out.reshape(len(others), -1)[:, :self.count]
        return out - self.other_bias * self.sums - self.bias * others.sum(axis=1)[:, None]


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by smaller id."""
    at = np.arange(len(scores))
    if len(at) > k:
        at = np.flatnonzero(scores >= np.partition(scores, len(at) - k)[len(at) - k])
    return at[np.lexsort((ids[at], -scores[at]))][:k]


def _met(choose: Callable[..., Iterator[tuple[np.ndarray, ...]]], names: list[str]):
    """Score a block of anchors against a block of candidates and keep what ``choose`` picks for each anchor."""
    def run(candidates: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if candidates.num_rows and anchors.num_rows:
            vectors, wanted = (side["grid"].combine_chunks().flatten().to_numpy().reshape(side.num_rows, -1) for side in (candidates, anchors))
            ids, labels = candidates["id"].to_numpy(), candidates["label"].to_numpy()
            packed, step = PackedVectors(vectors, int(wanted.min()), int(wanted.max())), max(1, AT_ONCE // len(ids))
            anchor_ids, anchor_labels, positives = anchors["id"].to_numpy(), anchors["label"].to_numpy(), anchors["positives"].to_pylist()
            for start in range(0, len(wanted), step):
                for i, scores in enumerate(packed.products(wanted[start:start + step]), start):
                    found += choose(anchor_ids[i], anchor_labels[i], positives[i], ids, labels, scores)
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [[]] * len(names)
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    return run


def _positives(k: int):
    """The ``k`` best other rows of the anchor's label."""
    def choose(anchor, label, _, ids, labels, scores):
        at = np.flatnonzero((labels == label) & (ids != anchor))
        at = at[best(scores[at], ids[at], k)]
        yield np.full(len(at), anchor), ids[at], scores[at]

    return _met(choose, ["anchor_id", "positive_id", "positive_score"])


def _negatives(k: int, low: int, high: int):
    """For each positive the ``k`` best rows of other labels that score from ``low`` to ``high`` percent of it."""
    def choose(anchor, label, positives, ids, labels, scores):
        others = np.flatnonzero(labels != label)
        rest = scores[others]
        for positive, score in positives:
            at = np.flatnonzero((rest <= high * score // 100) & (rest >= -(-low * score // 100))) if score >= 0 else others[:0]
            at = others[at[best(rest[at], ids[others[at]], k)]]
            yield np.full(len(at), anchor), np.full(len(at), positive), np.full(len(at), score), ids[at], scores[at]

    return _met(choose, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def _against_all(rows: DataFrame, anchors: DataFrame, counts: tuple[int, int], work) -> DataFrame:
    """Bring every block of anchors together with every block of rows of the same length."""
    lanes, blocks = (max(1, -(-n // BLOCK)) for n in counts)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.select("*", F.pmod(F.monotonically_increasing_id(), F.lit(lanes)).cast("int").alias("lane"), every(blocks).alias("block"))
    anchors = anchors.select("*", every(lanes).alias("lane"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))
    keys = [F.size("grid").alias("length"), F.col("lane"), F.col("block")]
    run, schema = work
    return rows.groupBy(*keys).cogroup(anchors.groupBy(*keys)).applyInArrow(run, schema)


def hard_negatives(table: DataFrame, anchors: str, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """Mine hard negatives for the rows that meet the SQL condition ``anchors``.

    ``table`` has ``id`` and ``label`` (whole numbers) and ``grid``, a vector of
    whole numbers (see ``whitening.on_grid``); a row with a null in one of them
    takes no part, and only vectors of equal length are compared.  For each
    anchor and each of its ``positives`` best other rows of the same label,
    returns the ``negatives`` best rows of other labels whose score is at least
    ``low`` and at most ``high`` percent of the positive's: ``anchor_id,
    positive_id, rank`` (from 1), ``negative_id, positive_score,
    negative_score``.  The score is the inner product; ties go to the smaller id.
    An id that several rows carry counts as several candidates, but as one anchor.
    """
    rows = stored(table.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("grid").cast("array<int>")).where(
        "id is not null and label is not null and grid is not null"), "grid-vectors")
    asked = rows.where(anchors).groupBy("id").agg(F.min(F.struct("label", "grid")).alias("row")).select("id", "row.label", "row.grid")
    asked = stored(asked.withColumn("positives", F.lit(None).cast("array<array<long>>")), "anchors")
    counts = rows.count(), asked.count()

    near = _against_all(rows, asked, counts, (_positives(positives), "anchor_id long, positive_id long, positive_score long"))
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives)
    near = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.array("positive_id", "positive_score")).alias("positives"))
    asked = stored(asked.drop("positives").join(near, "id"), "anchors-with-positives")

    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    hard = _against_all(rows, asked, counts, (_negatives(negatives, low, high), schema))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    hard = hard.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
