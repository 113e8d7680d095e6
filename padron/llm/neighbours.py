"""Approximate nearest neighbours with a permutation index.

A vector is represented by the order of its nearest pivots.  The index is cut
into shards; a shard keeps an inverted file per pivot, with the pivot's place
in the order of each of the shard's vectors.  A query adds up, over its own
nearest pivots, how far their places differ (the footrule distance), and only
the vectors that rank best, with all that tie with the last of them, are
compared by their true distance.  A shard holds equal vectors once, with all
their ids, and a dense cluster takes up little of the compared share, so
neither crowds out other neighbours.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from padron.llm.storage import stored
from padron.llm.vectors import matrix, usable_vectors

PIVOTS = 256
PLACES = 128  # nearest pivots whose order is kept; all further ones share the next place
RERANKED = 0.25  # share of a shard that is compared by true distance
LEAST_RERANKED = 512
CROWD = 64  # vectors with the same nearest pivot that fill up that share; more of them fill no more of it
PIVOT_CHOICE = 2048  # rows from which the pivots are taken
SHARD, QUERY_BLOCK = 4096, 2048
RESULT = {"query_id": "long", "rank": "int", "vec_id": "long", "score": "double"}


def spread_out(vectors: np.ndarray, count: int) -> np.ndarray:
    """At most ``count`` different vectors, each the farthest from those before it."""
    chosen, far = [0] if len(vectors) else [], np.full(len(vectors), np.inf)
    while chosen and len(chosen) < count:
        far = np.minimum(far, ((vectors - vectors[chosen[-1]])**2).sum(axis=1))
        if not far.max() > 0:
            break
        chosen.append(int(far.argmax()))
    return vectors[chosen]


def places(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each vector (row) the place of every pivot (column), by distance."""
    far = (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    order = far.argsort(axis=1, kind="stable")
    out = np.empty(order.shape, dtype=np.int16)
    np.put_along_axis(out, order, np.arange(len(pivots), dtype=np.int16)[None], axis=1)
    return np.minimum(out, PLACES)


def _smallest(values: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` smallest values and of all that equal the largest of them."""
    if count >= len(values):
        return np.arange(len(values))
    return np.flatnonzero(values <= np.partition(values, count - 1)[count - 1])


def _search(pivots: np.ndarray, k: int, reranked: float):
    names, types = ["query_id", "vec_id", "score"], [pa.int64(), pa.int64(), pa.float64()]

    def run(index: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if index.num_rows and queries.num_rows:
            ids, vectors, asked = index["id"].to_numpy(), matrix(index["vector"]), matrix(queries["vector"])
            vectors, copy_of = np.unique(vectors, axis=0, return_inverse=True)
            copy_of = copy_of.ravel()
            ids, copies = ids[np.lexsort((ids, copy_of))], np.bincount(copy_of)
            first, turn = np.cumsum(copies) - copies, np.arange(k + 1)  # one more than asked for, as the query may be among them
            files = np.ascontiguousarray(places(vectors, pivots).T)
            own = places(asked, pivots)
            nearest = files.argmin(axis=0)
            weight = np.minimum(1, CROWD / np.bincount(nearest)[nearest])
            count = min(len(vectors), max(LEAST_RERANKED, int(reranked * len(ids))) + k)
            for query, vector, place in zip(queries["id"].to_numpy(), asked, own, strict=True):
                near = np.flatnonzero(place < PLACES)
                footrule = np.abs(files[near] - place[near, None]).sum(axis=0, dtype=np.int32)
                order = footrule.argsort()
                enough = int(np.searchsorted(weight[order].cumsum(), count - 1e-6)) + 1
                best = _smallest(footrule, enough)
                distance = np.sqrt(((vectors[best] - vector)**2).sum(axis=1))
                near = _smallest(distance, k + 1)
                row, nth = np.nonzero(turn < copies[best[near], None])
                near_ids, distance = ids[first[best[near]][row] + nth], distance[near][row]
                order = np.lexsort((near_ids, distance))
                order = order[near_ids[order] != query][:k]
                found.append((np.full(len(order), query), near_ids[order], distance[order]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [[], [], []]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    return run


def nearest_neighbours(table: DataFrame, queries: str, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
                       reranked: float = RERANKED) -> DataFrame:
    """Find the ``k`` nearest other rows for every row that meets the SQL condition ``queries`` on ``id``.

    Returns ``query_id, rank`` (from 1), ``vec_id`` and ``score`` (the
    Euclidean distance), nearest first, ties to the smaller id; fewer rows if
    there are fewer candidates.  Vectors of different lengths are
    searched apart, and those that ``usable_vectors`` leaves out take no part;
    equal vectors are ordinary neighbours.  The pivots are up to ``PIVOTS`` vectors far from each
    other, out of rows chosen by a hash of their id; every row is indexed.
    """
    rows = stored(usable_vectors(table, id_col, vector_col), "vectors")
    sizes = rows.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("all"), F.count_if(F.expr(queries)).alias("asked")).where("asked > 0").collect()
    found = [_neighbours_of_length(rows.where(F.size("vector") == r.length), queries, r["all"], r.asked, k, reranked) for r in sizes]
    return reduce(DataFrame.union, found) if found else rows.select(*(F.lit(0).cast(t).alias(c) for c, t in RESULT.items())).where("false")


def _neighbours_of_length(rows: DataFrame, queries: str, total: int, asking: int, k: int, reranked: float) -> DataFrame:
    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(PIVOT_CHOICE).collect()
    pivots = spread_out(np.array([r.vector for r in chosen]), PIVOTS)
    asked = rows.where(queries)
    shards, blocks = -(-total // SHARD), -(-asking // QUERY_BLOCK)

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = rows.select("*", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), every(blocks).alias("block"))
    asked = asked.select("*", every(shards).alias("shard"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))
    pairs = index.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
    found = pairs.applyInArrow(_search(pivots, k, reranked), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
