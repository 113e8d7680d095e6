"""Near-duplicate documents by b-bit MinHash.

A document is the set of its five-word shingles (see ``shingles``).  Two
documents are linked when their sets' Jaccard similarity reaches the
threshold, and a group of duplicates is everything reachable over links.

1. One pass over the texts takes the minima of many hash functions.  Runs of
   full minima form band keys; of each minimum only two hashed bits are kept,
   packed into a short signature.
2. Documents with equal sets fall into one class; only its smallest id goes on.
3. Classes that share a band key are candidates.  Within a key each class is
   paired with its most similar predecessor, judged by counting equal bits and
   correcting for chance.  These few pairs are confirmed on the full sets.
4. What is left are keys whose classes lie in different groups.  There, among
   all classes that resemble any other, every pair across groups whose finer signature allows the threshold is confirmed
   on the full sets, so a group cannot miss a link.

Keys with many members are dealt out in blocks, so no task has to hold one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.llm.shingles import mix, shingle_set
from padron.llm.storage import bound_batches, stored
from padron.operators.components import connected_components

BANDS, ROWS = 36, 4  # a pair at 0.75 shares no band with probability (1 - 0.75**4)**36, one in a million
COARSE, FINE = 256, 1024  # minima kept in the first and in the finer signature, two bits each
SLACK = 4.5  # standard errors that an estimate may lie below the threshold
BLOCK = 1024  # members of a band key compared in one piece
_PART = 2048  # shingles hashed at a time
_LANES = np.uint64(0x5555555555555555)


def _factors(count: int) -> tuple[np.ndarray, np.ndarray]:
    odd = mix(np.arange(1, 2 * count + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
    return odd[:count, None], odd[count:, None]


_LOW, _HIGH = _factors(FINE)


def minima(shingles: np.ndarray, count: int) -> np.ndarray:
    """Smallest value of each of ``count`` hash functions over a non-empty set."""
    low, high = shingles.astype(np.uint32), (shingles >> np.uint64(32)).astype(np.uint32)
    best = np.full(count, 0xFFFFFFFF, dtype=np.uint32)
    for i in range(0, len(shingles), _PART):
        hashed = _LOW[:count] * low[i:i + _PART] + _HIGH[:count] * high[i:i + _PART]
        np.minimum(best, hashed.min(axis=1), out=best)
    return best


def packed(values: np.ndarray) -> bytes:
    """Two bits of every value's hash, side by side.

    A value's own low bits would not do: the factors are odd, so the lowest one
    is the same for a shingle under every hash function.
    """
    bits = (mix(values.astype(np.uint64))[:, None] >> np.array([0, 1], dtype=np.uint64)) & np.uint64(1)
    return np.packbits(bits.astype(np.uint8)).tobytes()


def band_keys(values: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; the band's number is part of it."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in values[:BANDS * ROWS].reshape(BANDS, ROWS).T:
        keys = mix(keys + column)
    return keys.view(np.int64)


def similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of signature rows, corrected for bits that agree by chance."""
    other = a ^ b
    differ = np.bitwise_count((other | (other >> np.uint64(1))) & _LANES).sum(axis=1, dtype=np.int64)
    return 1 - differ / (32 * a.shape[1]) / 0.75


def least_estimate(threshold: float, count: int) -> float:
    """Estimates below this are safely under the threshold."""
    agree = 0.25 + 0.75 * threshold
    return threshold - SLACK * (agree * (1 - agree) / count) ** 0.5 / 0.75


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            found = shingle_set(text.as_py())
            if len(found):
                least = minima(found, COARSE)
                prints = [int(x) for x in (found.sum(), mix(found ^ np.uint64(0x5DEECE66D)).sum())]
                rows.append((key, len(found), np.array(prints, dtype=np.uint64).tobytes(), band_keys(least).tolist(), packed(least)))
            else:
                rows.append((key, 0, None, None, None))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _SIGNATURE_TYPES, strict=True)], names=["id", "n", "same", "bands", "bits"]) if rows else _no_signatures()


_SIGNATURE_TYPES = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary())


def _no_signatures() -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([], t) for t in _SIGNATURE_TYPES], names=["id", "n", "same", "bands", "bits"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text.as_py()) for text in batch.column(1)]
        least = [minima(s, FINE) if len(s) else np.zeros(FINE, np.uint32) for s in sets]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary()),
             pa.array([packed(m) for m in least], pa.binary()), pa.array([band_keys(m).tobytes() for m in least], pa.binary())],
            names=["id", "n", "members", "bits", "bands"])


def _matrix(column: pa.Array) -> np.ndarray:
    """Binary values of one length as the rows of a 64-bit matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint64).reshape(len(column), -1)


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by their first column ``g`` in tables that never split a value; with the groups' edges."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        groups = batch.column(0).to_numpy()
        if sum(b.num_rows for b in held) < 8 * BLOCK or groups[-1] == held[0].column(0)[0].as_py():
            continue
        cut = int(np.argmax(groups == groups[-1]))
        table = pa.Table.from_batches([*held[:-1], batch.slice(0, cut)])
        tail = [b for b in (batch.slice(cut),) if b.num_rows]
        if cut == 0:  # the last value may have begun in an earlier batch
            values = table.column(0).to_numpy()
            start = int(np.flatnonzero(values != groups[-1])[-1]) + 1
            tail = [*table.slice(start).to_batches(), *tail]
            table = table.slice(0, start)
        held = tail
        if table.num_rows:
            yield table, _edges(table)
    if held:
        table = pa.Table.from_batches(held)
        yield table, _edges(table)


def _edges(table: pa.Table) -> np.ndarray:
    groups = table.column(0).to_numpy()
    return np.flatnonzero(np.r_[True, groups[1:] != groups[:-1], True])


def _pair_up(first: np.ndarray, count: np.ndarray, limit: int = 1 << 15) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (row i, each of the ``count[i]`` rows from ``first[i]``), some rows at a time."""
    total, start = np.concatenate([[0], np.cumsum(count)]), 0
    while start < len(count):
        end = max(start + 1, int(np.searchsorted(total, total[start] + limit, side="right")) - 1)
        each = count[start:end]
        left = np.repeat(np.arange(start, end), each)
        right = np.arange(total[end] - total[start]) - np.repeat(total[start:end] - total[start], each) + np.repeat(first[start:end], each)
        if len(left):
            yield left, right
        start = end


def _alike(n: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Whether two set sizes leave room for the threshold."""
    small, large = np.minimum(n[left], n[right]), np.maximum(n[left], n[right])
    return small >= threshold * large - 1e-9


def _closest_predecessors(threshold: float):
    """Pair every member of a block with the earlier member whose signature is most similar.

    A member that is in none of these pairs but resembles a later one is paired with itself.
    """
    least = least_estimate(threshold, COARSE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in _whole_groups(batches):
            ids, n, bits = table.column("id").to_numpy(), table.column("n").to_numpy(), _matrix(table.column("bits"))
            first = np.repeat(edges[:-1], np.diff(edges))
            found, resembling = [], []
            for left, right in _pair_up(first, np.arange(len(ids)) - first):
                room = _alike(n, left, right, threshold)
                left, right = left[room], right[room]
                near = similarity(bits[left], bits[right])
                ok = near >= least
                left, right, near = left[ok], right[ok], near[ok]
                order = np.lexsort((right, -near, left))
                left, right = left[order], right[order]
                best = np.r_[True, left[1:] != left[:-1]] if len(left) else np.empty(0, bool)
                found.append(np.stack([ids[left[best]], ids[right[best]]]))
                resembling.append(np.unique(ids[right]))
            if found:
                pairs = np.concatenate(found, axis=1)
                alone = np.setdiff1d(np.concatenate(resembling), pairs)
                pairs = np.unique(np.sort(np.concatenate([pairs, [alone, alone]], axis=1), axis=0), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

    return run


def _pairs_across(threshold: float):
    """Pair the outsiders of a block with its members of other groups, once for all shared bands."""
    least = least_estimate(threshold, FINE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in _whole_groups(batches):
            ids, n, bits, bands = table.column("id").to_numpy(), table.column("n").to_numpy(), _matrix(table.column("bits")), _matrix(table.column("bands"))
            group, key, outsider = table.column("component").to_numpy(), table.column("key").to_numpy(), table.column("outsider").to_numpy(zero_copy_only=False)
            seeks = table.column("seeks").to_numpy(zero_copy_only=False)
            start, end = np.repeat(edges[:-1], np.diff(edges)), np.repeat(edges[1:], np.diff(edges))
            for left, right in _pair_up(start, np.where(seeks, end - start, 0)):
                ok = ~seeks[right] & (group[left] != group[right]) & (~outsider[right] | (ids[left] > ids[right])) & _alike(n, left, right, threshold)
                left, right = left[ok], right[ok]
                ok = similarity(bits[left], bits[right]) >= least
                left, right = left[ok], right[ok]
                shared = bands[left] == bands[right]
                ok = bands[left, shared.argmax(axis=1)].view(np.int64) == key[left]
                yield pa.RecordBatch.from_arrays([pa.array(ids[left[ok]]), pa.array(ids[right[ok]])], names=["a", "b"])

    return run


def _confirmed(threshold: float):
    """Keep the pairs whose full sets reach the threshold; sizes are compared as whole numbers."""
    percent = round(100 * threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("left"), batch.column("right"), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _links(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    members = sets.select("id", "members")
    wide = pairs.join(members.toDF("a", "left"), "a").join(members.toDF("b", "right"), "b")
    return wide.select("a", "b", "left", "right").mapInArrow(_confirmed(threshold), "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.75) -> DataFrame:
    """Group documents whose shingle sets overlap by ``threshold`` (a whole percentage) or more.

    Returns ``id_col, n_shingles, component_id, kept`` with one row per input
    row.  ``component_id`` is the smallest id reachable over links, the row's
    own id included, and ``kept`` marks the rows that carry it.  Texts that are
    null or have no words have no shingles and are linked with nothing, not
    even each other.  Rows that share an id count as one document and are kept
    or dropped together; a row without an id is kept, with a null component.
    Other columns of ``docs`` are not read.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    marks = stored(texts.mapInArrow(_signatures, "id long, n long, same binary, bands array<long>, bits binary"), "signatures")
    classes = stored(marks.where("id is not null and same is not null").groupBy("same").agg(F.min("id").alias("first")), "classes")

    heads = marks.join(classes.select(F.col("first").alias("id"), "same"), ["id", "same"], "left_semi").dropDuplicates(["id", "same"])
    heads = stored(heads.select("id", "n", "bands", "bits"), "heads")
    members = heads.select("id", F.explode("bands").alias("key"))
    sizes = members.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(members.join(sizes, "key"), "shared-bands")

    blocks = F.ceil(F.col("size") / BLOCK)
    dealt = shared.join(heads.select("id", "n", "bits"), "id").select(
        F.xxhash64("key", F.pmod(F.xxhash64("id", "key"), blocks)).alias("g"), "id", "n", "bits")
    pairs = dealt.repartition("g").sortWithinPartitions("g", "id").mapInArrow(_closest_predecessors(threshold), "a long, b long")
    pairs = stored(pairs.distinct(), "closest-pairs")

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).union(shared.where(F.col("size") > BLOCK).select("id")).distinct()
    sets = stored(texts.join(wanted, "id", "left_semi").mapInArrow(_sets, "id long, n long, members binary, bits binary, bands binary"), "shingle-sets")
    links = stored(_links(pairs.where("a < b"), sets, threshold), "confirmed-links")
    groups = connected_components(links)

    placed = shared.join(wanted, "id", "left_semi").join(groups.withColumnRenamed("node", "id"), "id", "left")
    placed = stored(placed.select("key", "id", F.coalesce("component", "id").alias("component")), "placed")
    counted = placed.groupBy("key", "component").agg(F.count("*").alias("c"))
    mixed = counted.groupBy("key").agg(F.max_by("component", F.struct("c", "component")).alias("main"), F.sum("c").alias("total"), F.max("c").alias("most")).where("total > most")
    mixed = mixed.select("key", "main", F.ceil((F.col("total") - F.col("most")) / BLOCK).alias("across"), F.ceil(F.col("total") / BLOCK).alias("down"))
    rows = placed.join(mixed, "key").withColumn("outsider", F.col("component") != F.col("main"))
    own, every = F.pmod(F.xxhash64("id", "key"), F.col("across")), F.pmod(F.xxhash64("id", "key"), F.col("down"))
    seeking = rows.where("outsider").select("*", own.alias("i"), F.explode(F.expr("sequence(0L, down - 1)")).alias("j"), F.lit(True).alias("seeks"))
    sought = rows.select("*", F.explode(F.expr("sequence(0L, across - 1)")).alias("i"), every.alias("j"), F.lit(False).alias("seeks"))
    dealt = seeking.unionByName(sought).join(sets.drop("members"), "id").select(F.xxhash64("key", "i", "j").alias("g"), "key", "id", "component", "outsider", "seeks", "n", "bits", "bands")
    across = dealt.repartition("g").sortWithinPartitions("g").mapInArrow(_pairs_across(threshold), "a long, b long")
    late = _links(stored(across.distinct(), "pairs-across"), sets, threshold)

    groups = connected_components(links.union(late)).withColumnRenamed("node", "first")
    final = classes.join(groups, "first", "left").select("same", F.coalesce("component", "first").alias("component"))
    out = marks.select("id", "n", "same").join(final, "same", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
                      F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
