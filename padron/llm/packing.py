"""Packing of tokenised documents into full training sequences.

Every document is tokenised whole and closed with an end token.  Longer ones
are cut so that only the first piece is shorter than a sequence.  Sequences are
then filled by minimum bin slack: the longest piece left opens a sequence, and
a subset-sum over the lengths still available, held as the bits of one number,
finds the fullest way to complete it.

Pieces of one length are interchangeable, so the search works on the number of
pieces per length: one recipe is used as often as the supply allows, and a
piece finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import functools
import itertools
import json
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from padron.llm.running import running_totals
from padron.llm.storage import bound_batches, stored

CAPACITY = 1024
END_ID = 2
_BATCH_TOKENS = 1 << 20
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(maxsize=2)
def encoder(spec: str) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer of a ``tokenizers`` file, on an engine that encodes several times faster."""
    found = json.loads(spec)
    if found["model"]["type"] != "BPE" or found["pre_tokenizer"]["type"] != "ByteLevel" or found["normalizer"]:
        raise ValueError("packing needs a byte-level BPE tokenizer without normalizer")
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]  # bytes that stand for themselves
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    special = {t["content"]: t["id"] for t in found["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in found["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("corpus", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


@functools.lru_cache(maxsize=1)
def _steady_encoder(spec: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_str(spec)


def token_ids(text: str, spec: str) -> np.ndarray:
    """Ids of a whole text, without special tokens around it."""
    try:
        return encoder(spec).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # the fast engine refuses texts with a million white spaces in a row
        return np.array(_steady_encoder(spec).encode(text, add_special_tokens=False).ids, dtype=np.uint32)


def narrow(ids: np.ndarray) -> bytes:
    """Ids in two bytes each if all of them fit, else in four."""
    return ids.astype("<u2" if ids.max() < 1 << 16 else "<u4").tobytes()


@F.pandas_udf(ArrayType(IntegerType()))
def _wide(packed: pd.Series, length: pd.Series) -> pd.Series:
    return pd.Series([np.frombuffer(p, f"<u{len(p) // n}").astype(np.int32) for p, n in zip(packed, length, strict=True)])


def _pieces(spec: str, capacity: int, end_id: int, with_ids: bool):
    names = ["id", "piece", "start", "length", "ids_crc32", "piece_no", *["packed_ids"] * with_ids]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        piece_no = itertools.count(TaskContext.get().partitionId() << 40)  # unique, and fixed once the pieces are stored
        pack = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=False)], names=names)
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(token_ids(text.as_py() or "", spec), end_id).astype("<u4")
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    part = ids[max(0, end - capacity) if piece else 0:end]
                    rows.append((key, piece, end - len(part), len(part), zlib.crc32(part.tobytes()), next(piece_no), *[narrow(part)] * with_ids))
                held += len(ids)
                if held > _BATCH_TOKENS:
                    yield pack()
                    rows, held = [], 0
        if rows:
            yield pack()

    return run


def fullest(room: int, supply: dict[int, int]) -> dict[int, int]:
    """The combination of available lengths with the largest sum up to ``room``; of equal ones, that with the longest pieces.

    Bit ``s`` of ``reach[i]`` says that some combination of the ``i`` shortest
    lengths sums to ``s``.
    """
    lengths, mask = sorted(n for n, count in supply.items() if n <= room and count), (1 << (room + 1)) - 1
    reach = [1]
    for length in lengths:
        sums = reach[-1]
        for _ in range(min(supply[length], room // length)):
            wider = (sums | sums << length) & mask
            if wider == sums:
                break
            sums = wider
        reach.append(sums)
    total, chosen = reach[-1].bit_length() - 1, {}
    for i in range(len(lengths) - 1, -1, -1):
        count = min(supply[lengths[i]], total // lengths[i])
        while count and not reach[i] >> (total - count * lengths[i]) & 1:
            count -= 1
        if count:
            chosen[lengths[i]] = count
            total -= count * lengths[i]
    return chosen


def recipes(supply: dict[int, int], capacity: int) -> Iterator[tuple[int, dict[int, int]]]:
    """Sequences that use up the supply of pieces per length: how often each recipe is filled, and its lengths."""
    left = {n: c for n, c in supply.items() if c}
    while left:
        longest = max(left)
        left[longest] -= 1
        recipe = fullest(capacity - longest, left)
        left[longest] += 1
        recipe[longest] = recipe.get(longest, 0) + 1
        times = min(left[n] // c for n, c in recipe.items())
        left = {n: rest for n, c in left.items() if (rest := c - times * recipe.get(n, 0))}
        yield times, recipe


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY,
                   end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Cut all documents into pieces and place every piece in a sequence of at most ``capacity`` tokens.

    ``tokenizer`` is the content of a ``tokenizers`` JSON file.  Returns one
    row per piece: ``id_col, piece, start, length, ids_crc32, sequence_id,
    offset`` and, if ``with_ids``, ``input_ids``.  ``start`` counts the
    document's tokens before the piece; pieces of a sequence follow each other
    from offset 0 without gaps.  A null or empty text is one piece with only
    the end token.  Other columns of ``docs`` are not read.

    Only the number of pieces per length, at most ``capacity`` figures, comes
    to the driver, and the recipes made of them are as few.  Token ids travel
    once, packed as narrowly as they fit.
    """
    bound_batches(docs.sparkSession)
    schema = "id long, piece int, start long, length long, ids_crc32 long, piece_no long" + ", packed_ids binary" * with_ids
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    pieces = stored(texts.mapInArrow(_pieces(tokenizer, capacity, end_id, with_ids), schema), "pieces")
    supply = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}

    places, used, sequence = [], dict.fromkeys(supply, 0), 0
    for times, recipe in recipes(supply, capacity):
        offset = 0
        for length, copies in sorted(recipe.items(), reverse=True):
            places.append((length, used[length], used[length] + times * copies, copies, sequence, offset))
            used[length] += times * copies
            offset += length * copies
        sequence += times
    spark = docs.sparkSession
    table = spark.createDataFrame(places, "length long, low long, high long, copies long, first_sequence long, first_offset long")

    keys = pieces.select("id", "piece", "start", "length", "ids_crc32", "piece_no").withColumn("one", F.lit(1))
    ranked = running_totals(keys, ["id", "piece", "ids_crc32", "piece_no"], {"rank": "one"}, group="length")
    found = ranked.join(F.broadcast(table), "length").where("rank >= low and rank < high")
    placed = found.select("id", "piece", "start", "length", "ids_crc32", "piece_no",
                          F.expr("first_sequence + (rank - low) div copies").alias("sequence_id"),
                          F.expr("first_offset + (rank - low) % copies * length").alias("offset"))
    if with_ids:
        placed = placed.join(pieces.select("piece_no", "packed_ids"), "piece_no").withColumn("input_ids", _wide("packed_ids", "length")).drop("packed_ids")
    return placed.drop("piece_no").withColumnRenamed("id", id_col)
