"""Mixing the sources of a corpus to target weights.

The words of each source form one long stream, cut into blocks of fixed
length.  Every output shard has a number of slots; how many go to each source
is drawn from a multinomial.  A source's slots, counted over all shards, run
through a pseudorandom permutation of its block numbers, then through another
one, so that every block is taken equally often before any is taken once more.
Blocks and documents meet by block number.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from padron.llm.running import running_totals
from padron.llm.shingles import mix
from padron.llm.storage import bound_batches, stored

WORD = r"[^\x20\x09-\x0D]+"
_WORDS = re.compile(WORD)
BLOCK_WORDS = 256
LEAST_BLOCKS = 64  # small sources are cut finer, so that whole blocks can come near their target
OUTPUT_SHARDS = 32
_RUN = 1 << 16


def targets(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """Share the sum of ``sizes`` by weight; no share exceeds ``most`` times its size, and others take the excess."""
    out, open_ = [0.0] * len(sizes), {i for i, s in enumerate(sizes) if s}
    rest = float(sum(sizes))
    while open_:
        unit = rest / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit > most * sizes[i]}
        for i in full or open_:
            out[i] = most * sizes[i] if full else weights[i] * unit
        if not full:
            break
        rest -= sum(out[i] for i in full)
        open_ -= full
    return out


def drawn_counts(slots: list[int], shards: int, seed: int) -> np.ndarray:
    """Slots of each shard (rows) for each source (columns), drawn by what the sources still have to give.

    Every column adds up to the source's slots, so chance decides about the
    shards only and not about the whole mix.
    """
    rng, left = np.random.default_rng(seed), np.array(slots, dtype=np.int64)
    out = np.zeros((shards, len(slots)), dtype=np.int64)
    for shard in range(shards):
        need = left.sum() // (shards - shard)
        while need:
            take = np.minimum(rng.multinomial(need, left / left.sum()), left)
            out[shard] += take
            left -= take
            need -= take.sum()
    return out


def permuted(index: np.ndarray, count: np.ndarray, key: np.ndarray) -> np.ndarray:
    """The place of each ``index`` in a pseudorandom permutation of ``range(count)`` that ``key`` selects.

    Four Feistel rounds permute the next larger power of four; places outside
    the range are permuted again until they fall inside.
    """
    index, count, key = (np.asarray(x).astype(np.uint64) for x in (index, count, key))
    half = np.ceil(np.log2(np.maximum(count, 2).astype(np.float64)) / 2 + 1e-9).astype(np.uint64)
    low = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.copy(), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> half[todo], out[todo] & low[todo]
        for turn in range(4):
            left, right = right, left ^ (mix(right + mix(key[todo] * np.uint64(4) + np.uint64(turn))) & low[todo])
        out[todo] = left << half[todo] | right
        todo = todo[out[todo] >= count[todo]]
    return out.astype(np.int64)


@F.pandas_udf(LongType())
def _block_of(slot: pd.Series, blocks: pd.Series, source: pd.Series, seed: pd.Series) -> pd.Series:
    slot, blocks = slot.to_numpy(), blocks.to_numpy()
    keys = mix(source.to_numpy().astype(np.uint64) + mix(seed.to_numpy().astype(np.uint64) + mix((slot // blocks).astype(np.uint64))))
    return pd.Series(permuted(slot % blocks, blocks, keys))


def mix_sources(docs: DataFrame, weights: list[float], most: float = 3.0, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Choose the words of a mix in which sources have their target shares.

    Sources, ordered by name with null last, get ``weights`` in turn,
    repeating; the mix has as many words as ``docs``.  Returns two tables.
    The first has one row per document: ``id_col, size`` (its words),
    ``source_size`` and ``target``.  The second has one row for each time that
    the mix takes words of a document: ``id_col, first_word, words, turn`` (how
    often the block had been taken before), ``shard`` and ``slot``.  Documents
    without words are in the first table only.  The same rows always give the
    same mix.  One total per source comes to the driver.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(docs.select(F.col(id_col).alias("id"), size.alias("size"), F.col(source_col).cast("string").alias("source")), "sizes")
    sources = sorted(sized.groupBy("source").agg(F.sum("size").alias("n")).collect(), key=lambda r: (r.source is None, r.source or ""))
    sizes = [r.n for r in sources]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], most)
    length = [max(1, min(BLOCK_WORDS, n // LEAST_BLOCKS)) for n in sizes]
    blocks = [-(-n // k) for n, k in zip(sizes, length, strict=True)]
    slots = [min(int(most) * b, round(t / n * b)) if n else 0 for t, n, b in zip(wanted, sizes, blocks, strict=True)]

    spark = docs.sparkSession
    table = spark.createDataFrame([(r.source, i, *x) for i, (r, *x) in enumerate(zip(sources, sizes, wanted, length, blocks, strict=True))],
                                  "source string, source_no long, source_size long, target double, block_words long, blocks long")
    sized = sized.join(F.broadcast(table).withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("source", "name")
    per_doc = sized.select(F.col("id").alias(id_col), "size", "source_size", "target")

    streams = running_totals(sized.where("size > 0").drop("source_size", "target"), ["id", "size"], {"begin": "size"}, group="source_no")
    block = F.explode(F.expr("sequence(begin div block_words, (begin + size - 1) div block_words)"))
    spans = streams.select("id", "source_no", "begin", "size", "block_words", block.alias("block"))
    start, end = F.greatest("begin", F.expr("block * block_words")), F.least(F.expr("begin + size"), F.expr("(block + 1) * block_words"))
    spans = spans.select("id", "source_no", "block", (start - F.col("begin")).alias("first_word"), (end - start).alias("words"))

    ranges, given = [], np.zeros(len(slots), dtype=np.int64)
    for shard, counts in enumerate(drawn_counts(slots, OUTPUT_SHARDS, seed)):
        ranges += [(shard, i, int(given[i]), int(given[i] + c)) for i, c in enumerate(counts) if c]
        given += counts
    runs = spark.createDataFrame(ranges, "shard int, source_no long, low long, high long")
    runs = runs.select("shard", "source_no", "high", F.explode(F.expr(f"sequence(low, high - 1, {_RUN}L)")).alias("low")).repartition("source_no", "low")
    taken = runs.select("shard", "source_no", F.explode(F.expr(f"sequence(low, least(high, low + {_RUN}L) - 1)")).alias("slot"))
    taken = taken.join(F.broadcast(table.select("source_no", "blocks")), "source_no")
    taken = taken.select("shard", "slot", "source_no", F.expr("slot div blocks").alias("turn"),
                         _block_of("slot", "blocks", "source_no", F.lit(seed)).alias("block"))
    uses = spans.join(taken, ["source_no", "block"]).select(F.col("id").alias(id_col), "first_word", "words", "turn", "shard", "slot")
    return per_doc, uses


def _word_runs(text: str, runs: np.ndarray) -> list[str]:
    """The texts that a document gives to the mix: for each turn, its words in unbroken runs."""
    words = [m.span() for m in _WORDS.finditer(text)]
    joined: list[list[int]] = []
    for turn, first, count in runs.reshape(-1, 3).tolist():
        if joined and joined[-1][0] == turn and joined[-1][2] == first:
            joined[-1][2] = first + count
        else:
            joined.append([turn, first, first + count])
    return [text if end - first == len(words) else text[words[first][0]:words[end - 1][1]] for _, first, end in joined]


@F.pandas_udf(ArrayType(StringType()))
def _taken_texts(text: pd.Series, runs: pd.Series) -> pd.Series:
    return pd.Series([_word_runs(t, r) for t, r in zip(text, runs, strict=True)])


def mixed_documents(docs: DataFrame, uses: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The mix as documents: the rows of ``docs`` with the words that ``uses`` (see ``mix_sources``) takes of them.

    A document taken whole keeps its text as it is, once per turn; of others
    the unbroken runs of taken words become rows of their own.  Documents that
    the mix leaves out are gone.  Ids must be unique and not null.
    """
    bound_batches(docs.sparkSession)
    each = F.transform(F.sort_array(F.collect_list(F.struct("turn", "first_word", "words"))), lambda x: F.array(x["turn"], x["first_word"], x["words"]))
    runs = uses.groupBy(id_col).agg(F.flatten(each).alias("word runs taken"))
    taken = docs.join(runs, id_col).withColumn(text_col, F.explode(_taken_texts(text_col, "word runs taken")))
    return taken.select(*(f"`{c}`" for c in docs.columns))
