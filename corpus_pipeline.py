"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, and every stage
but the last returns documents.  ``run`` stores each stage's result in the
cluster's shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.llm import queries
from padron.llm.language import UNKNOWN
from padron.llm.mixing import mix_sources, mixed_documents
from padron.llm.near_duplicates import near_duplicates
from padron.llm.packing import pack_documents
from padron.llm.storage import stored
from padron.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that score 0.5 or more for toxicity."""
    scored = queries.toxicity_model(spark, tables).score(docs, output_col="toxicity score")
    return scored.where("`toxicity score` < 0.5").select(*(f"`{c}`" for c in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents without a letter and those whose language is a toss-up; fill in a missing language.

    If no document has a language to learn from, all stay.
    """
    model = queries.language_model(spark, tables)
    if not model.languages:
        return docs
    found = docs.withColumn("language found", model.column(F.col("text")))
    known = found.where((F.col("language found.lang") != UNKNOWN) & (F.col("language found.score") >= 0.5))
    return known.withColumn("lang", F.coalesce("lang", "language found.lang")).select(*(f"`{c}`" for c in docs.columns))


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key that is unique even where ids are missing or repeated, and orders rows by id; and the key's name.

    The key is a struct of ``doc_id`` and ``number``, under a name that no
    column of ``docs`` has.  The table is stored, since another read could number
    the rows differently.
    """
    name = "row" + "_" * max(len(c) for c in docs.columns)
    return stored(docs.withColumn(name, F.struct("doc_id", F.monotonically_increasing_id().alias("number"))), "numbered-rows"), name


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest id; ids may be missing or repeated."""
    rows, key = numbered(docs)
    keys = rows.select(f"{key}.number", f"{key}.doc_id", "text")
    groups = near_duplicates(keys, id_col="number").select("number", "component_id")
    groups = stored(groups.join(keys.drop("text"), "number"), "duplicate-groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "number"))["number"]
    dropped = groups.join(groups.groupBy("component_id").agg(first.alias("number")), "number", "left_anti")
    return rows.join(dropped, F.col(f"{key}.number") == dropped["number"], "left_anti").select(*(f"`{c}`" for c in docs.columns))


def mix_by_source(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Bring the sources to their target weights by repeating and leaving out blocks of words; ``n_chars`` follows the text."""
    rows, key = numbered(docs)
    _, uses = mix_sources(rows, queries.SOURCE_WEIGHTS, id_col=key)
    mixed = mixed_documents(rows, uses, id_col=key).select(*(f"`{c}`" for c in docs.columns))
    return mixed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Tokenise the mix and place its pieces, with their token ids, in sequences of at most 1024 tokens."""
    return pack_documents(docs, queries.tokenizer_file(), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_by_source),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents below ``tables``; returns the packed pieces."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
