"""Jobs that apply the operators to the tables below one folder.

Each takes the session and the folder and returns one row per document, page,
vector or piece, with the operator's decision about it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.llm.language import LanguageModel, train_language_model
from padron.llm.mixing import mix_sources
from padron.llm.near_duplicates import near_duplicates
from padron.llm.near_vectors import near_duplicate_vectors
from padron.llm.negatives import LARGEST, hard_negatives
from padron.llm.neighbours import nearest_neighbours
from padron.llm.packing import pack_documents
from padron.llm.pages import train_page_model
from padron.llm.quality import THRESHOLD, train_quality_model
from padron.llm.sharding import balanced_shards
from padron.llm.storage import stored
from padron.llm.token_counts import piece_scores, token_count
from padron.llm.toxicity import ToxicityModel, train_toxicity_model
from padron.llm.whitening import fit_whitening, on_grid, whitened_vectors
from padron.sources.tables import read_table

SOURCE_WEIGHTS = [5, 2, 1]
SHARDS = 40
ROW_BYTES = 16  # what a row takes in a shard besides its text


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Content of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens; one row per piece, with its place."""
    return pack_documents(read_table(spark, tables, "documents"), tokenizer_file())


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Group all documents by near-equal text and mark the one to keep of each group."""
    return near_duplicates(read_table(spark, tables, "documents"))


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Mix all documents so that their sources have the weights 5, 2, 1 in turn; one row per document with the words taken."""
    per_doc, uses = mix_sources(read_table(spark, tables, "documents"), SOURCE_WEIGHTS)
    taken = uses.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return per_doc.join(taken, "doc_id", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def balanced_document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Cut all documents, in the order of their ids, into 40 shards of nearly equal bytes."""
    text = F.col("text")
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES
    sized = read_table(spark, tables, "documents").select("doc_id", size.alias("size"), F.crc32(text).alias("text_crc32"))
    placed = balanced_shards(stored(sized, "text-sizes"), SHARDS, order="doc_id", size="size")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def held_out() -> Column:
    """A fifth of the documents, chosen by id, that no classifier is trained on."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def language_model(spark: SparkSession, tables: str) -> LanguageModel:
    return train_language_model(read_table(spark, tables, "documents").where(~held_out()).select("text", "lang"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the language of every document from its whole text."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    found = docs.select("doc_id", held_out().alias("held_out"), language_model(spark, tables).column(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def toxicity_model(spark: SparkSession, tables: str) -> ToxicityModel:
    docs, labels = (read_table(spark, tables, name) for name in ("documents", "labels"))
    return train_toxicity_model(docs, labels.where(~held_out()))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Score the toxicity of every document from its whole text; 0.5 and more counts as toxic."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    scored = toxicity_model(spark, tables).score(docs, output_col="score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the main text of every web page."""
    text = train_page_model(spark).column(F.col("html"))
    pages = read_table(spark, tables, "pages").select("page_id", "url", text.alias("text"))
    return pages.select("*", F.char_length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Find the ten nearest vectors for every hundredth embedding."""
    return nearest_neighbours(read_table(spark, tables, "embeddings"), queries="id % 100 = 0")


def near_duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Group all embeddings of a label whose directions nearly agree."""
    return near_duplicate_vectors(read_table(spark, tables, "embeddings"))


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count the tokens of every document under a unigram vocabulary of 32,000 pieces."""
    scores = piece_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return read_table(spark, tables, "documents").select("doc_id", token_count(F.col("text"), scores).alias("n_tokens"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Score the quality of every document from its whole text, learned from three quarters of the labels; 0.7 and more counts as good."""
    docs, labels = (read_table(spark, tables, name) for name in ("documents", "labels"))
    unseen = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    score = train_quality_model(docs, labels.where(~unseen)).column(F.col("text"))
    scored = docs.select("doc_id", unseen.alias("held_out"), score.alias("score"))
    return scored.select("*", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Whiten all embeddings onto their 32 leading components, on a grid of 64 places a unit."""
    grid = F.transform(on_grid(F.col("embedding"), 64), lambda x: x + 1_000_000)
    rows = stored(read_table(spark, tables, "embeddings").select("vec_id", grid.alias("grid")), "embedding-grid")
    return whitened_vectors(rows, fit_whitening(rows, 32), "vec_id")


def hard_negative_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Mine hard negatives for every hundredth embedding; the label of every seventh one is moved on by one first."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, tables, "embeddings").select(
        F.col("vec_id").alias("id"), label.alias("label"), on_grid(F.col("embedding"), 256, LARGEST).alias("grid"))
    return hard_negatives(rows, "id % 100 = 0")
