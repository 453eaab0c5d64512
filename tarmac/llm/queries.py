"""One function per corpus query, taking the session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.decontamination import leaked_items
from tarmac.llm.divergence import divergence
from tarmac.llm.language_model import score_texts
from tarmac.llm.license_scan import find_licenses, known_digests
from tarmac.llm.near_texts import near_text_components
from tarmac.llm.near_vectors import near_vector_components
from tarmac.llm.packing import pack, token_pieces
from tarmac.llm.ranked_search import best_documents
from tarmac.llm.repeated_phrases import remove_repeated_phrases
from tarmac.llm.sharding import shard_documents
from tarmac.llm.suffix_index import remove_repeated_bytes
from tarmac.llm.toxicity import Lexicon, learn_lexicon, score_toxicity


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _fold(parts: int) -> Column:
    """A part from 0 to parts - 1 that doc_id alone decides."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share they hold."""
    return leaked_items(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def toxicity_lexicon(spark: SparkSession, docs: DataFrame, folder: str) -> Lexicon:
    """Lexicon learned from the labelled documents outside the held-out fifth."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return learn_lexicon(docs, labels.where(_fold(5) != 0))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out from learning."""
    docs = _documents(spark, folder)
    return score_toxicity(docs, toxicity_lexicon(spark, docs, folder)).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted", "total", "words")


def text_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a seventh of them is held out from learning."""
    scored = score_texts(_documents(spark, folder), trains=_fold(7) != 2, held=_fold(7) == 3)
    return scored.select("doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of 50 words that an earlier document holds."""
    return remove_repeated_phrases(_documents(spark, folder), length=50).select(
        "doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("text", 256).alias("kept_sha256"), "n_spans")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without strings of 200 bytes that occur anywhere else."""
    return remove_repeated_bytes(_documents(spark, folder), length=200).select(
        "doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Known licence texts and notices in all documents."""
    return find_licenses(_documents(spark, folder), known_digests(spark))


def near_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles have at least 85% similarity."""
    return near_text_components(_documents(spark, folder), words=4, percent=85)


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.93."""
    return near_vector_components(spark.read.parquet(f"{folder}/embeddings.parquet"), threshold=0.93)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes, copies together."""
    return shard_documents(_documents(spark, folder), shards=16)


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where the tokens of each document go in training sequences of 4096.

    `tokenizers` is the folder of tokenizer files, by default $TOKENIZER_DIR.
    """
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(_documents(spark, folder), file, size=4096, end_id=1)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), size=4096)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty best-matching documents for each benchmark item."""
    return best_documents(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), top=20).select(
        "item_id", "rank", "doc_id", "score")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and the words that set them apart."""
    return divergence(_documents(spark, folder))
