"""A corpus pipeline: from raw documents to shards in training order.

Each stage takes (spark, docs, folder) and returns a DataFrame. `run` writes
every stage's result to shared storage and hands it to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.decontamination import leaked_items
from tarmac.llm.mixing import in_training_order, mix_sources
from tarmac.llm.near_texts import near_text_components
from tarmac.llm.queries import toxicity_lexicon
from tarmac.llm.sharding import with_shard
from tarmac.llm.tables import stored, with_row_number
from tarmac.llm.toxicity import score_toxicity

ROW = "_row"


def _numbered(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents with their row number, and texts that have it as their doc_id.

    A doc_id may be missing or repeated; a row number tells every row apart.
    """
    rows = with_row_number(docs, ROW)
    return rows, rows.select(F.col(ROW).alias("doc_id"), "text")


def _without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """Numbered rows whose number is not the doc_id of a rejected one."""
    numbers = stored(rejected.select(F.col("doc_id").alias(ROW)).distinct(), "rejected")
    return rows.join(numbers, ROW, "left_anti").drop(ROW)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the lexicon learned from `labels` doesn't find toxic."""
    rows, texts = _numbered(docs)
    return _without(rows, score_toxicity(texts, toxicity_lexicon(spark, docs, folder)).where("predicted = 1"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the first row with the smallest doc_id."""
    rows, texts = _numbered(docs)
    groups = stored(near_text_components(texts), "near-copies")
    grouped = groups.join(groups.where("doc_id <> component_id").select("component_id").distinct(), "component_id")
    members = stored(grouped.join(rows.select(ROW, F.col("doc_id").alias("name")), F.col("doc_id") == F.col(ROW)).select(
        "component_id", "name", "doc_id"), "near-copies")
    first = members.groupBy("component_id").agg(
        F.min(F.struct(F.col("name").isNull(), "name", "doc_id")).alias("first")).select("first.doc_id")
    return _without(rows, members.join(first, "doc_id", "left_anti"))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark items."""
    rows, texts = _numbered(docs)
    return _without(rows, leaked_items(texts, spark.read.parquet(f"{folder}/benchmark.parquet")))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in training order, each as often as the mix of sources begins it."""
    rows, _ = _numbered(docs)
    return in_training_order(rows, mix_sources(rows, key=ROW), key=ROW).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their position in training order and one of 16 shards of nearly equal bytes."""
    return with_shard(with_row_number(docs, "position"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the documents table through all stages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
