"""The corpus pipeline drops what it should and keeps the rest."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tarmac.llm.toxicity import Lexicon


def test_stages_on_a_small_table(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, small)
        assert kept.columns == docs.columns
        assert 0.5 * before < kept.count() <= before, name
    final = corpus_pipeline.run(spark, small)
    assert final.columns == [*docs.columns, "position", "shard"]
    assert final.select("shard").distinct().count() == 16
    assert final.groupBy("doc_id").count().where("count > 2").count() == 0


def test_shards_keep_the_training_order(spark, tmp_path):
    """Files of unequal size are read out of order, yet positions follow the order of writing."""
    texts = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.repeat(F.sha2(F.col("id").cast("string"), 256), F.pmod("id", F.lit(7)).cast("int")).alias("text"))
    texts.repartitionByRange(6, "doc_id").sortWithinPartitions("doc_id").write.option(
        "maxRecordsPerFile", 200).parquet(str(tmp_path / "mixed"))
    sharded = corpus_pipeline.shard(spark, spark.read.parquet(str(tmp_path / "mixed")), "")
    assert [r.doc_id for r in sharded.orderBy("position").collect()] == list(range(3000))
    assert sharded.where("position <> doc_id").count() == 0


def test_repeated_and_missing_ids(spark, tmp_path):
    """Made-up rows: equal rows count once, and rows without a doc_id are documents like others."""
    def text(k):
        return " ".join(f"w{k}x{i}" for i in range(40))
    rows = [*3 * [(1, text(1))], (2, text(2)), (2, text(3)), (None, text(4)), (None, text(5)), (None, text(1)), (7, text(5))]
    spark.createDataFrame([(*r, "a") for r in rows], "doc_id long, text string, source string").repartition(3).write.parquet(
        str(tmp_path / "docs"))
    kept = corpus_pipeline.drop_near_copies(spark, spark.read.parquet(str(tmp_path / "docs")), "")
    wanted = {(1, text(1)), (2, text(2)), (2, text(3)), (None, text(4)), (7, text(5))}
    assert kept.count() == 5 and {(r.doc_id, r.text) for r in kept.collect()} == wanted
    kept.write.parquet(str(tmp_path / "kept"))
    mixed = corpus_pipeline.mix(spark, spark.read.parquet(str(tmp_path / "kept")), "")
    passes = Counter((r.doc_id, r.text) for r in mixed.collect())
    assert set(passes) == wanted and max(passes.values()) <= 2


def test_toxic_rows_go_by_row(spark, tmp_path, monkeypatch):
    """Made-up rows: a toxic text without a doc_id is dropped, a clean one that shares its doc_id stays."""
    monkeypatch.setattr(corpus_pipeline, "toxicity_lexicon", lambda *_: Lexicon({" vile ": 9.0}))
    rows = [(None, "vile words"), (None, "kind words"), (3, "vile"), (3, "kind")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    kept = corpus_pipeline.drop_toxic(spark, spark.read.parquet(str(tmp_path / "docs")), "")
    assert {tuple(r) for r in kept.collect()} == {(None, "kind words"), (3, "kind")}
