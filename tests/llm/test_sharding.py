"""Shards have equal bytes, whole groups of copies and gapless places."""

import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tarmac.llm.sharding import shard_documents, slot_map


def test_shards_are_even_and_keep_copies_together(spark):
    texts = [None, "", "é" * 5] + ["copied text"] * 300 + [f"text {i} " + "x" * (i % 90) for i in range(4000)]
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(texts)], "doc_id long, text string, shard string, slot int")
    got = shard_documents(docs, 8).collect()
    sizes, places, homes = Counter(), defaultdict(list), defaultdict(set)
    for row in got:
        data = (texts[row.doc_id] or "").encode()
        assert (row["size"], row.text_crc32) == (len(data) + 1, zlib.crc32(data))
        sizes[row.shard] += row["size"]
        places[row.shard].append(row.slot)
        homes[data].add(row.shard)
    assert len(got) == len(texts) and set(sizes) == set(range(8))
    assert max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert all(len(h) == 1 for h in homes.values())


def test_copies_heavier_than_a_shard_are_spread(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 1500, "same text").otherwise(
        F.concat(F.lit("text "), F.col("id").cast("string"))).alias("text"))
    sizes = [r.bytes for r in shard_documents(docs, 8).groupBy("shard").agg(F.sum("size").alias("bytes")).collect()]
    assert len(sizes) == 8 and max(sizes) < 1.05 * min(sizes)


def test_editing_the_map_moves_few_slots(spark):
    sizes = spark.range(1000).select(F.col("id").cast("int").alias("virtual_slot"), (F.col("id") % 50 + 100).alias("bytes"))
    first = slot_map(sizes, 10)
    grown = slot_map(sizes, 11, first)
    both = first.join(grown.select("virtual_slot", F.col("shard").alias("new"), F.col("version").alias("later")), "virtual_slot").collect()
    moved = sum(r.shard != r.new for r in both)
    assert 70 <= moved <= 130 and {(r.version, r.later) for r in both} == {(1, 2)}


def test_no_documents(spark):
    assert shard_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
