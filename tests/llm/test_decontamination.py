"""Benchmark items are found whole, reordered and partly, and nowhere else."""

import random

from tarmac.llm.decontamination import leaked_items


def test_leaks_by_coverage(spark):
    pick = random.Random(5)

    def prose(n):
        return [f"w{pick.randrange(10_000)}" for _ in range(n)]
    item, short = prose(40), ["just", "three", "words"]
    items = [(1, " ".join(item)), (2, "Just three words."), (3, None), (4, " "), (None, "w1 w2 w3 w4 w5 w6")]
    moved = item[25:] + prose(9) + item[:25]
    docs = [
        (10, " ".join(prose(50) + item + prose(50))),
        (11, " ".join(moved).upper()),
        (12, " ".join(prose(30) + item[:20] + prose(30))),
        (13, " ".join(w for k in range(0, 40, 4) for w in item[k:k + 4] + prose(1))),
        (14, " ".join([*prose(5), *short])), (15, None), (16, ""), (17, " ".join(item[:10] * 400)),
        (10, " ".join(prose(50)))]
    got = leaked_items(
        spark.createDataFrame([(*d, "x", 0) for d in docs], "doc_id long, text string, item_id string, tiles int"),
        spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, doc_id int")).collect()
    assert sorted(tuple(r) for r in got) == [(10, 1, 1.0, 1), (11, 1, 1.0, 2), (14, 2, 1.0, 1)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert leaked_items(docs, items.limit(0)).collect() == []
    assert leaked_items(docs.limit(0), items).collect() == []
