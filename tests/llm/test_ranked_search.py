"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

from tarmac.llm import ranked_search
from tarmac.llm.ranked_search import best_documents


def terms_of(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_search(docs, items, top=20):
    counts = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    n = sum(bool(c) for _, c in counts)
    total = sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = set()
    for item_id, text in set(items):
        scores = []
        for doc_id, c in counts:
            score = 0
            for t in terms_of(text):
                if c[t]:
                    w = math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                    m = 100 - 25 + 25 * c.total() * n // total
                    score += w * (10**9 * c[t] // (1000 * c[t] + 12 * m))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        out |= {(item_id, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:top], 1)}
    return out


def test_equals_scoring_everything(spark, monkeypatch):
    """Made-up texts with common and rare words, copies, long ones and odd characters."""
    monkeypatch.setattr(ranked_search, "_LEAF", 8)
    monkeypatch.setattr(ranked_search, "_POSTINGS", 500)
    rng = random.Random(7)
    words = ["the", "Of", "é1", "naïve", "x2", *(f"w{i}" for i in range(60))]
    weights = [300 / (i + 1) for i in range(len(words))]

    def text(n):
        return rng.choice([" ", "_", ", "]).join(rng.choices(words, weights, k=n))
    docs = [(i, text(rng.choice([1, 5, 30, 200]))) for i in range(300)]
    docs += [(1000 + i, docs[3][1]) for i in range(60)] + [(None, docs[3][1]), (None, docs[4][1]), (5000, None), (5001, ""), (5002, "!?")]
    items = [(i, text(12)) for i in range(12)] + [(12, docs[3][1]), (13, None), (14, "nowhere"), (15, "the the the w5"), (15, "the the the w5")]
    rng.shuffle(docs)
    got = best_documents(spark.createDataFrame([(*d, 1) for d in docs], "doc_id int, text string, score int").repartition(3),
                         spark.createDataFrame(items, "item_id long, text string"), block=40)
    assert got.schema["doc_id"].dataType.simpleString() == "int"
    assert {tuple(r) for r in got.collect()} == plain_search(docs, items)


def test_no_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert best_documents(docs.limit(0), items).collect() == []
    assert best_documents(docs, items.limit(0)).collect() == []
