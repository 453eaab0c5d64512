"""The language model: exact counts, a proper distribution, better than its base."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tarmac.llm import language_model
from tarmac.llm.language_model import mixture_weights, score_texts



def parts():
    """Three quarters train, one of them chooses the weights."""
    return F.col("doc_id") % 4 != 0, F.col("doc_id") % 4 == 1


def made_up_texts():
    pick = random.Random(9)
    texts = []
    for i in range(600):
        kind = "ab"[i % 2]
        texts.append(" ".join(f"{kind}{int(pick.paretovariate(0.7))}" for _ in range(pick.randrange(60))))
    return [*texts, None, "", "  ", "New A1 a1\tB1"]


@pytest.mark.parametrize("common", [4, 300, 1 << 18])
def test_counts_and_gain_over_unigrams(spark, monkeypatch, common):
    monkeypatch.setattr(language_model, "_COMMON_PAIRS", common)
    monkeypatch.setattr(language_model, "_COMMON_WORDS", common)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n int")
    got = {r.doc_id: r for r in score_texts(docs, *parts()).collect()}
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 4 for w in t)
    total = sum(counts.values())
    assert len(got) == len(texts)
    for i, words in enumerate(tokens):
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert got[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
    tested = [r for i, r in got.items() if i % 4 == 0]
    assert sum(r.score for r in tested) > 0.95 * sum(r.base_score for r in tested)


def test_scores_do_not_depend_on_what_is_held_in_memory(spark, monkeypatch):
    """Common, rare and single pairs take different ways to the same score."""
    docs = spark.createDataFrame(list(enumerate(made_up_texts())), "doc_id long, text string")
    scores = []
    for common, every_key in ((4, True), (300, False), (1 << 18, False)):
        monkeypatch.setattr(language_model, "_COMMON_PAIRS", common)
        monkeypatch.setattr(language_model, "_COMMON_WORDS", common)
        if every_key:  # a filter that takes every pair for a recurring one
            monkeypatch.setattr(language_model, "key_filter", lambda _: np.full(1 << 21, 2**64 - 1, np.uint64))
        scores.append({r.doc_id: r.score for r in score_texts(docs, *parts()).collect()})
        monkeypatch.undo()
    for other in scores[1:]:
        assert other == pytest.approx(scores[0])


def test_one_token_texts_have_total_probability_one(spark):
    """After training, the words that may follow a start share a probability of one."""
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(["a b c a b", "b a d", "c a", "a", "a e"] * 3)], "doc_id long, text string")
    asked = docs.union(spark.createDataFrame([(100 + 4 * k, w) for k, w in enumerate(["", *"abcdez"])], "doc_id long, text string"))
    got = {r.doc_id: r.score for r in score_texts(asked, *parts()).collect()}
    assert sum(10 ** got[100 + 4 * k] for k in range(7)) < 1


@pytest.mark.parametrize("common", [4, 1 << 20])
def test_rare_words_give_context(spark, monkeypatch, common):
    """Each of 3,000 equally rare words is always followed by the same one, which a pair of words shows."""
    monkeypatch.setattr(language_model, "_COMMON_PAIRS", common)
    texts = [" ".join(f"x{k} y{k}" for k in range(i % 75, 3000, 75)) for i in range(1200)]
    shuffled = " ".join(f"x{k} y{(k + 75) % 3000}" for k in range(0, 3000, 75))
    docs = spark.createDataFrame([*enumerate(texts), (1200, shuffled)], "doc_id long, text string")
    got = {r.doc_id: r for r in score_texts(docs, *parts()).collect()}
    assert got[1200].n_known == got[0].n_known == 81
    assert got[0].score > got[1200].score + 30


@pytest.mark.parametrize("bits", [8, 13])
def test_pairs_of_common_words_are_sent_in_four_bytes(bits):
    words = np.arange(0, 5000, 5, dtype=np.uint64)
    tokens = np.random.default_rng(3).integers(0, 1000, 4000).astype(np.uint64) * np.uint64(5)
    pairs, place, _ = language_model._pair_keys(tokens, words)
    rows = pa.Table.from_batches([language_model._packed(pairs, bits, {"n": np.arange(len(pairs))}, {})])
    assert sum(len(p) for p in rows["pairs"].to_pylist()) == 4 * len(pairs)
    for k in range(len(rows)):
        sent = language_model._joined(rows[k:k + 1], "n")
        before, word = language_model._words_of(language_model._pairs_of(rows[k:k + 1], bits))
        assert before.tolist() == np.roll(place, 1)[sent].tolist() and word.tolist() == place[sent].tolist()


def test_no_documents(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string"), *parts()).collect() == []


def test_weights_favour_the_better_estimate():
    weights = mixture_weights(np.array([[0.9, 0.5], [0.1, 0.5]]), np.array([90.0, 10.0]), np.array([0, 0]), 1, rounds=200)
    assert weights[0, 0] > 0.9
