"""Repeated passages against brute force over all windows."""

import random
from collections import Counter

import numpy as np
import pytest

from tarmac.llm.repeated_phrases import remove_repeated_phrases
from tarmac.llm.repeats import Windows, identified, repeated_spans, smallest_in_reach, stretch_keys
from tarmac.llm.suffix_index import remove_repeated_bytes


def made_up_texts():
    pick = random.Random(6)
    shared = [[f"s{k}w{pick.randrange(50)}" for _ in range(n)] for k, n in enumerate((9, 10, 11, 30, 80))]
    texts = [None, "", "one", "é" * 300, "ab" * 200, "x " * 50]
    for _ in range(120):
        words = [f"w{pick.randrange(400)}" for _ in range(pick.choice([3, 20, 90]))]
        for passage in pick.sample(shared, pick.randrange(3)):
            at, start = pick.randrange(len(words)), pick.randrange(5)
            words[at:at] = passage[start:]
        texts.append(" ".join(words))
    return texts + texts[40:60] + [t.replace("w1", "W1", 1) for t in texts[60:80]]


def runs(gone):
    return sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))


@pytest.mark.parametrize("crowd", [1024, 12, 2])
def test_words_of_earlier_documents(spark, crowd):
    texts = made_up_texts()
    docs = spark.createDataFrame([(3 * i, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, key string, start int")
    got = {r.doc_id: r for r in remove_repeated_phrases(docs, 10, crowd).collect()}
    words, seen = [(t or "").encode().split() for t in texts], set()
    for i, w in enumerate(words):
        gone, own = [False] * len(w), [tuple(w[k:k + 10]) for k in range(len(w) - 9)]
        for k, window in enumerate(own):
            if window in seen:
                gone[k:k + 10] = [True] * 10
        seen.update(own)
        expected = b" ".join(x for x, g in zip(w, gone) if not g)
        assert tuple(got[3 * i]) == (3 * i, expected, len(w), sum(gone), runs(gone)), i
    assert len(got) == len(texts)


@pytest.mark.parametrize("crowd", [1024, 12, 2])
def test_bytes_that_start_anywhere_else(spark, crowd):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    got = {r.doc_id: r for r in remove_repeated_bytes(docs, 40, crowd=crowd).collect()}
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[k:k + 40] for d in data for k in range(len(d) - 39))
    for i, d in enumerate(data):
        gone = [False] * len(d)
        for k in range(len(d) - 39):
            if counts[d[k:k + 40]] > 1:
                gone[k:k + 40] = [True] * 40
        expected = bytes(x for x, g in zip(d, gone) if not g)
        assert tuple(got[i]) == (i, expected, len(d), sum(gone), runs(gone)), i


@pytest.mark.parametrize("crowd", [1024, 1])
def test_texts_that_repeat_only_themselves(spark, crowd):
    """Rulers and patterns hardly longer than a string hold it more than once."""
    texts = ["-" * 39, "=" * 40, "+" * 41, "*" * 55, "ab" * 22, "abcdefghijk" * 5, "xyz " * 10 + "q" + "ABCDEFG" * 9]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_removed, r.n_spans) for r in remove_repeated_bytes(docs, 40, crowd=crowd).collect()}
    assert got == {0: (0, 0), 1: (0, 0), 2: (41, 1), 3: (55, 1), 4: (44, 1), 5: (55, 1), 6: (63, 1)}


def test_runs_in_pieces_are_joined(spark):
    """Windows under crowded keys are compared in parts, which cuts one repeated passage into many runs."""
    pick = random.Random(3)
    shared = "".join(pick.choice("abcdefgh") for _ in range(300))
    docs = spark.createDataFrame([(i, f"{i:09d}" * 3 + shared + f"{i:09d}"[::-1]) for i in range(40)], "doc_id long, text string")
    texts, windows = identified(docs), Windows(40, 10, of_words=False, keeps_first=False)
    spans = repeated_spans(texts, stretch_keys(texts, windows).select("key"), windows, crowd=2)
    keys = stretch_keys(texts, windows).count()
    assert 40 <= spans.count() <= keys


def test_no_documents_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d")], "doc_id long, text string")
    assert remove_repeated_phrases(docs.limit(0), 3).collect() == []
    assert remove_repeated_bytes(docs.limit(0), 3).collect() == []
    for crowd in (2, 1024):
        assert [r.n_removed for r in remove_repeated_phrases(docs, 3, crowd).collect()] == [0, 0]
        assert [r.n_removed for r in remove_repeated_bytes(docs, 3, crowd=crowd).collect()] == [7, 7, 7]


def test_sliding_minimum():
    values = np.random.default_rng(0).integers(0, 99, 50, dtype=np.uint64)
    for reach in (1, 2, 7, 50):
        assert smallest_in_reach(values, reach).tolist() == [min(values[i:i + reach]) for i in range(51 - reach)]
    assert len(smallest_in_reach(values, 51)) == 0
