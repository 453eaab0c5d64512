"""Near-text groups against a brute-force comparison of all pairs."""

import random

import numpy as np
import pytest

from tarmac.llm.near_texts import near_text_components, set_keys, tile_links


def brute_force(rows, words, percent):
    sets = {}
    for doc_id, text in rows:
        w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
        k = min(words, len(w))
        sets[doc_id] = {tuple(w[i:i + k]) for i in range(len(w) - k + 1)} if w else set()
    group = {d: d for d in sets}

    def root(d):
        return d if group[d] == d else root(group[d])
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {(d, len(s), root(d)) for d, s in sets.items()}


def made_up_rows():
    pick = random.Random(4)
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "One"), (4, "one "), (5, "a b c"), (6, "A b c")]
    for base in range(12):
        text = [f"w{pick.randrange(300)}" for _ in range(pick.choice([4, 9, 30, 120, 900]))]
        for _ in range(8):
            copy = [w if pick.random() > pick.choice([0, 0.01, 0.04]) else "x" + w for w in text]
            rows.append((len(rows) * 3 + base, " ".join(copy)))
    return rows


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_groups_equal_brute_force(spark, words, percent):
    rows = made_up_rows()
    docs = spark.createDataFrame([(d, t, "s", 1) for d, t in rows], "doc_id long, text string, set_id string, n int")
    got = {tuple(r) for r in near_text_components(docs, words, percent).collect()}
    assert got == brute_force(rows, words, percent)


def test_missing_and_repeated_ids_link_by_text(spark):
    """Made-up rows: one doc_id has two texts, and one text has no doc_id."""
    def text(kind, end):
        return " ".join([*(f"{kind}{i}" for i in range(60)), end])
    rows = [(1, text("a", "x")), (1, text("b", "x")), (2, text("b", "y")), (3, text("a", "y")), (None, text("c", "x")), (5, text("c", "y"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id) for r in near_text_components(docs).collect())
    assert got == [(0, 5), (1, 1), (1, 1), (2, 1), (3, 1), (5, 5)]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_text_components(docs).collect() == []


def test_linked_sets_share_a_key():
    draw = np.random.default_rng(1)
    for size in [*range(1, 60), 200, 1500]:
        for _ in range(20):
            base = np.unique(draw.integers(0, 2**63, size, dtype=np.uint64) * np.uint64(2))
            changed = int(size * 0.08 * draw.random())
            other = np.unique(np.append(base[changed:], draw.integers(0, 2**63, changed, dtype=np.uint64)))
            assert len(np.intersect1d(set_keys(base), set_keys(other)))


def test_tile_links_connect_repeated_sizes():
    base = np.arange(100, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    sets = [np.sort(base[:90]), np.sort(base[5:95]), np.sort(base[50:])]
    assert tile_links(np.array([7, 8, 9]), sets, 85) == [(7, 8)]
