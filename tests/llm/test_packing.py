"""Packing against exhaustive search, and token pieces against the plain tokenizer."""

import itertools
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tarmac.llm.bin_completion import best_fit, least_bins, pack_lengths
from tarmac.llm.packing import pack, sequences, token_pieces


def fewest_bins(lengths, size):
    """Try every way to put items into at most so many bins."""
    lengths = sorted(lengths, reverse=True)

    def fits(i, rooms):
        if i == len(lengths):
            return True
        return any(fits(i + 1, tuple(sorted((*rooms[:b], rooms[b] - lengths[i], *rooms[b + 1:]))))
                   for b in range(len(rooms)) if rooms[b] >= lengths[i] and rooms[b] not in rooms[:b])
    return next(n for n in itertools.count(0) if fits(0, (size,) * n))


def check(packing, counts, size):
    placed = np.zeros_like(counts)
    for content, copies in packing:
        assert copies > 0 and sum(n * k for n, k in content) <= size
        for n, k in content:
            placed[n] += k * copies
    assert (placed == counts).all()
    return sum(copies for _, copies in packing)


def test_fewest_bins_on_small_inputs():
    rng, improved = random.Random(5), 0
    for _ in range(150):
        size = rng.randint(8, 40)
        lengths = [rng.randint(1 + size // 7, size // rng.randint(1, 3)) for _ in range(rng.randint(0, 10))]
        counts = np.bincount(lengths, minlength=size + 1).astype(np.int64)
        first, found = check(best_fit(counts, size), counts, size), check(pack_lengths(counts, size), counts, size)
        assert least_bins(counts, size) <= found == fewest_bins(lengths, size)
        improved += found < first
    assert improved


def test_completion_beats_best_fit():
    """Best fit puts 6 and 4 together and then needs a third bin."""
    counts = np.bincount([5, 4, 4, 3, 2, 2], minlength=11).astype(np.int64)
    assert check(best_fit(counts, 10), counts, 10) == 3 > check(pack_lengths(counts, 10), counts, 10)


def test_billions_of_items():
    rng = np.random.default_rng(3)
    counts = np.concatenate([[0], rng.integers(0, 10**7, 4096)])
    assert check(pack_lengths(counts, 4096), counts, 4096) <= 1.001 * least_bins(counts, 4096)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_all_tokens(spark, small, tokenizer_file):
    """Texts with odd white space, marks, special tokens and scripts are made up."""
    plain = Tokenizer.from_file(tokenizer_file)
    texts = [r.text for r in spark.read.parquet(f"{small}/documents.parquet").select("text").collect()]
    texts += [None, "", " \n ", "a<|endoftext|>b <|startoftext|>", "don't I'LL 's5 12.5%", "x y\x1c z\x00 .,;", "ΑΣ ﬁ é ́a",
              "日本語 テキスト", "word " * 5000, "b" * 9000, "İ ß <| end |>"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    packed = pack(token_pieces(docs, tokenizer_file, 512, 1), 512)
    rows = packed.collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        want = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == want
        assert [(r.piece, r.start) for r in own] == [(p, 512 * p) for p in range(len(own))]
        assert all(r.length == 512 for r in own[:-1])
    used = 0
    for sequence in {r.sequence_id for r in rows}:
        parts = sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset)
        assert [r.offset for r in parts] == [0, *np.cumsum([r.length for r in parts])[:-1]]
        assert sum(r.length for r in parts) <= 512
        used += 1
    assert used <= least_bins(np.bincount([r.length for r in rows], minlength=513), 512) + 1
    whole = {r.sequence_id: r.ids for r in sequences(packed).collect()}
    assert sum(len(ids) for ids in whole.values()) == 4 * sum(r.length for r in rows)
    one = next(r for r in rows if r.offset)
    assert zlib.crc32(whole[one.sequence_id][4 * one.offset:4 * (one.offset + one.length)]) == zlib.crc32(one.ids)


def test_repeated_rows_and_no_rows(spark, tokenizer_file):
    docs = spark.createDataFrame([(None, "same")] * 9 + [(1, "same")] * 9, "doc_id long, text string")
    rows = pack(token_pieces(docs, tokenizer_file, 4, 1), 4).collect()
    assert sorted((r.sequence_id, r.offset) for r in rows) == [(s, o) for s in range(9) for o in (0, 2)]
    assert pack(token_pieces(docs.limit(0), tokenizer_file, 4, 1), 4).collect() == []
