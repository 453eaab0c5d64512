"""Find documents that contain benchmark items, also with their passages reordered.

Documents and items meet through shared runs of words. Greedy string tiling
then marks the longest common run that is still free in both, again and again.
The share of an item's words in such tiles tells how much of it leaked.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.words import run_hashes, word_hashes

BLOCK_WORDS = 2_000_000
_PUNCTUATION = b"\"'(),-.:;!?[]"


def _words(text: bytes | None) -> np.ndarray:
    return word_hashes((text or b"").translate(None, _PUNCTUATION))


def greedy_tiles(doc_at: np.ndarray, item_at: np.ndarray, seed: int, item_words: int, shortest: int) -> tuple[int, int]:
    """Words of an item that tiles cover, and the number of tiles.

    `doc_at` and `item_at` are the places where runs of `seed` words agree.
    """
    order = np.lexsort((item_at, doc_at - item_at))
    doc_at, item_at = doc_at[order], item_at[order]
    breaks = np.flatnonzero((np.diff(doc_at - item_at) != 0) | (np.diff(item_at) != 1)) + 1
    edges = [0, *breaks.tolist(), len(doc_at)]
    runs = [(-(end - start + seed - 1), int(doc_at[start]), int(item_at[start])) for start, end in zip(edges, edges[1:])]
    heapq.heapify(runs)
    doc_used, item_used, tiles = set(), np.zeros(item_words, bool), 0
    while runs:
        length, d, i = heapq.heappop(runs)
        free = [not item_used[i + k] and d + k not in doc_used for k in range(-length)]
        if all(free):
            item_used[i:i - length] = True
            doc_used.update(range(d, d - length))
            tiles += 1
            continue
        start = None
        for k, is_free in enumerate([*free, False]):
            if is_free and start is None:
                start = k
            elif not is_free and start is not None:
                if k - start >= shortest:
                    heapq.heappush(runs, (start - k, d + start, i + start))
                start = None
    return int(item_used.sum()), tiles


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Items as word hashes, in blocks of bounded size."""
    block, words = [], 0
    for item_id, text in benchmark.select("item_id", F.col("text").cast("binary")).distinct().toLocalIterator():
        hashes = _words(text)
        if item_id is not None and len(hashes):
            block.append((item_id, hashes))
            words += len(hashes)
        if words >= BLOCK_WORDS:
            yield block
            block, words = [], 0
    yield block


def _search(docs: DataFrame, items: list[tuple[int, np.ndarray]], run: int, coverage: float) -> DataFrame:
    by_length = {}
    for length in {min(run, len(words)) for _, words in items}:
        seeds = [(run_hashes(words, length), k) for k, (_, words) in enumerate(items) if min(run, len(words)) == length]
        hashes = np.concatenate([s for s, _ in seeds])
        owner = np.concatenate([np.full(len(s), k) for s, k in seeds])
        place = np.concatenate([np.arange(len(s)) for s, _ in seeds])
        order = np.argsort(hashes, kind="stable")
        by_length[length] = hashes[order], owner[order], place[order]
    index = docs.sparkSession.sparkContext.broadcast(
        (by_length, [item_id for item_id, _ in items], [len(words) for _, words in items]))

    def leaks(text: bytes) -> Iterator[tuple[int, float, int]]:
        lengths, ids, sizes = index.value
        words = _words(text)
        for length, (hashes, owner, place) in lengths.items():
            runs = run_hashes(words, length)
            first = np.searchsorted(hashes, runs, "left")
            seeded = np.flatnonzero(hashes[np.minimum(first, len(hashes) - 1)] == runs)
            if not len(seeded):
                continue
            first = first[seeded]
            counts = np.searchsorted(hashes, runs[seeded], "right") - first
            entry = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            doc_at = np.repeat(seeded, counts)
            for item in np.unique(owner[entry]):
                mine = owner[entry] == item
                covered, tiles = greedy_tiles(doc_at[mine], place[entry[mine]], length, sizes[item], length)
                if covered >= coverage * sizes[item]:
                    yield ids[item], covered / sizes[item], tiles

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(k, *leak) for k, text in enumerate(batch.column(1)) for leak in leaks(text.as_py())]
            rows, ids, shares, tiles = zip(*found) if found else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(ids, pa.int64()),
                 pa.array(shares, pa.float64()), pa.array(tiles, pa.int64())], ["doc_id", "item_id", "coverage", "tiles"])

    return docs.mapInArrow(search, "doc_id long, item_id long, coverage double, tiles long")


def leaked_items(docs: DataFrame, benchmark: DataFrame, run: int = 5, coverage: float = 0.6) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds at least `coverage`.

    `docs` needs doc_id and text, `benchmark` item_id and text; other columns
    are ignored. Tiles have at least `run` words (all words of a shorter
    item); case and punctuation don't count. Returns doc_id, item_id, coverage
    (share of the item's words in tiles) and tiles. Null and blank texts match
    nothing, and items without an id are ignored. The benchmark is searched in
    blocks of bounded size, each against all documents.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).where("text is not null")
    found = None
    for block in _blocks(benchmark):
        if block or found is None:
            part = _search(docs, block, run, coverage)
            found = part if found is None else found.union(part)
    return found
