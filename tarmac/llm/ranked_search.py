"""The best-matching documents for each of a set of items, by weighted terms.

Documents are indexed in shards that fit into a task. A shard's posting lists
hold the impact of every term in every document, and a table over them gives the
highest impact in any range at once (a range-maximum query). A search splits the
shard's documents into intervals: the sum of the terms' highest impacts bounds
every score in an interval, the most promising interval comes first, and it is
split at the document with the highest impact. Intervals that cannot reach the
best results found so far are never looked into.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import stored, with_row_number
from tarmac.llm.terms import WORDS_AND_NUMBERS, term_lists

SCALE = 1_000_000_000
_POSTINGS = 1 << 20
_DOCUMENTS = 1 << 16
_LEAF = 4096
_COUNTED = 1 << 19


def term_statistics(docs: DataFrame) -> DataFrame:
    """(term, documents, occurrences) over all texts; the row without a term counts
    the documents that have terms, and all their terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, total = Counter(), 0, 0
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                found: set[bytes] = set()
                for terms in term_lists(text.as_py() or b"", WORDS_AND_NUMBERS):
                    found.update(terms)
                    total += len(terms)
                holding.update(found)
                documents += bool(found)
                if len(holding) > _COUNTED:
                    yield rows(list(holding), list(holding.values()), 0)
                    holding.clear()
        yield rows([None, *holding], [documents, *holding.values()], total)

    def rows(terms: list, documents: list[int], total: int) -> pa.RecordBatch:
        occurrences = np.zeros(len(terms), np.int64)
        occurrences[0] = total
        return pa.RecordBatch.from_arrays([pa.array(terms, pa.binary()), pa.array(documents, pa.int64()), pa.array(occurrences)],
                                          names=["term", "documents", "occurrences"])

    counted = docs.select("text").mapInArrow(count, "term binary, documents long, occurrences long")
    return counted.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences"))


def item_terms(items: DataFrame) -> DataFrame:
    """(item, term, times): how often each numbered item holds each of its terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0), batch.column(1).cast(pa.binary())):
                times = Counter()
                for terms in term_lists(text.as_py() or b"", WORDS_AND_NUMBERS):
                    times.update(terms)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item.as_py()] * len(times), pa.int64()), pa.array(list(times), pa.binary()),
                     pa.array(list(times.values()), pa.int64())], names=["item", "term", "times"])

    return items.select("item", "text").mapInArrow(count, "item long, term binary, times long")


class Shard:
    """Posting lists of some documents, laid end to end in the order of terms."""

    def __init__(self, documents: int, terms: np.ndarray, places: np.ndarray, impacts: np.ndarray):
        self.documents = documents
        keys = terms * documents + places
        order = np.argsort(keys)
        self.keys, self.places, self.impacts = keys[order], places[order], impacts[order]
        longest = int(np.bincount(terms).max()) if len(terms) else 1
        # peaks[k][i]: where the highest impact among the 2^k postings from i stands
        self.peaks = [np.arange(len(keys), dtype=np.int32)]
        for k in range(longest.bit_length() - 1):
            step, last = 1 << k, self.peaks[-1]
            other = np.concatenate([last[step:], last[-step:]])[:len(last)]
            self.peaks.append(np.where(self.impacts[other] > self.impacts[last], other, last))
        self.peaks = np.stack(self.peaks)

    def find(self, terms: np.ndarray, place: int) -> np.ndarray:
        """For each term, its first posting at or after the document at `place`."""
        return np.searchsorted(self.keys, terms * self.documents + place)

    def bound(self, first: np.ndarray, end: np.ndarray, times: np.ndarray) -> tuple[int, int]:
        """No score in these ranges of postings exceeds the first number; the
        document of the highest impact stands at the second."""
        held = np.flatnonzero(end > first)
        if not len(held):
            return 0, 0
        first, end = first[held], end[held]
        level = np.log2(end - first).astype(np.int64)
        a, b = self.peaks[level, first], self.peaks[level, end - (1 << level)]
        peak = np.where(self.impacts[b] > self.impacts[a], b, a)
        most = self.impacts[peak] * times[held]
        return int(most.sum()), int(self.places[peak[np.argmax(most)]])

    def scores(self, first: np.ndarray, end: np.ndarray, times: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Score of each document from `start` up to `stop`."""
        many = end - first
        postings = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
        result = np.zeros(stop - start, np.int64)
        np.add.at(result, self.places[postings] - start, self.impacts[postings] * np.repeat(times, many))
        return result

    def search(self, ids: list, terms: np.ndarray, times: np.ndarray, best: list, top: int) -> None:
        """Bring `best`, a heap of (score, -id), up to date with this shard."""

        def offer(score: int, place: int) -> None:
            if score > 0:
                (heapq.heappush if len(best) < top else heapq.heappushpop)(best, (score, -ids[place]))

        def interval(start: int, stop: int, first: np.ndarray, end: np.ndarray) -> None:
            most, peak = self.bound(first, end, times)
            if most > 0:
                heapq.heappush(waiting, (-most, start, stop, peak, next(order), first, end))

        order, waiting = iter(range(1 << 62)), []
        interval(0, self.documents, self.find(terms, 0), self.find(terms, self.documents))
        while waiting:
            most, start, stop, peak, _, first, end = heapq.heappop(waiting)
            if len(best) == top and (-most, -ids[start]) <= best[0]:
                if -most < best[0][0]:
                    break
                continue
            if int((end - first).sum()) <= _LEAF:
                scores = self.scores(first, end, times, start, stop)
                good = np.flatnonzero(scores >= max(1, best[0][0] if len(best) == top else 1))
                for place in good[np.lexsort((good, -scores[good]))][:top].tolist():
                    offer(int(scores[place]), start + place)
                continue
            left, right = self.find(terms, peak), self.find(terms, peak + 1)
            offer(int(self.scores(left, right, times, peak, peak + 1)[0]), peak)
            interval(start, peak, first, left)
            interval(peak + 1, stop, right, end)


def best_documents(docs: DataFrame, items: DataFrame, top: int = 20, block: int = 1 << 20) -> DataFrame:
    """The `top` documents of each item: item_id, rank (from 1), doc_id, score.

    With N documents that hold terms, L terms in them, n terms in one document,
    and a term in df documents and tf times in this one, the score sums over the
    item's terms, repeats included, w * (10^9 tf div (1000 tf + 12 m)), where
    w = floor(1000 ln((2N + 2) / (2df + 1))) and m = 75 + 25nN div L. Documents
    that score 0 are left out; equal scores go by ascending doc_id, missing ones last.

    Items are rows with item_id and text; equal rows count once, and texts
    without terms find nothing. They are taken in blocks of about `block`
    different terms, each of which goes through all documents once.
    """
    doc_kind, item_kind = (t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (items, "item_id")))
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    statistics = stored(term_statistics(docs), "term-statistics")
    documents, total = statistics.where("term is null").select("documents", "occurrences").first() or (0, 0)
    numbered = with_row_number(stored(items.select("item_id", "text").distinct(), "items"), "item")
    weighted = stored(item_terms(numbered).join(statistics.drop("occurrences"), "term").sort("item"), "item-terms")

    found = docs.sparkSession.createDataFrame([], "item long, doc_id long, score long")
    for terms in _blocks(weighted, block):
        found = found.union(stored(_search(docs, terms, documents, total, top), "found"))
    best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(numbered.select("item", "item_id"), "item").select(
        F.col("item_id").cast(item_kind), "rank", F.col("doc_id").cast(doc_kind), "score")


def _blocks(weighted: DataFrame, size: int) -> Iterator[list]:
    """Rows of whole items, about `size` at a time."""
    held: list = []
    for row in weighted.toLocalIterator():
        if len(held) >= size and row.item != held[-1].item:
            yield held
            held = []
        held.append(row)
    if held:
        yield held


def _search(docs: DataFrame, rows: list, documents: int, total: int, top: int) -> DataFrame:
    """Each task's best documents for the items that `rows` describes."""
    number = {term: i for i, term in enumerate(sorted({r.term for r in rows}))}
    weights = np.zeros(len(number), np.int64)
    queries: dict[int, tuple[list, list]] = {}
    for r in rows:
        weights[number[r.term]] = math.floor(1000 * math.log((2 * documents + 2) / (2 * r.documents + 1)))
        terms, times = queries.setdefault(r.item, ([], []))
        terms.append(number[r.term])
        times.append(r.times)
    arrays = {item: (np.array(terms), np.array(times)) for item, (terms, times) in queries.items()}
    shared = docs.sparkSession.sparkContext.broadcast((number, weights, arrays))
    missing = (1 << 63) - 1

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, weights, arrays = shared.value
        best: dict[int, list] = {item: [] for item in arrays}
        held: list[tuple] = []

        def finish() -> None:
            held.sort(key=lambda d: d[0])
            sizes = [len(d[2]) for d in held]
            places = np.repeat(np.arange(len(held)), sizes)
            terms, times = (np.concatenate([np.asarray(d[k], np.int64) for d in held] or [np.zeros(0, np.int64)]) for k in (2, 3))
            length = np.repeat(np.array([d[1] for d in held], np.int64), sizes)
            shard = Shard(len(held), terms, places, weights[terms] * (SCALE * times // (1000 * times + 12 * length)))
            for item, (wanted, repeats) in arrays.items():
                shard.search([d[0] for d in held], wanted, repeats, best[item], top)
            held.clear()

        postings = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                counts, terms_held = Counter(), 0
                for terms in term_lists(text.as_py() or b"", WORDS_AND_NUMBERS):
                    counts.update(map(number.get, terms))
                    terms_held += len(terms)
                counts.pop(None, None)
                if counts:
                    m = 75 + 25 * terms_held * documents // total
                    held.append((missing if doc_id is None else doc_id, m, list(counts), list(counts.values())))
                    postings += len(counts)
                if postings > _POSTINGS or len(held) >= _DOCUMENTS:
                    finish()
                    postings = 0
        if held:
            finish()
        rows = [(item, None if -key == missing else -key, score) for item, heap in best.items() for score, key in heap]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=["item", "doc_id", "score"])

    return docs.mapInArrow(search, "item long, doc_id long, score long")
