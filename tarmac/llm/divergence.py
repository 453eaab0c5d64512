"""How far the sources of a language differ in the words they use.

The vocabulary is put in an order that brings words with equal counts together,
so each source's column of counts falls into few runs. Two sources are compared
run by run: where the runs of both overlap, the difference of their values counts
once for every word there.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import stored
from tarmac.llm.terms import WORDS, term_lists

SCALE = 1_000_000_000
_COUNTED = 1 << 19


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, documents, occurrences): words of each source, counted.
    A row without a term tells that the source occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        held = 0

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), (documents, occurrences) in groups.items():
                terms = [None, *occurrences]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                     pa.array(terms, pa.binary()), pa.array([0, *map(documents.__getitem__, occurrences)], pa.int64()),
                     pa.array([0, *occurrences.values()], pa.int64())],
                    names=["lang", "source", "term", "documents", "occurrences"])
            groups.clear()

        for batch in batches:
            texts = batch.column(2).cast(pa.binary())
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts):
                documents, occurrences = groups.setdefault((lang, source), (Counter(), Counter()))
                before, found = len(occurrences), set()
                for terms in term_lists(text.as_py() or b"", WORDS):
                    occurrences.update(terms)
                    found.update(terms)
                documents.update(found)
                held += len(occurrences) - before
                if held > _COUNTED:
                    yield from rows()
                    held = 0
        yield from rows()

    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")], "text")
    counted = named.mapInArrow(count, "lang string, source string, term binary, documents long, occurrences long")
    return counted.groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(
        F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences"))


def _floor_share(count: Column, total: Column, words: Column, smoothing: int) -> Column:
    """1 + floor(10^9 (count + smoothing) / (total + smoothing * words)), exactly."""
    above = (count + smoothing).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    below = (total + smoothing * words).cast("decimal(20,0)")
    return F.lit(1) + F.call_function("div", above, below)


def divergence(docs: DataFrame, least_documents: int = 30, smoothing: int = 5, top: int = 50) -> DataFrame:
    """Compare the sources of each language: lang, source, part, item, value, rank.

    The vocabulary of a language are the words in at least `least_documents` of
    its documents. A source's share p of a word is 1 + floor(10^9 (count +
    smoothing) / (N + smoothing V)), with N for all its counts and V for the size
    of the vocabulary. Rows of part `pair` give the sum of |p - q| over the vocabulary for
    each other source; rows of part `term` the `top` words that the source uses
    more than its whole language does, with p - q. Ranks go by falling value,
    then by item. Missing texts, languages and sources count as empty ones.
    """
    counts = stored(word_counts(docs), "word-counts")
    vocabulary = stored(
        counts.where("term is not null").groupBy("lang", "term").agg(
            F.sum("documents").alias("documents"), F.sum("occurrences").alias("in_lang"))
        .where(F.col("documents") >= least_documents).drop("documents"), "vocabulary")
    langs = vocabulary.groupBy("lang").agg(F.count("*").alias("words"), F.sum("in_lang").alias("lang_total"))
    kept = stored(counts.join(vocabulary, ["lang", "term"]).select("lang", "source", "term", "occurrences", "in_lang"), "kept-words")
    totals = kept.groupBy("lang", "source").agg(F.sum("occurrences").alias("total"))
    sources = stored(
        counts.select("lang", "source").distinct().join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
        .na.fill(0, ["words", "lang_total", "total"])
        .withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1), "sources")

    shared = kept.join(sources, ["lang", "source"])
    share = _floor_share(F.col("occurrences"), F.col("total"), F.col("words"), smoothing)
    in_lang = _floor_share(F.col("in_lang"), F.col("lang_total"), F.col("words"), smoothing)
    terms = shared.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                          (share - in_lang).alias("value")).where("value > 0")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    distances = _distances(shared.select("lang", "term", "number", share.alias("share")), sources, smoothing)
    left = sources.select("lang", "source", F.col("number").alias("a"))
    right = sources.select("lang", F.col("source").alias("item"), F.col("number").alias("b"))
    pairs = left.join(right, "lang").where("a <> b").join(
        distances.withColumnsRenamed({"low": "_low", "high": "_high", "lang": "_lang"}),
        (F.col("lang") == F.col("_lang")) & (F.least("a", "b") == F.col("_low")) & (F.greatest("a", "b") == F.col("_high")), "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(terms)


def _distances(shares: DataFrame, sources: DataFrame, smoothing: int) -> DataFrame:
    """(lang, low, high, value): sum of |p - q| over the vocabulary for two numbered sources.

    Sources and their shares of an absent word reach every task. The result has
    a row for each two of them, so they are few.
    """
    absent: dict[str, list[int]] = {}
    for r in sources.where("words > 0").orderBy("lang", "number").toLocalIterator():
        absent.setdefault(r.lang, []).append(1 + SCALE * smoothing // (r.total + smoothing * r.words))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            cuts = [0, *(np.flatnonzero(langs[1:] != langs[:-1]) + 1).tolist(), len(langs)]
            for start, end in zip(cuts, cuts[1:]):
                if end > start:
                    lang = langs[start]
                    columns = run_columns(batch.column(1).slice(start, end - start), absent[lang])
                    sums[lang] = sums.get(lang, 0) + run_distances(columns)
        for lang, values in sums.items():
            low, high = np.triu_indices(len(values), 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(low), pa.string()), pa.array(low, pa.int32()), pa.array(high, pa.int32()),
                 pa.array(values[low, high])], names=["lang", "low", "high", "value"])

    words = shares.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("number", "share"))).alias("column"))
    clustered = words.sort("lang", "column", "term").select("lang", "column")
    return clustered.mapInArrow(compare, "lang string, low int, high int, value long").groupBy("lang", "low", "high").agg(
        F.sum("value").alias("value"))


def run_columns(words: pa.ListArray, absent: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each source, where its runs of equal shares end and the share in each.

    `words` lists, per word, the sources that use it, with their shares.
    """
    many = len(words)
    word = np.repeat(np.arange(many), np.diff(words.offsets.to_numpy()))
    entries = words.flatten()
    number, share = (entries.field(i).to_numpy() for i in (0, 1))
    order = np.argsort(number, kind="stable")
    limits = np.searchsorted(number[order], np.arange(len(absent) + 1))
    columns = []
    for source, missing in enumerate(absent):
        own = order[limits[source]:limits[source + 1]]
        values = np.full(many, missing, np.int64)
        values[word[own]] = share[own]
        ends = np.append(np.flatnonzero(values[1:] != values[:-1]) + 1, many)
        columns.append((ends, values[ends - 1]))
    return columns


def run_distances(columns: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Sum of absolute differences for each two run-length encoded columns."""
    sums = np.zeros((len(columns), len(columns)), np.int64)
    for a, (ends, values) in enumerate(columns):
        for b in range(a + 1, len(columns)):
            other_ends, other_values = columns[b]
            both = np.union1d(ends, other_ends)
            gaps = np.abs(values[np.searchsorted(ends, both)] - other_values[np.searchsorted(other_ends, both)])
            sums[a, b] = gaps @ np.diff(both, prepend=0)
    return sums
