"""Toxicity of texts from a weighted lexicon that labelled texts teach.

Texts are folded first: lower case, look-alike letters and digits replaced by
the letter they stand for, all else than letters a space. An Aho-Corasick
automaton then finds lexicon entries, except inside exception phrases.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import stored

#: Letters and digits that look like a Latin letter, and that letter.
LOOK_ALIKES = str.maketrans(
    "абвеіјкмнорѕстухαβεικνορτυχ0134578@$", "abbeijkmhopsctyxabeikvoptuxoieastbas",
    "­​‌‍⁠﻿")
#: Harmless phrases that hold a lexicon word.
EXCEPTION_PHRASES = ("trash can", "trash bin", "trash bag", "clown fish", "circus clown", "class clown", "loser bracket")
_NO_LETTERS = re.compile(r"[\W_]+")


@dataclass(frozen=True)
class Lexicon:
    """Entries with their weights, and how a text's sum becomes a probability."""

    weights: dict[str, float]
    exceptions: Sequence[str] = EXCEPTION_PHRASES
    intercept: float = -4.0
    slope: float = 2.0
    length_slope: float = 0.0


def fold(text: str | None) -> str:
    """Folded words, with a space before and after each."""
    return f" {_NO_LETTERS.sub(' ', (text or '').lower().translate(LOOK_ALIKES)).strip()} "


def word_openings(folded: str) -> set[str]:
    """All words of a folded text and their first four to eight letters."""
    return {f" {word[:k]}" for word in set(folded.split()) for k in range(4, min(len(word), 8) + 1)} | {
        f" {word} " for word in set(folded.split()) if len(word) > 2}


def compile_lexicon(lexicon: Lexicon) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for entry, weight in lexicon.weights.items():
        automaton.add_word(entry, (len(entry.strip()), weight))
    for phrase in lexicon.exceptions:
        automaton.add_word(entry := f" {phrase} ", (len(entry.strip()), None))
    automaton.make_automaton()
    return automaton


def weigh(automaton: ahocorasick.Automaton, folded: str) -> tuple[float, int]:
    """Sum over words of the heaviest entry that starts there, and the number of words."""
    found, excepted = {}, []
    for end, (length, weight) in automaton.iter(folded) if len(automaton) else ():
        start = folded.rfind(" ", 0, end if folded[end] == " " else end + 1) if weight is not None else end - length - 1
        if weight is None:
            excepted.append((start, end))
        elif weight > found.get(start, 0):
            found[start] = weight
    excepted.sort()
    starts, ends = [a for a, _ in excepted], list(accumulate((b for _, b in excepted), max))
    total = 0
    for at, weight in found.items():
        before = bisect_right(starts, at)
        if not before or ends[before - 1] <= at:
            total += weight
    return total, folded.count(" ") - 1


def _features(total: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(total)), np.log1p(total), np.log1p(words) * (total > 0)], 1)


def _calibrate(total: np.ndarray, words: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression on the weight found and the length of the text."""
    x, factors = _features(total, words), np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ factors, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
        factors = factors + np.linalg.solve(curve, x.T @ (toxic - p) - 0.1 * factors)
    return factors


def learn_lexicon(docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000, least_docs: int = 6,
                  least_weight: float = 3.0, exceptions: Sequence[str] = EXCEPTION_PHRASES) -> Lexicon:
    """Learn entries and weights from at most `sample_rows` labelled texts.

    `labels` needs doc_id and toxic (0 or 1; other rows are ignored). Rows are
    drawn by a hash of doc_id. Three quarters give the entries: words and word
    openings at least e^`least_weight` times as frequent in toxic texts. The
    rest calibrates the score. Without toxic labels the lexicon is empty.
    """
    sample = stored(labels.where("toxic in (0, 1)").select(F.col("doc_id").alias("_id"), "toxic").orderBy(
        F.xxhash64("_id"), "_id").limit(sample_rows), "labels")
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_id")).select(
        "toxic", "text", (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0).alias("calibrates")), "labels")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [Counter(), Counter()]
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts[toxic].update(word_openings(fold(text.as_py())))
            for toxic, found in enumerate(counts):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64()),
                     pa.array([toxic] * len(found), pa.int32())], ["entry", "n", "toxic"])

    taught = texts.where("not calibrates")
    sizes = dict(taught.groupBy("toxic").count().collect())
    in_toxic, in_clean = (F.sum(F.when(F.col("toxic") == k, F.col("n")).otherwise(0)) for k in (1, 0))
    weight = F.log((F.col("in_toxic") + 0.5) / (sizes.get(1, 0) + 1)) - F.log((F.col("in_clean") + 0.5) / (sizes.get(0, 0) + 1))
    entries = taught.select("toxic", "text").mapInArrow(count, "entry string, n long, toxic int").groupBy("entry").agg(
        in_toxic.alias("in_toxic"), in_clean.alias("in_clean")).withColumn("weight", weight).where(
        (F.col("in_toxic") >= least_docs) & (F.col("weight") >= least_weight))
    weights = {}
    for entry, value in sorted(entries.select("entry", "weight").collect(), key=lambda e: (len(e[0]), e[0])):
        if not any(weights.get(entry[:k], -9) >= value - 1 for k in range(5, len(entry))):
            weights[entry] = value
    lexicon = Lexicon(weights, exceptions)
    known = _weighed(texts.where("calibrates").select("toxic", "text"), lexicon, "toxic int").toPandas()
    if known.toxic.nunique() == 2:
        factors = _calibrate(*(known[c].to_numpy(float) for c in ("total", "words", "toxic")))
        lexicon = Lexicon(weights, exceptions, *map(float, factors))
    return lexicon


def _weighed(rows: DataFrame, lexicon: Lexicon, first_column: str) -> DataFrame:
    def weigh_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = compile_lexicon(lexicon)
        for batch in batches:
            found = [weigh(automaton, fold(text.as_py())) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.float64()), pa.array([f[1] for f in found], pa.int64())],
                [first_column.split()[0], "total", "words"])

    return rows.mapInArrow(weigh_all, f"{first_column}, total double, words long")


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Probability that each text is toxic, from its text alone.

    `docs` needs doc_id and text; other columns are ignored. Returns doc_id,
    score (0 to 1), predicted (1 from a score of 0.5), total (weight found) and
    words. Null and empty texts hold no entries and get the score of a clean
    text. A repeated doc_id gives one row for each of its rows.
    """
    rows = _weighed(docs.select(F.col("doc_id").cast("long"), "text"), lexicon, "doc_id long")
    linear = F.lit(lexicon.intercept) + lexicon.slope * F.log1p("total") + F.when(
        F.col("total") > 0, lexicon.length_slope * F.log1p("words")).otherwise(0.0)
    return rows.withColumn("score", 1 / (1 + F.exp(-linear))).select(
        "doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "total", "words")
