"""Removal of byte strings that occur more than once, with an index that grows in levels.

The index holds the sampled suffixes of all texts by the hash of how they
begin. A new batch is sorted and scanned against every level for suffixes that
begin alike and becomes a level itself; levels of equal size merge.
Each suffix is thus rewritten only as often as the index doubles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.repeats import Windows, identified, repeated_spans, stretch_keys, without_spans
from tarmac.llm.tables import stored


class SuffixIndex:
    """Sorted levels of suffix keys; level k holds 2^k batches."""

    def __init__(self) -> None:
        self.levels: dict[int, DataFrame] = {}
        self.recurring: list[DataFrame] = []

    def add(self, keys: DataFrame) -> None:
        """Add a batch of suffixes (key) and note which now occur more than once.

        The batch merges at once with the levels that it fills up, which shows
        what they share; it is compared with the other levels.
        """
        batch, size = keys.select("key", F.lit(1).cast("long").alias("n")), 0
        while size in self.levels:
            batch = batch.union(self.levels.pop(size))
            size += 1
        level = stored(batch.groupBy("key").agg(F.sum("n").alias("n")).sortWithinPartitions("key"), "suffixes")
        self.recurring.append(level.where("n > 1").select("key"))
        for other in self.levels.values():
            self.recurring.append(level.join(other, "key", "left_semi").select("key"))
        self.levels[size] = level

    def recurring_keys(self) -> DataFrame:
        """Keys of suffixes that occur more than once in all batches so far, some of them repeated."""
        return reduce(DataFrame.union, self.recurring)


def remove_repeated_bytes(docs: DataFrame, length: int = 200, batches: int = 4, crowd: int = 1024) -> DataFrame:
    """Remove each byte covered by a string of `length` bytes that also starts anywhere else.

    `docs` needs doc_id and text; other columns are ignored. Texts are UTF-8
    bytes (null: none). Strings are judged on the input, not on what is left,
    may overlap and do not cross texts. Returns doc_id, text (what is left, as
    bytes), n_units (bytes), n_removed and n_spans (maximal removed runs).
    Repeated rows count as texts of their own. The index takes the texts in
    `batches` parts. Strings with `crowd` different surroundings or more are
    spread over several tasks; the result is the same.
    """
    texts = identified(docs)
    windows = Windows(length, max(1, length // 4), of_words=False, keeps_first=False)
    keys = stored(stretch_keys(texts, windows).select("key", F.pmod("row_id", F.lit(batches)).alias("batch")), "suffixes")
    index = SuffixIndex()
    for batch in range(batches):
        index.add(keys.where(F.col("batch") == batch))
    spans = repeated_spans(texts, index.recurring_keys(), windows, crowd)
    return without_spans(texts, spans, of_words=False)
