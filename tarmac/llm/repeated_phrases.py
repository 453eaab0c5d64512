"""Removal of word passages that an earlier document already holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.repeats import Windows, identified, repeated_spans, stretch_keys, without_spans
from tarmac.llm.tables import stored


def remove_repeated_phrases(docs: DataFrame, length: int = 50, crowd: int = 1024) -> DataFrame:
    """Remove each word covered by `length` words that also stand in a document with a smaller doc_id.

    `docs` needs doc_id and text; other columns are ignored. Windows are judged
    on the input, not on what is left. Returns doc_id, text (kept words joined
    by one space, as UTF-8 bytes), n_units (words), n_removed and n_spans. Null
    texts have no words. Rows without a doc_id are ignored. Rows that repeat a
    doc_id are no earlier documents for each other. Passages with `crowd`
    different surroundings or more are spread over several tasks; the result is the same.
    """
    texts = identified(docs.where("doc_id is not null"))
    windows = Windows(length, max(1, length // 5), of_words=True, keeps_first=True)
    recurring = stored(stretch_keys(texts, windows).groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "phrases")
    spans = repeated_spans(texts, recurring, windows, crowd)
    return without_spans(texts, spans, of_words=True)
