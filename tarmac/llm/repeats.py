"""Passages that occur more than once in a corpus, exact to the unit.

A window is a fixed number of consecutive units (words or bytes) of one text.
Each window is filed under the smallest hash of the short runs in it, so equal
windows are filed together wherever they stand, and neighbouring windows share
a key. Of the stretches under recurring keys only hashes are shuffled: equal
stretches are found by one hash each, and window by window are compared only
different stretches that share a key, each once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import stored
from tarmac.llm.words import byte_codes, run_hashes, span_hashes, word_hashes

_FILTER_BITS = 27
_CHUNK_BYTES = 1 << 20
_BATCH_ROWS = 512
_PARTS = 8


@dataclass(frozen=True)
class Windows:
    """How texts are cut: windows of `length` words or bytes, filed by runs of `run` of them.

    With `keeps_first`, equal windows are repeats only where a smaller doc_id has one too.
    """

    length: int
    run: int
    of_words: bool
    keeps_first: bool

    def repeats(self, doc_id: np.ndarray | Column, first: np.ndarray | Column, count: np.ndarray | Column) -> np.ndarray | Column:
        """Whether something in `doc_id` that stands in `count` places, first in `first`, is a repeat."""
        return doc_id > first if self.keeps_first else count > 1

    def hashes(self, data: bytes) -> np.ndarray:
        return word_hashes(data, lower=False) if self.of_words else byte_codes(data)

    def stretches(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keys of the stretches of a text with run hashes `runs`, their first window and how many windows each has."""
        keys = smallest_in_reach(runs, self.length - self.run + 1)
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        return keys[first].view(np.int64), first, np.diff(np.append(first, len(keys)))

    def hold_key_twice(self, runs: np.ndarray, key: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Which stretches hold their key more than once: all that may hold equal windows."""
        if not len(key):
            return np.zeros(0, bool)
        sizes = count + self.length - self.run
        starts = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(first - starts, sizes)
        return np.add.reduceat((runs[at].view(np.int64) == np.repeat(key, sizes)).astype(np.int64), starts) > 1


def sampled_runs(hashes: np.ndarray, reach: int) -> np.ndarray:
    """Hashes that are the smallest of some `reach` consecutive ones, once for each place."""
    smallest = smallest_in_reach(hashes, reach)
    if not len(smallest):
        return smallest
    edge = np.full(reach - 1, np.iinfo(np.uint64).max)
    return hashes[hashes == ~smallest_in_reach(np.concatenate([edge, ~smallest, edge]), reach)]


def smallest_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """Minimum of every `reach` consecutive values."""
    count = len(values) - reach + 1
    if count < 1:
        return values[:0]
    padded = np.full(-(-len(values) // reach) * reach, np.iinfo(np.uint64).max)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, reach)
    from_left = np.minimum.accumulate(blocks, 1).ravel()
    from_right = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(from_right[:count], from_left[reach - 1:reach - 1 + count])


def identified(docs: DataFrame) -> DataFrame:
    """doc_id and text as bytes, with an id that is equal only for equal rows."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"),
                       F.xxhash64("doc_id", "text").alias("row_id"))


def in_small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose stretches and windows fit in little memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, _BATCH_ROWS):
            yield batch.slice(start, _BATCH_ROWS)


def stretch_keys(texts: DataFrame, windows: Windows) -> DataFrame:
    """One row (row_id, key) for each place in a text where a key of its windows stands."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sampled_runs(run_hashes(windows.hashes(text.as_py() or b""), windows.run),
                                  windows.length - windows.run + 1).view(np.int64) for text in batch.column(1)]
            sizes = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(sizes), pa.array(np.concatenate([np.zeros(0, np.int64), *found]))], ["row_id", "key"])

    return texts.select("row_id", "text").mapInArrow(keys, "row_id long, key long")


def key_filter(recurring: DataFrame) -> np.ndarray:
    """A bitmap of fixed size (16 MB) in which every key of `recurring` has its bit set."""
    place = F.shiftrightunsigned("key", 64 - _FILTER_BITS)
    words = recurring.groupBy(F.shiftright(place, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - _FILTER_BITS}) & 63 as int))")).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (_FILTER_BITS - 6), np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap.view(np.uint64)


def may_hold(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys have their bit set: all that the filter was made of, and few others."""
    place = keys.view(np.uint64) >> np.uint64(64 - _FILTER_BITS)
    return (bitmap[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) > 0


def _repeated_windows(found: np.ndarray, doc_ids: np.ndarray, windows: Windows) -> np.ndarray:
    """Which of the windows with hashes `found` are repeats."""
    order = np.lexsort((doc_ids, found))
    starts = np.flatnonzero(np.append(True, np.diff(found[order]) != 0)[:len(order)])
    counts = np.diff(np.append(starts, len(order)))
    repeated = np.zeros(len(order), bool)
    repeated[order] = windows.repeats(doc_ids[order], np.repeat(doc_ids[order][starts], counts), np.repeat(counts, counts))
    return repeated


def _places(texts: DataFrame, recurring, windows: Windows) -> DataFrame:
    """Where the stretches under recurring keys stand.

    `whole` is equal for equal stretches; `twice` is 1 where a stretch holds its key more than once.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_small_batches(batches):
            rows, found = [], [np.zeros((5, 0), np.int64)]
            for row, text in enumerate(batch.column(2)):
                hashes = windows.hashes(text.as_py() or b"")
                runs = run_hashes(hashes, windows.run)
                key, first, count = windows.stretches(runs)
                wanted = may_hold(recurring.value, key)
                key, first, count = key[wanted], first[wanted], count[wanted]
                whole = span_hashes(hashes, first, first + count + windows.length - 1).view(np.int64)
                rows.append(np.full(len(key), row))
                found.append(np.stack([key, whole, first, count, windows.hold_key_twice(runs, key, first, count)]))
            picked = pa.array(np.concatenate([np.zeros(0, np.int64), *rows]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(picked), batch.column(1).take(picked), *map(pa.array, np.concatenate(found, 1))],
                ["row_id", "doc_id", "key", "whole", "first", "windows", "twice"])

    return texts.select("row_id", "doc_id", "text").mapInArrow(
        find, "row_id long, doc_id long, key long, whole long, first long, windows long, twice long")


def _window_hashes(texts: DataFrame, samples, windows: Windows) -> DataFrame:
    """The windows of sampled stretches. Those under crowded keys are dealt into parts by their hash."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, crowds = samples.value
        for batch in in_small_batches(batches):
            rows = []
            for row_id, doc_id, text in zip(*(batch.column(k).to_pylist() for k in range(3))):
                hashes = windows.hashes(text or b"")
                key, first, count = windows.stretches(run_hashes(hashes, windows.run))
                end = first + count + windows.length - 1
                whole = span_hashes(hashes, first, end).view(np.int64)
                wanted = may_hold(known, whole ^ np.int64(row_id))
                crowded = may_hold(crowds, key[wanted]).tolist()
                for k, w, a, b, many in zip(*(x[wanted].tolist() for x in (key, whole, first, end)), crowded):
                    found = run_hashes(hashes[a:b], windows.length)
                    part = (found % np.uint64(_PARTS)).astype(np.int64) if many else np.zeros(len(found), np.int64)
                    for p in np.unique(part).tolist():
                        at = np.flatnonzero(part == p)
                        rows.append((k, p, w, doc_id or 0, at.astype(np.int32).tobytes() if many else None, found[at].tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.binary()] * 2)],
                    ["key", "part", "whole", "doc_id", "at", "found"])

    return texts.select("row_id", "doc_id", "text").mapInArrow(
        find, "key long, part long, whole long, doc_id long, at binary, found binary")


def _repeated_runs(stretches: DataFrame, windows: Windows) -> DataFrame:
    """Runs of repeated windows (key, whole, runs) in different stretches under one key."""
    def mark(table: pa.Table) -> pa.RecordBatch:
        key, part, whole, doc_id = (table[c].to_numpy() for c in ("key", "part", "whole", "doc_id"))
        # Of equal stretches only the first counts; a filter may have let more through.
        new = np.append(True, (np.diff(key) != 0) | (np.diff(part) != 0) | (np.diff(whole) != 0))
        key, whole, doc_id, table = key[new], whole[new], doc_id[new], table.filter(pa.array(new))
        found = [np.frombuffer(f, np.uint64) for f in table["found"].to_pylist()]
        counts = np.array([len(f) for f in found])
        at = np.concatenate([np.arange(n) if a is None else np.frombuffer(a, np.int32)
                             for a, n in zip(table["at"].to_pylist(), counts)])
        owner = np.repeat(np.arange(len(counts)), counts)
        repeated = _repeated_windows(np.concatenate(found), doc_id[owner], windows)
        owner, at = owner[repeated], at[repeated]
        starts = np.append(True, (np.diff(owner) != 0) | (np.diff(at) != 1))[:len(at)]
        first, last = np.flatnonzero(starts), np.flatnonzero(np.append(starts[1:], True)[:len(at)])
        marked, begins = np.unique(owner[first], return_index=True)
        runs = pa.StructArray.from_arrays([pa.array(at[first], pa.int64()), pa.array(at[last] + 1, pa.int64())], ["start", "end"])
        return pa.RecordBatch.from_arrays(
            [pa.array(key[marked]), pa.array(whole[marked]),
             pa.ListArray.from_arrays(pa.array(np.append(begins, len(runs)), pa.int32()), runs)], ["key", "whole", "runs"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in in_small_batches(batches):
            held.append(batch)
            size += batch.nbytes
            if size > _CHUNK_BYTES:
                table = pa.Table.from_batches(held)
                keys, parts = table["key"].to_numpy(), table["part"].to_numpy()
                last = int(np.flatnonzero((keys != keys[-1]) | (parts != parts[-1])).max(initial=-1)) + 1
                if last:
                    yield mark(table.slice(0, last))
                    held = table.slice(last).to_batches()
                # A group larger than this is read on until it has doubled.
                size = 0 if last else -sum(b.nbytes for b in held)
        if held:
            yield mark(pa.Table.from_batches(held))

    return stretches.repartition("key", "part").sortWithinPartitions("key", "part", "whole", "doc_id").mapInArrow(
        compare, "key long, whole long, runs array<struct<start: long, end: long>>")


def _joined(runs: str) -> Column:
    """Disjoint runs with those that touch made one.

    Windows dealt into parts come back in pieces; where one ends and the next starts is no edge.
    """
    starts, ends = F.col(f"{runs}.start"), F.col(f"{runs}.end")
    return F.arrays_zip(F.array_sort(F.array_except(starts, ends)), F.array_sort(F.array_except(ends, starts))).cast(
        "array<struct<start: long, end: long>>")


def repeated_spans(texts: DataFrame, recurring: DataFrame, windows: Windows, crowd: int) -> DataFrame:
    """Spans (row_id, start, end), in units, that repeated windows cover.

    `recurring` has the keys (key) that stand in more than one place. A stretch
    that stands elsewhere too is a repeat as a whole. Windows are compared only
    where different stretches share a key, once for each different stretch. Keys
    with `crowd` different stretches or more are spread over several tasks.
    """
    share = texts.sparkSession.sparkContext.broadcast
    places = stored(_places(texts, share(key_filter(recurring)), windows), "stretches")
    kinds = stored(places.groupBy("key", "whole").agg(
        F.count("*").alias("places"), F.min(F.struct("doc_id", "row_id")).alias("first"), F.max("windows").alias("windows"),
        F.max("twice").alias("twice")), "stretch-kinds")
    shared = stored(kinds.groupBy("key").agg(F.count("*").alias("kinds"), F.max("twice").alias("twice")).where(
        "kinds > 1 or twice > 0").drop("twice"), "shared-keys")
    samples = kinds.join(shared, "key", "left_semi").select(F.col("whole").bitwiseXOR(F.col("first.row_id")).alias("key"))
    filters = share((key_filter(samples), key_filter(shared.where(F.col("kinds") >= crowd))))
    runs = _repeated_runs(_window_hashes(texts, filters, windows), windows).groupBy("key", "whole").agg(
        F.flatten(F.collect_list("runs")).alias("runs")).withColumn("runs", _joined("runs"))
    judged = stored(kinds.join(runs, ["key", "whole"], "left").select(
        "key", "whole", "places", F.col("first.doc_id").alias("first_doc"), "runs").where("places > 1 or runs is not null"), "stretch-kinds")
    everything = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("windows").alias("end")))
    return places.join(judged, ["key", "whole"]).select("row_id", "first", F.explode(F.when(
        windows.repeats(F.col("doc_id"), F.col("first_doc"), F.col("places")), everything).otherwise(F.col("runs"))).alias("run")).select(
        "row_id", (F.col("first") + F.col("run.start")).alias("start"),
        (F.col("first") + F.col("run.end") + windows.length - 1).alias("end"))


def without_spans(texts: DataFrame, spans: DataFrame, of_words: bool) -> DataFrame:
    """Each text without its spans: doc_id, text, n_units, n_removed and n_spans (maximal runs)."""
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_small_batches(batches):
            kept, sizes, removed, runs = [], [], [], []
            for text, found in zip(batch.column(1), batch.column(2)):
                data, found = text.as_py() or b"", found.values
                words = data.split() if of_words else None
                size = len(words) if of_words else len(data)
                gone = np.zeros(size + 2, np.int32)
                if found is not None and len(found):
                    np.add.at(gone, found.field(0).to_numpy() + 1, 1)
                    np.add.at(gone, found.field(1).to_numpy() + 1, -1)
                edges = np.flatnonzero(np.diff(np.cumsum(gone) > 0, append=False)).tolist()
                bounds = [0, *edges, size]
                keep = [(words if of_words else data)[a:b] for a, b in zip(bounds[::2], bounds[1::2])]
                kept.append(b" ".join(w for part in keep for w in part) if of_words else b"".join(keep))
                sizes.append(size)
                removed.append(size - sum(map(len, keep)))
                runs.append(len(edges) // 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (sizes, removed, runs))],
                ["doc_id", "text", "n_units", "n_removed", "n_spans"])

    by_row = stored(spans.distinct().groupBy("row_id").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "spans")
    touched = texts.sparkSession.sparkContext.broadcast(key_filter(by_row.select(F.col("row_id").alias("key"))))

    def pick(batches: Iterator[pa.RecordBatch], wanted: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(touched.value, batch.column(0).to_numpy()) == wanted))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        no_spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return remove(pa.RecordBatch.from_arrays([*batch.columns[1:], pa.nulls(batch.num_rows, no_spans)], ["doc_id", "text", "spans"])
                      for batch in pick(batches, False))

    # Texts that certainly have no spans stay out of the join. They pass through one Python
    # worker, not two at a time, which would hold the same texts twice.
    result = "doc_id long, text binary, n_units long, n_removed long, n_spans long"
    rows = texts.select("row_id", "doc_id", "text")
    cut = rows.mapInArrow(lambda batches: pick(batches, True), rows.schema).join(by_row, "row_id", "left")
    return cut.select("doc_id", "text", "spans").mapInArrow(remove, result).union(rows.mapInArrow(count, result))
