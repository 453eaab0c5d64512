"""Join of near-identical texts by the Jaccard similarity of their word shingles.

Sets that share a key made of several minima form candidate groups. Groups are
compared in tiles by size band: bit counts of hashed bitmaps bound the overlap
from above, and only pairs that may reach the threshold are intersected exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.repeats import key_filter, may_hold
from tarmac.llm.tables import connected_components, sorted_groups, stored
from tarmac.llm.words import mix, shingle_set

TILE_ROWS = 1024

_draw = np.random.default_rng(7)
_ORDERS = _draw.integers(0, 2**31, 128, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_PICKS = np.array([_draw.choice(128, 7, replace=False) for _ in range(96)])
_PICK_CODES = _draw.integers(0, 2**63, (96, 7), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _set_id(shingles: np.ndarray) -> int:
    total = np.add.reduce(mix(shingles ^ np.uint64(0xA5A5A5A5)), dtype=np.uint64)
    return int(mix(np.array([total], np.uint64)).view(np.int64)[0])


def set_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys of which similar sets share at least one.

    Each key combines the minima of seven of 128 random orders of the set. Two
    sets share none of the keys once in 25 million pairs at a similarity of
    0.85 and once in 100,000 at 0.8; at 0.2 they share one once in a thousand.
    """
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.concatenate([(_ORDERS[k:k + 8, None] * short).min(1) for k in range(0, len(_ORDERS), 8)])
    return mix((lowest[_PICKS].astype(np.uint64) * _PICK_CODES).sum(1, dtype=np.uint64))


def _profiles(docs: DataFrame, words: int) -> DataFrame:
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids = [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py() or b"", words)
                sizes.append(len(shingles))
                ids.append(_set_id(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64())],
                ["doc_id", "n_shingles", "set_id"])

    return docs.mapInArrow(profile, "doc_id long, n_shingles long, set_id long")


def _candidates(docs: DataFrame, words: int) -> DataFrame:
    """Pairs of set ids that share a key: each later set of a key with its first."""
    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            keys, ids = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for text in batch.column(1):
                shingles = shingle_set(text.as_py() or b"", words)
                if len(shingles) and (set_id := _set_id(shingles)) not in seen:
                    seen.add(set_id)
                    keys.append(set_keys(shingles))
                    ids.append(np.full(len(keys[-1]), set_id))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(ids))], ["key", "set_id"])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, last_first = None, None
        for batch in batches:
            key, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            if not len(key):
                continue
            starts = np.concatenate(([True], key[1:] != key[:-1]))
            first = ids[np.maximum.accumulate(np.where(starts, np.arange(len(key)), 0))]
            if key[0] == last_key:
                first[key == last_key] = last_first
            last_key, last_first = key[-1], first[-1]
            linked = first != ids
            pair = np.unique(np.stack([first[linked], ids[linked]]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pair[0]), pa.array(pair[1])], ["a", "b"])

    dealt = docs.mapInArrow(keys_of, "key long, set_id long").repartition("key")
    return dealt.sortWithinPartitions("key", "set_id").mapInArrow(pairs, "a long, b long")


def tile_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets of a tile that are linked directly or by others."""
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    ids, sets = ids[order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    bits = 1 << max(6, int(sizes[-1] * 8 - 1).bit_length())
    maps = np.zeros((len(sets), bits // 64), np.uint64)
    for row, shingles in zip(maps, sets):
        place = shingles & np.uint64(bits - 1)
        np.bitwise_or.at(row, (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
    group, links = np.arange(len(sets)), []
    for i in range(len(sets) - 1):
        end = np.searchsorted(sizes, sizes[i] * 100 // percent, "right")
        others = np.arange(i + 1, end)
        others = others[group[others] != group[i]]
        only_here = np.bitwise_count(maps[i] & ~maps[others]).sum(1, dtype=np.int64)
        only_there = np.bitwise_count(maps[others] & ~maps[i]).sum(1, dtype=np.int64)
        most = np.minimum(sizes[i] - only_here, sizes[others] - only_there)
        for j in others[100 * most >= percent * (sizes[i] + sizes[others] - most)]:
            if group[i] != group[j]:
                place = np.searchsorted(sets[j], sets[i])
                common = np.count_nonzero(sets[j][np.minimum(place, sizes[j] - 1)] == sets[i])
                if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                    links.append((int(ids[i]), int(ids[j])))
                    group[group == group[j]] = group[i]
    return links


def _tiles(size: str, band: str) -> Column:
    """Tiles of a set: one for a small group; else each block pair of its own and the next band."""
    return F.expr(f"""
        case when {size} <= {TILE_ROWS} then array('') else
        flatten(transform(array({band}, {band} + 1), level ->
            transform(sequence(0L, {size} div {TILE_ROWS}), other -> concat_ws(' ', level,
                least(other, pmod(set_id, {size} div {TILE_ROWS} + 1)),
                greatest(other, pmod(set_id, {size} div {TILE_ROWS} + 1)))))) end""")


def near_text_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Connected groups of texts whose shingle sets have at least `percent` similarity.

    `docs` needs doc_id and text; other columns are ignored. Returns doc_id,
    n_shingles and component_id, the smallest doc_id that links reach. Texts
    with fewer than `words` words are one shingle; null and blank texts have
    none and link with nothing. Letters A-Z count as lower case. Equal texts
    are always linked. A repeated doc_id gives one row for each of its rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    profiles = stored(_profiles(docs, words), "shingle-sets")
    first = stored(profiles.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.count("*").alias("copies")), "shingle-sets")
    groups = stored(connected_components(_candidates(docs, words)), "candidate-groups")
    sizes = groups.groupBy("component").agg(F.count("*").alias("members"))
    band = F.floor(F.log("n") / math.log(100 / percent) + 1e-9)
    members = stored(
        groups.join(stored(sizes, "candidate-groups"), "component")
        .join(first, F.col("node") == F.col("set_id")).withColumn("band", band)
        .select("doc_id", "set_id", F.explode(_tiles("members", "band")).alias("tile"), "component")
        .select("doc_id", "set_id", F.xxhash64("component", "tile").alias("tile")), "tiles")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in sorted_groups(batches, "tile"):
            once = dict(zip(tile["set_id"].to_pylist(), tile["text"]))
            links = tile_links(np.array(list(once)), [shingle_set(t.as_py(), words) for t in once.values()], percent)
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    wanted = docs.sparkSession.sparkContext.broadcast(key_filter(members.select(F.xxhash64("doc_id").alias("key"))))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(wanted.value, batch.column("key").to_numpy())))
            sets = [shingle_set(text.as_py() or b"", words) for text in batch.column("text")]
            ids = pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text"), ids], ["name", "text", "set_id"])

    # Most texts have no similar one; leaving them out first keeps them out of the shuffle.
    similar = docs.withColumn("key", F.xxhash64("doc_id")).mapInArrow(candidates, "name long, text binary, set_id long")
    # The set tells which text is meant, since a doc_id may be missing or repeated.
    tiled = similar.join(members, "set_id").where(F.col("name").eqNullSafe(F.col("doc_id"))).select("tile", "set_id", "text").repartition("tile")
    links = tiled.sortWithinPartitions("tile").mapInArrow(compare, "a long, b long")
    linked = stored(connected_components(links), "links")
    known = first.join(linked, F.col("node") == F.col("set_id"), "left").select(
        "set_id", "doc_id", "copies", F.coalesce("component", "set_id").alias("component"), "node")
    smallest = stored(known.where("node is not null").groupBy("component").agg(
        F.min("doc_id").alias("smallest")), "links")
    named = stored(known.where("copies > 1 or node is not null").join(smallest, "component", "left").select(
        "set_id", F.coalesce("smallest", "doc_id").alias("component_id")), "links")
    return profiles.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
