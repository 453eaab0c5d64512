"""Exact groups of near-identical embeddings from 8-bit tile products.

Equal vectors of a label collapse into one weighted class first. Classes of a
label are dealt into blocks, and every pair of blocks is one tile. A tile
multiplies 8-bit codes; each vector's measured quantisation error bounds how
far a product can be off, and only pairs that may reach the threshold are
computed in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import connected_components, sorted_groups, stored

BLOCK_ROWS = 1024
_STRIP = 256


def _quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes in -127 to 127, their scales and the length of what they miss."""
    scale = np.abs(unit).max(1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1)


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs of two blocks with cosine of at least `threshold`, strip by strip."""
    lengths = [np.linalg.norm(x, axis=1) for x in (left, right)]
    (a, scale_a, miss_a), (b, scale_b, miss_b) = (_quantise(x / n[:, None]) for x, n in zip((left, right), lengths))
    exact = np.float32 if left.shape[1] * 127**2 < 2**24 else np.float64  # every integer sum fits
    b = b.astype(exact).T
    for start in range(0, len(left), _STRIP):
        rows = slice(start, start + _STRIP)
        near = (a[rows].astype(exact) @ b) * scale_a[rows, None] * scale_b
        i, j = np.nonzero(near + miss_a[rows, None] + (1 + miss_a[rows, None]) * miss_b >= threshold - 1e-6)
        i += start
        for part in range(0, len(i), 65536):
            x, y = i[part:part + 65536], j[part:part + 65536]
            linked = np.einsum("nd,nd->n", left[x], right[y]) / (lengths[0][x] * lengths[1][y]) >= threshold
            yield x[linked], y[linked]


def _compare(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Per class and tile: the weight of its links, and a class of its group there."""
    for tile in sorted_groups(batches, "tile"):
        ids, weights, blocks = (tile[c].to_numpy() for c in ("class_id", "copies", "block"))
        vectors = np.array(tile["vector"].to_pylist(), np.float64)
        vectors /= np.abs(vectors).max(1, keepdims=True)
        left = np.flatnonzero(blocks == blocks.min())
        right = np.flatnonzero(blocks == blocks.max())
        links, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for x, y in linked_pairs(vectors[left], vectors[right], threshold):
            x, y = left[x], right[y]
            x, y = x[x != y], y[x != y]
            np.add.at(links, x, weights[y])
            if blocks.min() != blocks.max():
                np.add.at(links, y, weights[x])
            for row in np.unique(x):
                joined = np.unique(np.append(group[y[x == row]], group[row]))
                group[np.isin(group, joined)] = joined[0]
        found = links > 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[found]), pa.array(links[found]), pa.array(ids[group[found]])], ["class_id", "n_links", "other"])


def near_vector_components(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Links between vectors of one label with cosine of at least `threshold`.

    `vectors` needs vec_id, embedding and label; other columns are ignored.
    Returns vec_id, n_links (vectors linked directly), component_id (the
    smallest vec_id that links reach) and kept (vec_id is component_id).
    Vectors without a label, of length zero, or null or with a null or
    non-finite component link with nothing, and nor do vectors of different
    dimension. Work grows with the square of a label's distinct vectors.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(
        F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", "embedding", "label").withColumn("usable", usable)
    keys = [F.when(F.col("usable"), F.xxhash64(F.lit(seed), "label", "embedding")).alias(f"key{seed}") for seed in (1, 2)]
    keyed = rows.select(F.col("vec_id").cast("long"), *keys)
    classes = stored(
        rows.where("usable").groupBy("label", *keys).agg(
            F.min("vec_id").cast("long").alias("class_id"), F.count("*").alias("copies"),
            F.first(F.col("embedding").cast("array<double>")).alias("vector"))
        .withColumn("width", F.size("vector")), "vector-classes")
    blocks = classes.groupBy("label", "width").agg((F.count("*") / BLOCK_ROWS).cast("long").alias("last"))
    tiles = classes.join(F.broadcast(blocks), ["label", "width"]).withColumn(
        "block", F.pmod(F.xxhash64("class_id"), F.col("last") + 1)).select(
        "class_id", "copies", "vector", "block", F.explode(F.transform(
            F.sequence(F.lit(0).cast("long"), "last"),
            lambda other: F.xxhash64("label", "width", F.least("block", other), F.greatest("block", other)))).alias("tile"))
    found = stored(
        tiles.repartition("tile").sortWithinPartitions("tile")
        .mapInArrow(lambda batches: _compare(batches, threshold), "class_id long, n_links long, other long"), "vector-links")
    groups = connected_components(found.select(F.col("class_id").alias("a"), F.col("other").alias("b")))
    named = stored(
        classes.join(found.groupBy("class_id").agg(F.sum("n_links").alias("links")), "class_id", "left")
        .join(groups, F.col("class_id") == F.col("node"), "left")
        .select("key1", "key2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                F.coalesce("component", "class_id").alias("component_id")), "vector-links")
    return keyed.join(named, ["key1", "key2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))
