"""Intermediate tables and connected groups, kept in the shared scratch folder."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import new_scratch_folder


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a table to shared storage and read it back.

    Lost executors cost no recomputation of what came before, and joins see a
    plain scan, so that adaptive execution may broadcast it or split hot keys.
    """
    path = new_scratch_folder(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def with_row_number(table: DataFrame, name: str) -> DataFrame:
    """Add column `name`: the place of each row, from 0, in a table read from Parquet files.

    Places follow the order in which the rows were written. They are the same
    in every reading, however Spark packs the files into tasks.
    """
    path = F.col("_metadata.file_path")
    written = [F.regexp_extract(F.col("_metadata.file_name"), pattern, 1).try_cast("long").alias(c)
               for c, pattern in (("_task", r"^part-(\d+)"), ("_part", r"-c(\d+)\."))]
    files = table.groupBy(path.alias("_path"), *written).agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_task", "_part", "_path").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(files.select("_path", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")), "files")
    placed = table.select("*", path.alias("_path"), F.col("_metadata.row_index").alias("_index"))
    return placed.join(F.broadcast(starts), "_path").select(
        *table.columns, (F.col("_start") + F.col("_index")).alias(name))


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Cut batches sorted by `key` into one table per key value."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip(cuts, cuts[1:]):
            held.append(batch.slice(start, end - start))
            if end < len(keys):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of `edges` (a, b) can reach, as (node, component).

    Nodes are longs. Each round hangs all larger neighbours of a node, then all
    its smaller ones, under the smallest; rounds grow with the logarithm of the
    longest path. Nodes without an edge are not returned.
    """
    current = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "edges")
    state = None
    while True:
        found = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(found) == state or not found[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select("b", "b").distinct())
        state = tuple(found)
        both = current.union(current.select("b", "a"))
        lowest = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "edges")
        hung = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        current = stored(hung.distinct(), "edges")
        lowest = stored(current.groupBy("a").agg(F.min("b").alias("low")), "edges")
        hung = current.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        current = stored(hung.union(lowest).distinct(), "edges")
