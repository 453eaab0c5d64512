"""Gap-free surrogate ids in file-name then row order.

Rows are grouped into chunks of (file, row_num range). Counting rows per
chunk and taking a running total over that small table gives each chunk's
first id; `row_number` within a chunk adds the rest. No window ever spans a
whole file or the whole table, so a file holding a third of all rows is still
numbered by many tasks, and the ids do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_ROWS = 1 << 20


def chunk_of(pos: Column | str, chunk_rows: int = CHUNK_ROWS) -> Column:
    pos = F.col(pos) if isinstance(pos, str) else pos
    return F.floor(pos / F.lit(chunk_rows)).cast("long")


def chunk_offsets(counts: DataFrame, file_col: str, count_col: str,
                  start: int | Column = 1) -> DataFrame:
    """First id of each (file, chunk) from per-chunk row counts.

    `counts` has one row per (file, _chunk): a table whose size is the input
    size divided by the chunk size, so the global running total runs over a
    small table.
    """
    w = (Window.orderBy(file_col, "_chunk")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return counts.withColumn(
        "_first_id",
        start_col.cast("long") + F.sum(count_col).over(w) - F.col(count_col))


def assign_ids(df: DataFrame, file_col: str = "source_file", pos_col: str = "row_num",
               start: int | Column = 1, id_col: str = "flight_id",
               chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Number rows start, start+1, ... ordered by (file_col, pos_col)."""
    df = df.withColumn("_chunk", chunk_of(pos_col, chunk_rows))
    counts = df.groupBy(file_col, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    return number_within_chunks(df, chunk_offsets(counts, file_col, "_n", start),
                                file_col, pos_col, id_col)


def number_within_chunks(df: DataFrame, offsets: DataFrame, file_col: str, pos_col: str,
                         id_col: str) -> DataFrame:
    """Join chunk offsets back and add the row's rank within its chunk.

    The join and the window share the (file, chunk) partitioning, so the rows
    are shuffled once.
    """
    w = Window.partitionBy(file_col, "_chunk").orderBy(pos_col)
    return (df.join(offsets.select(file_col, "_chunk", "_first_id"), [file_col, "_chunk"])
            .withColumn(id_col, (F.col("_first_id") + F.row_number().over(w) - 1).cast("long"))
            .drop("_chunk", "_first_id"))
