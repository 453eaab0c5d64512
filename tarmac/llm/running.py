"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_total_before(rows: DataFrame, group: str, key: str, value: str, name: str) -> DataFrame:
    """Add column `name`: the sum of `value` over the rows of `group` before each row.

    Rows are taken in the order of the long `key`, which should be a hash; ties
    are ordered by the remaining columns. The hash deals each group into 256
    cells of 256 small cells, whose sums are added up first, so that no task
    holds a group. `group` must not be null.
    """
    cells = rows.withColumn("_cell", F.shiftrightunsigned(key, 56).cast("int")).withColumn(
        "_small", F.shiftrightunsigned(key, 48).bitwiseAND(F.lit(255)).cast("int"))
    small = cells.groupBy(group, "_cell", "_small").agg(F.sum(value).alias("_sum"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    large = small.groupBy(group, "_cell").agg(F.sum("_sum").alias("_sum"))
    large = large.select(group, "_cell", F.coalesce(F.sum("_sum").over(
        earlier.partitionBy(group).orderBy("_cell")), F.lit(0)).alias("_large_before"))
    small = small.select(group, "_cell", "_small", F.coalesce(F.sum("_sum").over(
        earlier.partitionBy(group, "_cell").orderBy("_small")), F.lit(0)).alias("_small_before"))
    order = [key, *(c for c in rows.columns if c != key)]
    inside = F.coalesce(F.sum(value).over(
        earlier.partitionBy(group, "_cell", "_small").orderBy(*order)), F.lit(0))
    return (cells.withColumn("_inside", inside)
            .join(small, [group, "_cell", "_small"]).join(large, [group, "_cell"])
            .select(*rows.columns, (F.col("_inside") + F.col("_small_before") + F.col("_large_before")).alias(name)))
