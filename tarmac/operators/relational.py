"""Relational building blocks: first row per key, bounded broadcast, code universes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A side is broadcast only when a cheap bound on its rows is at most this.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_bounded(df: DataFrame, bound_rows: int | None,
                      max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only when `bound_rows`, a proven upper bound on the
    rows of `df` (for example the size of the directory it was built from),
    is small enough; otherwise leave the join strategy to the planner and AQE."""
    if bound_rows is not None and bound_rows <= max_rows:
        return F.broadcast(df)
    return df


def keep_first(df: DataFrame, keys: list[str] | tuple[str, ...],
               order: list[str | Column] | tuple[str | Column, ...]) -> DataFrame:
    """One row per key: the row that is smallest in `order`.

    An aggregate with `min_by` instead of a window or `dropDuplicates`: the
    winner is deterministic, map-side partial aggregation shrinks a hot key
    before the shuffle, and no task ever holds a whole group.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return (df.groupBy(*keys)
            .agg(F.min_by(F.struct(*rest), F.struct(*order_cols)).alias("_first"))
            .select(*keys, "_first.*"))


def key_universe(df: DataFrame, cols: list[str], name: str = "code") -> DataFrame:
    """Distinct non-NULL values of several columns, in one scan, with a flag
    per column telling where each value occurs."""
    tagged = df.select(F.explode(F.array(*[
        F.struct(F.col(c).alias(name), F.lit(i).alias("_src")) for i, c in enumerate(cols)
    ])).alias("_v")).select("_v.*").filter(F.col(name).isNotNull())
    return tagged.groupBy(name).agg(*[
        F.max(F.col("_src") == i).alias(f"as_{c}") for i, c in enumerate(cols)
    ])
