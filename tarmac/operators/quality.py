"""Data-quality rules and audits as DataFrames.

A rule measures one number over a table and judges it with a predicate; a
NULL measure fails. Rules over the same table are fused into one aggregate
(one scan per table), then unpivoted into one row per rule, so a failing
rule never stops the others and the fact is read once for all of its rules.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.relational import broadcast_bounded


@dataclass
class Rule:
    """One check: `measure` is an aggregate Column over `table` (or a
    callable building the value from the tables), `passes` judges it."""

    number: int
    table: str
    name: str
    measure: Column | Callable[[dict[str, DataFrame]], Column]
    passes: Callable[[Column], Column]


# ------------------------------------------------------------ measures

def row_count() -> Column:
    return F.count(F.lit(1)).cast("double")


def count_where(cond: Column) -> Column:
    """Rows where cond is true (NULL counts as not true)."""
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("double")


def duplicated_keys(table: DataFrame, key: str) -> DataFrame:
    """Number of keys occurring more than once (not surplus rows), one row."""
    return (table.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
            .agg(F.count(F.lit(1)).cast("double").alias("value")))


def with_parent_found(child: DataFrame, col: str, parent: DataFrame, key: str,
                      parent_bound: int | None = None) -> DataFrame:
    """Add `<col>_found`: whether some row of `parent` has the value of `col`
    as its `key`. A NULL is never found. The rows of `child` stay as they are."""
    keys = parent.select(F.col(key).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    joined = child.join(broadcast_bounded(keys, parent_bound), F.col(col) == F.col("_k"), "left")
    return joined.withColumn(f"{col}_found", F.col("_k").isNotNull()).drop("_k")


def orphans(col: str, nulls_are_orphans: bool = True) -> Column:
    """Rows without a parent, after `with_parent_found`; a NULL key counts as
    an orphan by default."""
    missing = ~F.col(f"{col}_found")
    return count_where(missing if nulls_are_orphans else missing & F.col(col).isNotNull())


def coverage_pct(col: str) -> Column:
    """100 * non-NULL rows / all rows; NULL for an empty table."""
    return F.try_divide(F.count(col) * 100.0, F.count(F.lit(1)).cast("double"))


def flag_rate_pct(flag: str) -> Column:
    """100 * true / non-NULL, rounded half up to two decimals; NULL when none."""
    ratio = F.try_divide(F.count_if(F.col(flag)).cast("decimal(38,6)") * 100,
                         F.count(flag).cast("decimal(38,0)"))
    return F.round(ratio, 2).cast("decimal(5,2)").cast("double")


def in_date_windows(col: str, windows: tuple[tuple[str, str], ...]) -> Column:
    """The date lies in one of the closed ranges."""
    c = F.col(col)
    cond = F.lit(False)
    for lo, hi in windows:
        cond = cond | c.between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))
    return cond


# ------------------------------------------------------------ running

def run_rules(tables: dict[str, DataFrame], rules: list[Rule],
              derived: dict[int, DataFrame] | None = None) -> DataFrame:
    """(rule_no, table_name, rule, value, passed) for every rule.

    Column rules on the same table share one aggregate; `derived` supplies
    one-row frames (column 'value') for rules needing their own plan, such
    as duplicate keys or foreign keys.
    """
    derived = derived or {}
    parts = []
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        if r.number in derived:
            d = derived[r.number].select(
                F.lit(r.number).alias("rule_no"), F.lit(r.table).alias("table_name"),
                F.lit(r.name).alias("rule"), F.col("value").cast("double").alias("value"))
            parts.append((d, r))
        else:
            by_table.setdefault(r.table, []).append(r)
    frames = []
    for table, rs in by_table.items():
        wide = tables[table].agg(*[r.measure.cast("double").alias(f"r{r.number}") for r in rs])
        long = wide.select(F.explode(F.array(*[
            F.struct(F.lit(r.number).alias("rule_no"), F.lit(r.table).alias("table_name"),
                     F.lit(r.name).alias("rule"), F.col(f"r{r.number}").alias("value"))
            for r in rs])).alias("x")).select("x.*")
        frames.append(long)
    frames += [d for d, _ in parts]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    verdict = None
    for r in rules:
        cond = (F.col("rule_no") == r.number)
        judged = F.coalesce(r.passes(F.col("value")), F.lit(False))
        verdict = F.when(cond, judged) if verdict is None else verdict.when(cond, judged)
    return (out.withColumn("passed", F.when(F.col("value").isNull(), F.lit(False)).otherwise(verdict))
            .select(F.col("rule_no").cast("int"), "table_name", "rule", "value", "passed"))


def overall_verdict(results: DataFrame) -> DataFrame:
    """One row: every rule passed."""
    return results.agg(F.bool_and("passed").alias("all_passed"),
                       F.count_if(~F.col("passed")).alias("failed_rules"))


# ------------------------------------------------------------ audits

def merge_single_rows(frames: list[DataFrame]) -> DataFrame:
    """Combine one-row aggregates with distinct columns into one row (a
    union then one aggregate, instead of joining them)."""
    u = frames[0]
    for f in frames[1:]:
        u = u.unionByName(f, allowMissingColumns=True)
    return u.agg(*[F.max(c).alias(c) for c in u.columns])


def audit_fact_batch(fact: DataFrame, min_coverage: float = 99.0,
                     rate_band: tuple[float, float] = (20.0, 40.0)) -> DataFrame:
    """Per source file: weather coverage, delay rate and flown flights with
    no arrival delay, with warning flags (a NULL measure gives false)."""
    per_file = fact.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        (F.count("weather_category_id") * 100.0 / F.count(F.lit(1))).alias("weather_coverage_pct"),
        F.try_divide(F.count_if(F.col("is_delayed")) * 100.0,
                     F.count("is_delayed").cast("double")).alias("delay_rate_pct"),
        F.count_if(F.col("arr_delay").isNull() & ~F.col("cancelled") & ~F.col("diverted"))
        .alias("null_arrival_flown"))
    lo, hi = rate_band
    return per_file.select(
        "source_file", "fact_rows", "weather_coverage_pct", "delay_rate_pct", "null_arrival_flown",
        F.coalesce(F.col("weather_coverage_pct") >= min_coverage, F.lit(False)).alias("weather_ok"),
        F.coalesce(F.col("delay_rate_pct").between(lo, hi), F.lit(False)).alias("delay_rate_ok"),
        F.coalesce(F.col("null_arrival_flown") == 0, F.lit(False)).alias("arrival_ok"))


def audit_dim_airport(dim_airport: DataFrame, observed_codes: DataFrame,
                      min_name_coverage: float = 99.499) -> DataFrame:
    """One row of airport-dimension warnings against the observed codes."""
    dim = dim_airport.agg(
        F.count(F.lit(1)).alias("airports"),
        F.count_if(F.col("timezone").isNull()).alias("missing_timezone"),
        F.count_if(F.col("latitude").isNull() | F.col("longitude").isNull()).alias("null_coordinates"),
        F.count_if(F.col("state").isNotNull() & (F.length("state") != 2)).alias("bad_state"),
        F.count("airport_name").alias("_named"))
    dups = (dim_airport.groupBy("airport_code").count().filter("count > 1")
            .agg(F.count(F.lit(1)).alias("duplicate_codes")))
    obs = observed_codes.agg(F.count(F.lit(1)).alias("observed_codes"))
    unmatched = (observed_codes.join(dim_airport.select(F.col("airport_code").alias("code")), "code",
                                     "left_anti").agg(F.count(F.lit(1)).alias("unmatched_codes")))
    one = merge_single_rows([dim, dups, obs, unmatched])
    pct = F.try_divide(F.col("_named") * 100.0, F.col("observed_codes").cast("double"))
    return one.select(
        "observed_codes", "airports", "missing_timezone", "duplicate_codes", "null_coordinates",
        "bad_state", pct.alias("name_coverage_pct"),
        F.coalesce(pct >= min_name_coverage, F.lit(False)).alias("coverage_ok"), "unmatched_codes")
