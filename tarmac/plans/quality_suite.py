"""The warehouse's post-load quality suite: 34 rules over the four
dimensions and the fact.

Counts, windows and bands describe one dataset, so they are parameters
(`SuiteThresholds`); the defaults are the values the warehouse was designed
for. Each table is scanned once for all of its column rules, the foreign keys
of the fact included; duplicate-key rules run as their own small plans.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.codes import _col
from tarmac.operators.quality import (
    Rule,
    count_where,
    coverage_pct,
    duplicated_keys,
    flag_rate_pct,
    in_date_windows,
    orphans,
    row_count,
    run_rules,
    with_parent_found,
)

Q3_WINDOWS = (("2022-07-01", "2022-09-30"), ("2023-07-01", "2023-09-30"))


# Foreign keys of the fact: column, dimension and its key.
FOREIGN_KEYS = (
    ("airline_code", "dim_airline", "airline_code"),
    ("origin_airport_code", "dim_airport", "airport_code"),
    ("dest_airport_code", "dim_airport", "airport_code"),
    ("flight_date", "dim_date", "flight_date"),
    ("weather_category_id", "dim_weather", "category_id"),
)


@dataclass
class SuiteThresholds:
    airlines: int = 17
    min_airports: int = 360
    min_name_coverage_pct: float = 99.5
    dates: int = 184
    holidays: int = 4
    date_windows: tuple[tuple[str, str], ...] = Q3_WINDOWS
    weather_categories: int = 13
    min_fact_rows: int = 3_500_000
    min_weather_coverage_pct: float = 99.0
    delay_rate_band: tuple[float, float] = (20.0, 40.0)
    nulls_are_orphans: bool = True


def sql_len(c) -> F.Column:
    """Length ignoring trailing blanks, as SQL Server's LEN counts."""
    return F.length(F.rtrim(_col(c)))


def zero(v):
    return v == 0


def suite_rules(t: SuiteThresholds) -> list[Rule]:
    lo, hi = t.delay_rate_band

    def outside(col: str):
        return count_where(~in_date_windows(col, t.date_windows))

    return [
        Rule(1, "dim_airline", f"row count = {t.airlines}", row_count(), lambda v: v == t.airlines),
        Rule(2, "dim_airline", "airline_name not NULL", count_where(F.col("airline_name").isNull()), zero),
        Rule(3, "dim_airline", "airline_code length <= 2", count_where(sql_len("airline_code") > 2), zero),
        Rule(4, "dim_airline", "airline_code unique", None, zero),
        Rule(5, "dim_airport", f"row count >= {t.min_airports}", row_count(), lambda v: v >= t.min_airports),
        Rule(6, "dim_airport", "airport_code unique", None, zero),
        Rule(7, "dim_airport", "latitude and longitude not NULL",
             count_where(F.col("latitude").isNull() | F.col("longitude").isNull()), zero),
        Rule(8, "dim_airport", "timezone not NULL", count_where(F.col("timezone").isNull()), zero),
        Rule(9, "dim_airport", "state length = 2",
             count_where(F.col("state").isNotNull() & (sql_len("state") != 2)), zero),
        Rule(10, "dim_airport", f"airport_name coverage >= {t.min_name_coverage_pct}%",
             coverage_pct("airport_name"), lambda v: v >= t.min_name_coverage_pct),
        Rule(11, "dim_date", f"row count = {t.dates}", row_count(), lambda v: v == t.dates),
        Rule(12, "dim_date", "flight_date unique", None, zero),
        Rule(13, "dim_date", f"{t.holidays} holidays", count_where(F.col("is_us_holiday")),
             lambda v: v == t.holidays),
        Rule(14, "dim_date", "dates inside the load windows", outside("flight_date"), zero),
        Rule(15, "dim_weather", f"row count = {t.weather_categories}", row_count(),
             lambda v: v == t.weather_categories),
        Rule(16, "dim_weather", "category_id unique", None, zero),
        Rule(17, "dim_weather", "weather_category not NULL",
             count_where(F.col("weather_category").isNull()), zero),
        Rule(18, "dim_weather", "is_adverse is 0 or 1",
             count_where(~F.col("is_adverse").cast("int").isin(0, 1)), zero),
        Rule(19, "fact_flights", f"row count >= {t.min_fact_rows}", row_count(),
             lambda v: v >= t.min_fact_rows),
        *(Rule(20 + i, "fact_flights", f"{col} exists in {dim}", orphans(col, t.nulls_are_orphans), zero)
          for i, (col, dim, _) in enumerate(FOREIGN_KEYS)),
        Rule(25, "fact_flights", "delayed only when arr_delay > 15",
             count_where(F.col("is_delayed") & (F.col("arr_delay") <= 15)), zero),
        Rule(26, "fact_flights", "carrier_delay not NULL", count_where(F.col("carrier_delay").isNull()), zero),
        Rule(27, "fact_flights", f"weather coverage >= {t.min_weather_coverage_pct}%",
             coverage_pct("weather_category_id"), lambda v: v >= t.min_weather_coverage_pct),
        Rule(28, "fact_flights", "cancelled not NULL", count_where(F.col("cancelled").isNull()), zero),
        Rule(29, "fact_flights", "cancellation_reason only when cancelled",
             count_where(F.col("cancellation_reason").isNotNull() & ~F.col("cancelled")), zero),
        Rule(30, "fact_flights", "diverted not NULL", count_where(F.col("diverted").isNull()), zero),
        Rule(31, "fact_flights", "distance > 0", count_where(F.col("distance") <= 0), zero),
        Rule(32, "fact_flights", "air_time > 0", count_where(F.col("air_time") <= 0), zero),
        Rule(33, "fact_flights", "dates inside the load windows", outside("flight_date"), zero),
        Rule(34, "fact_flights", f"delay rate between {lo}% and {hi}%", flag_rate_pct("is_delayed"),
             lambda v: v.between(lo, hi)),
    ]


def run_quality_suite(tables: dict[str, DataFrame], t: SuiteThresholds | None = None,
                      bounds: dict[str, int] | None = None) -> DataFrame:
    """(rule_no, table_name, rule, value, passed) for all 34 rules; every
    rule runs whatever the others give."""
    t = t or SuiteThresholds()
    bounds = bounds or {}
    fact = tables["fact_flights"]
    for col, dim, key in FOREIGN_KEYS:
        fact = with_parent_found(fact, col, tables[dim], key, bounds.get(dim))
    derived = {
        4: duplicated_keys(tables["dim_airline"], "airline_code"),
        6: duplicated_keys(tables["dim_airport"], "airport_code"),
        12: duplicated_keys(tables["dim_date"], "flight_date"),
        16: duplicated_keys(tables["dim_weather"], "category_id"),
    }
    return run_rules({**tables, "fact_flights": fact}, suite_rules(t), derived)
