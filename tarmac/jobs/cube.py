"""Cube jobs: star rows, totals, slices, rollups and dimension members.

Every job takes (spark, folder) and returns a lazy DataFrame, except where a
written aggregate table is the point (`key_grain_aggregate`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import cube
from tarmac.plans.loads import build_dimensions
from tarmac.plans.model import FlightModel
from tarmac.plans.warehouse import DIMENSION_KEYS
from tarmac.session import new_scratch_folder, stored


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each fact row with its airline, airport (two roles), date and weather attributes."""
    m = FlightModel(spark, folder)
    return cube.star_join(m.fact(), m.airline_side(), m.airport_side(), m.dim_weather())


def measure_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Grand totals of the sixteen measures and the flight count."""
    return cube.measure_totals(FlightModel(spark, folder).partial_totals())


def slice_and_dice(spark: SparkSession, folder: str, by: tuple[str, ...] = ("origin_state", "time_block"),
                   where: dict | None = None) -> DataFrame:
    """Measures grouped by star attributes under a filter; by default adverse
    weather in 2023 by origin state and part of day."""
    m = FlightModel(spark, folder)
    where = {"year": 2023, "is_adverse": True} if where is None else where
    needs_city = any(c in ("origin_city", "dest_city") for c in list(by) + list(where))
    dims = {"airline": m.airline_side(), "airport": m.airport_side(with_city=needs_city),
            "weather": m.dim_weather()}
    return cube.slice_and_dice(m.fact_measures(), dims, list(by), where)


def date_hierarchy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Month, quarter, year subtotals and the grand total."""
    return cube.date_hierarchy_rollup(FlightModel(spark, folder).fact_measures())


def cross_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Airline by part of day with every All level."""
    return cube.cross_totals(FlightModel(spark, folder).fact_measures())


def weather_unknown_member(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per weather category with flights lacking weather under Unknown."""
    m = FlightModel(spark, folder)
    return cube.weather_unknown_member(m.fact_measures(), m.dim_weather())


def key_grain_aggregate(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """All measures at the grain of the five keys, written as a table for
    reuse by coarser queries and returned as read back."""
    out = out or new_scratch_folder(spark, "key-grain-aggregate")
    (cube.key_grain_aggregate(FlightModel(spark, folder).fact_measures())
     .sortWithinPartitions("flight_date").write.mode("overwrite").parquet(out))
    return spark.read.parquet(out)


def dimension_members(spark: SparkSession, folder: str) -> DataFrame:
    """Members of each browsable attribute in key order; fails on a repeated key."""
    attributes = {"dim_airline": ("airline_name",), "dim_airport": ("city", "state", "timezone", "type"),
                  "dim_date": ("year", "quarter", "month", "day_of_week"), "dim_weather": ("weather_category",)}
    dims = build_dimensions(FlightModel(spark, folder))
    return cube.dimension_members({
        name: (stored(dims[name], name), DIMENSION_KEYS[name], attrs) for name, attrs in attributes.items()})
