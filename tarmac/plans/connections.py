"""Planned connections between two flights of an airline, and how many of them break.

Moments are whole minutes on one clock. A flight meets the departures of the next
hours by time slot, so the work grows with the traffic of an airport within a few
hours, not with the number of days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.codes import normalize_code
from tarmac.functions.dates import parse_mixed_date
from tarmac.functions.flights import flag, nan_to_null
from tarmac.operators.relational import keep_first
from tarmac.plans.rotations import departure_instant

SHORTEST, LONGEST = 30, 180


def planned_flights(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights with a planned departure and arrival (minutes), each once.

    `airports` gives airport_code and timezone. Flights equal in carrier, number,
    origin, destination and planned departure count once, the first by file and row.
    """
    zones = airports.select(F.col("airport_code").alias("origin"), "timezone").where("timezone is not null")
    minutes = F.col("crs_elapsed_time")
    planned = flights.where((minutes > 0) & (minutes < float("inf")) & ~F.isnan(minutes)).select(
        "source_file", "row_num", normalize_code("op_unique_carrier").alias("airline_code"), "op_carrier_fl_num",
        normalize_code("origin").alias("origin"), normalize_code("dest").alias("dest"),
        parse_mixed_date("fl_date").alias("date"), "crs_dep_time", "crs_elapsed_time",
        flag("cancelled").alias("cancelled"), flag("diverted").alias("diverted"),
        *[F.coalesce(nan_to_null(c), F.lit(0.0)).alias(c) for c in ("arr_delay", "dep_delay")])
    instant = departure_instant(F.col("date"), F.col("crs_dep_time"), F.col("timezone"))
    placed = planned.where("airline_code <> '' and dest <> ''").join(zones, "origin").withColumn(
        "departs", F.timestamp_diff("MINUTE", F.lit("1970-01-01").cast("timestamp_ntz"), instant)).where("departs is not null")
    first = keep_first(placed.drop("date", "crs_dep_time", "timezone"),
                       ["airline_code", "op_carrier_fl_num", "origin", "dest", "departs"], ["source_file", "row_num"])
    return first.withColumn("arrives", F.col("departs") + F.col("crs_elapsed_time"))


def connection_reliability(flights: DataFrame) -> DataFrame:
    """Per airport and airline: planned connections, those disrupted by a cancelled
    or diverted flight, and those missed because too little time was left.

    A connection leaves 30 to 180 minutes after the planned arrival, and not for
    where the first flight came from.
    """
    def slot(minute: Column) -> Column:
        return F.floor(minute / LONGEST)

    first = flights.select("airline_code", F.col("dest").alias("airport_code"), F.col("origin").alias("came_from"), "arrives", "arr_delay",
                           (F.col("cancelled") | F.col("diverted")).alias("first_failed"),
                           F.explode(F.sequence(slot(F.col("arrives") + SHORTEST), slot(F.col("arrives") + LONGEST))).alias("slot"))
    second = flights.select("airline_code", F.col("origin").alias("airport_code"), F.col("dest").alias("goes_to"), "departs", "dep_delay",
                            F.col("cancelled").alias("second_failed"), slot(F.col("departs")).alias("slot"))
    gap = F.col("departs") - F.col("arrives")
    pairs = first.join(second, ["airline_code", "airport_code", "slot"]).where(
        gap.between(SHORTEST, LONGEST) & (F.col("goes_to") != F.col("came_from")))
    disrupted = F.col("first_failed") | F.col("second_failed")
    missed = ~disrupted & (gap - F.col("arr_delay") + F.col("dep_delay") < SHORTEST)
    return pairs.groupBy("airport_code", "airline_code").agg(
        F.count(F.lit(1)).alias("connections"), F.count_if(disrupted).alias("disrupted"), F.count_if(missed).alias("missed"),
        (100 * F.count_if(disrupted | missed) / F.count(F.lit(1))).alias("broken_pct"))
