"""Aircraft on their way through the day: what a late arrival does to the next departure.

Flights are put in order by the moment of their scheduled departure. Clock times
are local to the origin, so they are taken to one clock first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.codes import normalize_code
from tarmac.functions.dates import parse_mixed_date
from tarmac.functions.flights import flag, nan_to_null
from tarmac.operators.relational import keep_first

LATE_MINUTES = 15


def clock_time(date: Column, hhmm: Column) -> Column:
    """A date with an HHMM time as a zone-less timestamp; 2400 is 0000 of the same
    date, and an impossible time gives NULL."""
    hhmm = F.when(hhmm == 2400, 0).otherwise(hhmm)
    valid = hhmm.between(0, 2359) & (hhmm % 100 < 60)
    return F.when(valid, F.try_make_timestamp_ntz(
        F.year(date), F.month(date), F.day(date), F.floor(hhmm / 100).cast("int"), (hhmm % 100).cast("int"), F.lit(0)))


def departure_instant(date: Column, hhmm: Column, timezone: Column) -> Column:
    """The moment of a departure at a local time, on the clock of UTC."""
    return F.convert_timezone(timezone, F.lit("UTC"), clock_time(date, hhmm))


def flown_legs(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights that were flown by a known aircraft from an airport with a time zone.

    `airports` gives airport_code and timezone. Legs equal in aircraft, instant,
    origin and destination count once, the first by file and row.
    """
    zones = airports.select(F.col("airport_code").alias("origin"), "timezone").where("timezone is not null")
    legs = flights.where(~flag("cancelled") & ~flag("diverted")).select(
        "source_file", "row_num", normalize_code("tail_num").alias("aircraft"), normalize_code("origin").alias("origin"),
        normalize_code("dest").alias("dest"), parse_mixed_date("fl_date").alias("flight_date"), "crs_dep_time",
        *[F.coalesce(nan_to_null(c), F.lit(0.0)).alias(c) for c in ("arr_delay", "dep_delay")])
    placed = legs.where("aircraft <> ''").join(zones, "origin").withColumn(
        "instant", departure_instant(F.col("flight_date"), F.col("crs_dep_time"), F.col("timezone"))).where("instant is not null")
    return keep_first(placed.drop("crs_dep_time", "timezone"), ["aircraft", "instant", "origin", "dest"], ["source_file", "row_num"])


def delay_propagation(legs: DataFrame) -> DataFrame:
    """Per airport where an aircraft arrived and left again on the same date: how
    often it came late, how often it then left late too, and the delay it carried on."""
    order = Window.partitionBy("aircraft", "flight_date").orderBy("instant", "source_file", "row_num")
    following = F.lead(F.struct("origin", "dep_delay")).over(order)
    turns = legs.select("dest", "arr_delay", following.alias("next")).where("next.origin = dest").select(
        F.col("dest").alias("airport_code"), F.col("arr_delay").alias("arrived"), F.col("next.dep_delay").alias("left"))
    carried = F.greatest(F.least("arrived", "left"), F.lit(0.0))
    late = F.col("arrived") > LATE_MINUTES
    return turns.groupBy("airport_code").agg(
        F.count(F.lit(1)).alias("turnarounds"), F.count_if(late).alias("late_arrivals"),
        F.count_if(late & (F.col("left") > LATE_MINUTES)).alias("late_both"), F.sum(carried).alias("carried_minutes"),
        F.try_divide(100 * F.sum(carried), F.sum(F.greatest("left", F.lit(0.0)))).alias("carried_share_pct"))
