"""The enriched flight fact.

Plan shape, per output:

1. One narrow scan of the flight rows: codes normalized, date parsed, hour
   and part of day derived, NaN turned into NULL; all native expressions.
2. Airport and carrier membership by broadcast joins against the dimension
   codes (their size is bounded by the dictionaries they come from).
3. One aggregate per (file, row chunk) that counts kept rows and the two
   file-rejecting faults (an unreadable date anywhere in the file, a kept row
   with an unknown carrier). That small table gives both the file verdicts
   and each chunk's first id.
4. Kept rows joined to the de-duplicated weather on (origin, date, hour), then
   to the chunk offsets of accepted files, and numbered with a window per chunk.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tarmac.functions.codes import normalize_code, strip
from tarmac.functions.dates import parse_mixed_date
from tarmac.functions.flights import (
    cancellation_reason,
    elapsed_minutes,
    flag,
    hhmm_to_hour,
    is_delayed,
    nan_to_null,
    time_block,
)
from tarmac.operators.ids import CHUNK_ROWS, chunk_of, chunk_offsets, number_within_chunks
from tarmac.operators.relational import broadcast_bounded
from tarmac.plans.dimensions import known_airline_codes, known_airport_codes
from tarmac.plans.weather import attach_weather, weather_readings

CAUSE_COLUMNS = ("carrier_delay", "weather_delay", "nas_delay", "security_delay",
                 "late_aircraft_delay")
KEPT_MEASURES = ("taxi_out", "taxi_in", "crs_elapsed_time", "air_time", "distance")

FACT_COLUMNS = (
    "flight_id", "airline_code", "origin_airport_code", "dest_airport_code", "flight_date",
    "weather_category_id", "arr_delay", "dep_delay", "carrier_delay", "weather_delay",
    "nas_delay", "security_delay", "late_aircraft_delay", "taxi_out", "taxi_in",
    "elapsed_time", "crs_elapsed_time", "air_time", "distance", "dep_hour", "time_block",
    "cancelled", "cancellation_code", "cancellation_reason", "diverted", "is_delayed",
    "temperature_c", "precipitation_mm", "windspeed_kmh", "source_file",
)


def prepare_flights(flights: DataFrame) -> DataFrame:
    """Per flight row: normalized codes, parsed date, departure hour and block,
    measures with NaN as NULL, and the raw cancellation code."""
    measures = ("arr_delay", "dep_delay") + CAUSE_COLUMNS + KEPT_MEASURES
    hour = hhmm_to_hour("crs_dep_time")
    return flights.select(
        "source_file", "row_num",
        normalize_code("op_unique_carrier").alias("airline_code"),
        normalize_code("origin").alias("origin_code"),
        normalize_code("dest").alias("dest_code"),
        parse_mixed_date("fl_date").alias("flight_date"),
        hour.alias("dep_hour"),
        time_block(hour).alias("time_block"),
        *[nan_to_null(c).alias(c) for c in measures],
        F.col("cancelled").alias("cancelled_raw"),
        F.col("diverted").alias("diverted_raw"),
        "cancellation_code",
    )


@dataclass
class Membership:
    """The dimension keys flights are checked against, with row bounds that
    decide whether each side may be broadcast."""

    airport_codes: DataFrame
    airline_codes: DataFrame
    airport_bound: int | None = None
    airline_bound: int | None = None


def membership(airport_directory: DataFrame, airline_directory: DataFrame,
               airport_bound: int | None = None, airline_bound: int | None = None) -> Membership:
    """Dimension membership from the dictionaries alone (see
    `known_airport_codes`); equal to checking against the built dimensions."""
    return Membership(known_airport_codes(airport_directory),
                      known_airline_codes(airline_directory), airport_bound, airline_bound)


def classify(prepared: DataFrame, m: Membership) -> DataFrame:
    """Add origin_known, dest_known, carrier_known and kept (both airports known)."""
    airports = broadcast_bounded(m.airport_codes, m.airport_bound)
    airlines = broadcast_bounded(m.airline_codes, m.airline_bound)
    o = airports.select(F.col("airport_code").alias("_o"))
    d = airports.select(F.col("airport_code").alias("_d"))
    a = airlines.select(F.col("airline_code").alias("_a"))
    return (prepared
            .join(o, F.col("origin_code") == F.col("_o"), "left")
            .join(d, F.col("dest_code") == F.col("_d"), "left")
            .join(a, F.col("airline_code") == F.col("_a"), "left")
            .withColumn("origin_known", F.col("_o").isNotNull())
            .withColumn("dest_known", F.col("_d").isNotNull())
            .withColumn("carrier_known", F.col("_a").isNotNull())
            .withColumn("kept", F.col("origin_known") & F.col("dest_known"))
            .drop("_o", "_d", "_a"))


def chunked(classified: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Rows tagged with their (file, row chunk) and hash-partitioned on it,
    the partitioning both the offset join and the numbering window need, so
    the wide rows are shuffled once."""
    return (classified.withColumn("_chunk", chunk_of("row_num", chunk_rows))
            .repartition("source_file", "_chunk"))


def chunk_stats(classified: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Per (source_file, row chunk): kept rows and file-rejecting faults,
    with the whole file's verdict (`accepted`). Counted from a narrow scan
    with map-side partial aggregation, so only per-chunk partial counts are
    shuffled."""
    stats = (classified.withColumn("_chunk", chunk_of("row_num", chunk_rows))
             .groupBy("source_file", "_chunk")
             .agg(F.count(F.lit(1)).alias("_rows"),
                  F.count_if(F.col("kept")).alias("_kept"),
                  F.count_if(F.col("flight_date").isNull()).alias("_bad_dates"),
                  F.count_if(F.col("kept") & F.col("unfit") if "unfit" in classified.columns else F.lit(False))
                  .alias("_unfit"),
                  F.count_if(F.col("kept") & F.col("airline_code").isNotNull()
                             & ~F.col("carrier_known")).alias("_bad_carriers")))
    per_file = Window.partitionBy("source_file")
    return stats.withColumn(
        "accepted",
        (F.sum(F.col("_bad_dates") + F.col("_bad_carriers") + F.col("_unfit")).over(per_file) == 0))


def file_outcomes(classified: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Per delivered file: rows, kept rows, faults and whether it is accepted."""
    return outcomes_of(chunk_stats(classified, chunk_rows))


def outcomes_of(stats: DataFrame) -> DataFrame:
    """File outcomes from the counts of `chunk_stats`."""
    return (stats.groupBy("source_file")
            .agg(F.sum("_rows").alias("rows"), F.sum("_kept").alias("kept_rows"),
                 F.sum("_bad_dates").alias("bad_dates"),
                 F.sum("_bad_carriers").alias("unknown_carrier_rows"),
                 F.sum("_unfit").alias("unfit_readings"),
                 F.min("accepted").alias("accepted")))


def number_kept(classified: DataFrame, start: int | Column = 1,
                chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Kept rows of accepted files with gap-free flight_id from `start`, in
    file-name then row order."""
    return number_counted(classified, chunk_stats(classified, chunk_rows).filter("accepted"), start, chunk_rows)


def number_counted(classified: DataFrame, stats: DataFrame, start: int | Column = 1,
                   chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Kept rows of the files that `stats` (of `chunk_stats`) holds, numbered from `start`."""
    offsets = chunk_offsets(stats, "source_file", "_kept", start)
    return number_within_chunks(chunked(classified, chunk_rows).filter("kept"), offsets, "source_file", "row_num",
                                "flight_id")


def kept_of_accepted(classified: DataFrame) -> DataFrame:
    """Kept rows of accepted files, without ids and without a shuffle of the
    rows; the planner broadcasts the names of rejected files if they are few."""
    rejected = file_outcomes(classified).filter("not accepted").select("source_file")
    return classified.filter("kept").join(rejected, "source_file", "left_anti")


#: Fact column, weather reading and decimal type of each stored reading.
READINGS = (("temperature_c", "temperature_2m", DecimalType(4, 1)),
            ("precipitation_mm", "precipitation", DecimalType(5, 2)),
            ("windspeed_kmh", "windspeed_10m", DecimalType(5, 2)))


def fits(reading: Column, decimal: DecimalType) -> Column:
    """Whether a reading, rounded to the scale, fits; NULL and NaN do."""
    limit = 10.0 ** (decimal.precision - decimal.scale) - 0.5 * 10.0 ** -decimal.scale
    return F.coalesce(F.isnan(reading) | (F.abs(reading) < limit), F.lit(True))


def readings_too_large(readings: DataFrame) -> DataFrame:
    """Hourly readings of which at least one does not fit its fact column."""
    return readings.filter(~(fits(F.col("temperature_2m"), READINGS[0][2]) & fits(F.col("precipitation"), READINGS[1][2])
                             & fits(F.col("windspeed_10m"), READINGS[2][2])))


def mark_unfit(classified: DataFrame, too_large: DataFrame) -> DataFrame:
    """Add `unfit`: whether the flight's weather is among the readings that do not fit."""
    keys = too_large.select("w_airport", "w_date", "w_hour")
    return attach_weather(classified, keys).withColumnRenamed("weather_matched", "unfit")


def decimal_overflows(kept: DataFrame, readings: DataFrame) -> DataFrame:
    """(source_file, row_num, column_name, reading) of each kept flight's
    weather reading that its fact column cannot hold."""
    found = F.filter(F.array(*[
        F.when(~fits(F.col(source), kind), F.struct(F.lit(name).alias("column_name"), F.col(source).alias("reading")))
        for name, source, kind in READINGS]), lambda x: x.isNotNull())
    return attach_weather(kept, readings_too_large(readings)).select(
        "source_file", "row_num", F.explode(found).alias("o")).select("source_file", "row_num", "o.*")


def _flight_measures() -> list[Column]:
    """The thirteen measures that need no weather, from prepared flights."""
    return [F.col("arr_delay"), F.col("dep_delay"),
            *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in CAUSE_COLUMNS],
            F.col("taxi_out"), F.col("taxi_in"),
            elapsed_minutes("arr_delay", "crs_elapsed_time", "dep_delay").alias("elapsed_time"),
            F.col("crs_elapsed_time"), F.col("air_time"), F.col("distance")]


def partial_totals(kept: DataFrame, readings: DataFrame) -> DataFrame:
    """Rows whose sums are the flight count and the totals of the sixteen measures.

    One row adds up what the flights hold themselves. Weather is joined to the
    number of flights per origin, date and hour, so no flight's row is shuffled.
    """
    own = kept.select(*_flight_measures())
    totals = own.agg(F.count(F.lit(1)).alias("flights"), *[F.sum(m).alias(m) for m in own.columns])
    hours = kept.groupBy("origin_code", "flight_date", "dep_hour").agg(F.count(F.lit(1)).alias("_n"))
    return totals.unionByName(attach_weather(hours, readings).select(*[
        (F.col(source).try_cast(kind) * F.col("_n")).cast(DecimalType(kind.precision + 10, kind.scale)).alias(name)
        for name, source, kind in READINGS]), allowMissingColumns=True)


def enrich(numbered: DataFrame, readings: DataFrame, as_delivered: bool = False) -> DataFrame:
    """Weather, flags, derived measures and the declared fact columns (see `fact_columns`)."""
    return fact_columns(attach_weather(numbered, readings), as_delivered)


def numbered_facts(classified: DataFrame, stats: DataFrame, readings: DataFrame, start: int | Column = 1,
                   as_delivered: bool = False) -> DataFrame:
    """Facts, numbered from `start`, of the files that `stats` (of `chunk_stats`) holds.

    Weather is joined before the rows are numbered. They thus come out dealt by
    file and chunk of rows, and can be stored without another shuffle.
    """
    return fact_columns(number_counted(attach_weather(classified.filter("kept"), readings), stats, start), as_delivered)


def fact_columns(w: DataFrame, as_delivered: bool = False) -> DataFrame:
    """Flags, derived measures and the declared fact columns of flights with weather.

    `as_delivered` leaves the weather readings unconverted, so that a
    constraint check can judge them. Without ids, flight_id is left out.
    """
    cancelled = flag("cancelled_raw")
    return w.select(
        *[c for c in ("flight_id",) if c in w.columns],
        "airline_code",
        F.col("origin_code").alias("origin_airport_code"),
        F.col("dest_code").alias("dest_airport_code"),
        "flight_date",
        "weather_category_id",
        *_flight_measures(),
        "dep_hour", "time_block",
        cancelled.alias("cancelled"),
        strip("cancellation_code").alias("cancellation_code"),
        cancellation_reason("cancellation_code").alias("cancellation_reason"),
        flag("diverted_raw").alias("diverted"),
        is_delayed("arr_delay", cancelled).alias("is_delayed"),
        *[(F.col(source) if as_delivered else F.col(source).try_cast(kind)).alias(name)
          for name, source, kind in READINGS],
        "source_file",
    )


def build_fact_flights(flights: DataFrame, weather_hourly: DataFrame,
                       airport_directory: DataFrame, airline_directory: DataFrame,
                       start: int | Column = 1, airport_bound: int | None = None,
                       airline_bound: int | None = None,
                       m: Membership | None = None) -> DataFrame:
    """One row per kept flight of accepted files, ids from `start`.

    Kept: normalized origin and destination both in the airport dimension;
    repeated flights stay. A file gives nothing when any of its dates is
    unreadable or any kept row names a carrier the airline dimension lacks.
    `m` lets a load check membership against stored dimensions instead.
    """
    m = m or membership(airport_directory, airline_directory, airport_bound, airline_bound)
    classified = classify(prepare_flights(flights), m)
    return numbered_facts(classified, chunk_stats(classified).filter("accepted"), weather_readings(weather_hourly), start)


def rejected_flights(classified: DataFrame) -> DataFrame:
    """Rows dropped for an unknown or missing origin or destination, once each."""
    return (classified.filter(~F.col("kept"))
            .select("source_file", "row_num", "origin_code", "dest_code",
                    "origin_known", "dest_known"))
