"""Hourly weather: de-duplicated observations, the flight-weather join,
saved-response flattening, and the airport list and requests that drive a
weather download.

Weather is keyed by airport, local date and local hour; times stay local
clock times on both sides and are never converted to UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tarmac import schemas
from tarmac.functions.codes import normalize_code, strip_country_prefix
from tarmac.functions.dates import parse_mixed_date
from tarmac.functions.flights import nan_to_null, weather_category_id
from tarmac.operators.geo import assign_timezone
from tarmac.operators.relational import keep_first, key_universe
from tarmac.plans.dimensions import US_COUNTRIES

WEATHER_KEY = ("airport_iata", "date", "hour")

# Default request ranges: the third quarters of 2022 and 2023.
DEFAULT_RANGES = (("2022-07-01", "2022-09-30"), ("2023-07-01", "2023-09-30"))
FALLBACK_TIMEZONE = "America/New_York"


def first_weather_per_hour(weather_hourly: DataFrame) -> DataFrame:
    """One observation per normalized (airport, date, hour): the row with the
    lowest line_no. Repeated keys and exact copies collapse to that row."""
    cols = [c for c in weather_hourly.columns if c != "airport_iata"]
    normalized = weather_hourly.select(normalize_code("airport_iata").alias("airport_iata"), *cols)
    first = keep_first(normalized, list(WEATHER_KEY), ["line_no"])
    return first.select(
        "airport_iata", "date", "hour", "observation_datetime", "temperature_2m",
        "precipitation", "windspeed_10m", "weathercode", "line_no")


def weather_readings(weather_hourly: DataFrame) -> DataFrame:
    """Per weather key: the first observation's readings (NaN as NULL) and
    its weather category id, ready to join on (origin, date, hour)."""
    first = first_weather_per_hour(weather_hourly)
    return first.select(
        F.col("airport_iata").alias("w_airport"), F.col("date").alias("w_date"),
        F.col("hour").alias("w_hour"),
        nan_to_null("temperature_2m").alias("temperature_2m"),
        nan_to_null("precipitation").alias("precipitation"),
        nan_to_null("windspeed_10m").alias("windspeed_10m"),
        weather_category_id("weathercode").alias("weather_category_id"),
    )


def attach_weather(flights: DataFrame, readings: DataFrame, origin_col: str = "origin_code",
                   date_col: str = "flight_date", hour_col: str = "dep_hour") -> DataFrame:
    """Left join of flights to the weather of their origin at the scheduled
    departure hour. The weather side has one row per key, so flights are
    never multiplied; there is no nearest-hour fallback. The join shuffles
    on the three-part key, which spreads a hub airport over its dates and
    hours; its strategy is left to the planner and AQE."""
    cond = ((F.col(origin_col) == F.col("w_airport")) & (F.col(date_col) == F.col("w_date"))
            & (F.col(hour_col) == F.col("w_hour")))
    return (flights.join(readings, cond, "left")
            .withColumn("weather_matched", F.col("w_airport").isNotNull())
            .drop("w_airport", "w_date", "w_hour"))


def duplicate_weather_keys(weather_hourly: DataFrame) -> DataFrame:
    """Weather keys held by more than one row, with the number of distinct
    readings among them (NULL counting as a value)."""
    readings = F.struct("temperature_2m", "precipitation", "windspeed_10m", "weathercode")
    rows = weather_hourly.select(normalize_code("airport_iata").alias("airport_iata"),
                                 "date", "hour", readings.alias("r"))
    per_reading = rows.groupBy("airport_iata", "date", "hour", "r").agg(
        F.count(F.lit(1)).alias("n"))
    return (per_reading.groupBy("airport_iata", "date", "hour")
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_readings"))
            .filter(F.col("rows") > 1))


# --------------------------------------------------------- saved responses

LOCAL_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})$"


def local_clock_time(text):
    """'YYYY-MM-DDTHH:MM' as a zone-less timestamp; any other text, or an
    impossible date or time, gives NULL instead of failing the job. Built
    from its parts, so no session time zone is involved."""
    parts = [F.regexp_extract(text, LOCAL_TIME_PATTERN, i).cast("int") for i in range(1, 6)]
    return F.when(text.rlike(LOCAL_TIME_PATTERN),
                  F.try_make_timestamp_ntz(*parts, F.lit(0)))


def flatten_weather(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(observations, rejects) from saved hourly-weather response bodies.

    A body is usable when it is a JSON object whose 'hourly' object holds the
    five arrays with equal lengths. Each usable row gives one observation per
    array position; every other row is one reject with its airport, range
    and the body's 'reason' ('?' when absent).
    """
    # As the only element of an array, a body with text after its object is malformed.
    alone = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), ArrayType(schemas.WEATHER_BODY))
    parsed = responses.select(
        "airport_iata", "start_date", "end_date",
        F.when(F.size(alone) == 1, F.try_element_at(alone, F.lit(1))).alias("j"),
        F.get_json_object("body", "$.reason").alias("_reason_text"),
        F.get_json_object("body", "$.hourly").alias("_hourly_text"),
    )
    arrays = ["time", "temperature_2m", "precipitation", "windspeed_10m", "weathercode"]
    sizes = [F.size(F.col(f"j.hourly.{a}")) for a in arrays]
    all_present = F.lit(True)
    for a in arrays:
        all_present = all_present & F.col(f"j.hourly.{a}").isNotNull()
    equal = F.lit(True)
    for s in sizes[1:]:
        equal = equal & (s == sizes[0])
    usable = F.coalesce(F.col("_hourly_text").isNotNull() & all_present & equal, F.lit(False))
    tagged = parsed.withColumn("_usable", usable)

    obs = (tagged.filter("_usable")
           .select("airport_iata", F.explode(F.arrays_zip(*[
               F.col(f"j.hourly.{a}").alias(a) for a in arrays])).alias("h"))
           .select(
               local_clock_time(F.col("h.time")).alias("observation_datetime"),
               F.col("h.temperature_2m").alias("temperature_2m"),
               F.col("h.precipitation").alias("precipitation"),
               F.col("h.windspeed_10m").alias("windspeed_10m"),
               F.col("h.weathercode").alias("weathercode"),
               "airport_iata")
           .withColumn("date", F.to_date("observation_datetime"))
           .withColumn("hour", F.hour("observation_datetime")))
    rejects = (tagged.filter(~F.col("_usable"))
               .select("airport_iata", "start_date", "end_date",
                       F.coalesce(F.col("_reason_text"), F.lit("?")).alias("reason")))
    return obs, rejects


# ------------------------------------------------- airports to request for

def match_airports(flights: DataFrame, airport_directory: DataFrame,
                   zone_shapes: DataFrame, countries: tuple[str, ...] = US_COUNTRIES) -> DataFrame:
    """Directory rows of US and territory airports whose code is used by
    flights exactly as written (not normalized), one per code (lowest
    airport_id), with state (region without 'US-') and time zone."""
    used = key_universe(flights, ["origin", "dest"]).select(F.col("code").alias("iata_code"))
    rows = (airport_directory
            .filter(F.col("iso_country").isin(*countries) & F.col("iata_code").isNotNull()
                    & (F.col("iata_code") != ""))
            .join(used, "iata_code", "left_semi"))
    first = keep_first(rows, ["iata_code"], ["airport_id"])
    zones = assign_timezone(first, zone_shapes, "airport_id")
    return (first.join(zones, "airport_id", "left")
            .select("iata_code", "name", "municipality", "iso_region", "latitude_deg",
                    "longitude_deg", "type", strip_country_prefix("iso_region").alias("state"),
                    "timezone"))


def weather_requests(matched: DataFrame,
                     ranges: tuple[tuple[str, str], ...] = DEFAULT_RANGES,
                     fallback_timezone: str | None = FALLBACK_TIMEZONE) -> DataFrame:
    """One request per matched airport and date range, in its local zone.

    `ranges` lists (start_date, end_date) pairs, inclusive; by default the
    two third quarters (see `flight_date_range` for the span of the data).
    With `fallback_timezone=None` airports without a zone are skipped,
    otherwise they use the fallback. Airports without coordinates are listed.
    """
    airports = matched
    if fallback_timezone is None:
        airports = airports.filter(F.col("timezone").isNotNull())
        tz = F.col("timezone")
    else:
        tz = F.coalesce(F.col("timezone"), F.lit(fallback_timezone))
    range_list = F.array(*[
        F.struct(F.lit(s).cast("date").alias("start_date"), F.lit(e).cast("date").alias("end_date"))
        for s, e in ranges])
    return (airports.select("*", F.explode(range_list).alias("r"))
            .select(F.col("iata_code").alias("airport_iata"),
                    F.col("latitude_deg").alias("latitude"),
                    F.col("longitude_deg").alias("longitude"),
                    "r.start_date", "r.end_date", tz.alias("timezone")))


def flight_date_range(flights: DataFrame) -> tuple[tuple[str, str], ...]:
    """The single range from the smallest to the largest parseable flight
    date, as a `ranges` argument (one aggregate row reaches the driver)."""
    d = parse_mixed_date("fl_date")
    row = flights.agg(F.min(d).alias("lo"), F.max(d).alias("hi")).first()
    if row is None or row["lo"] is None:
        return ()
    return ((row["lo"].isoformat(), row["hi"].isoformat()),)


def gap_requests(fact: DataFrame, airports: DataFrame, fallback_timezone: str = FALLBACK_TIMEZONE) -> DataFrame:
    """The requests that would fill the hours in which flights found no weather
    category: one per airport and range of consecutive dates with such hours.

    `airports` is the airport dimension. missing_hours counts each date and hour
    once, flights every fact row without a category.
    """
    hours = fact.where("weather_category_id is null").groupBy("origin_airport_code", "flight_date", "dep_hour").agg(
        F.count(F.lit(1)).alias("flights"))
    days = hours.groupBy(F.col("origin_airport_code").alias("airport_code"), "flight_date").agg(
        F.count(F.lit(1)).alias("missing_hours"), F.sum("flights").alias("flights"))
    # Within a run of consecutive dates, date minus rank stays the same.
    rank = F.row_number().over(Window.partitionBy("airport_code").orderBy("flight_date"))
    ranges = days.withColumn("_run", F.date_sub("flight_date", rank)).groupBy("airport_code", "_run").agg(
        F.min("flight_date").alias("start_date"), F.max("flight_date").alias("end_date"),
        F.sum("missing_hours").alias("missing_hours"), F.sum("flights").alias("flights"))
    return ranges.join(airports.select("airport_code", "latitude", "longitude", "timezone"), "airport_code", "left").select(
        F.col("airport_code").alias("airport_iata"), "latitude", "longitude", "start_date", "end_date",
        F.coalesce("timezone", F.lit(fallback_timezone)).alias("timezone"), "missing_hours", "flights")
