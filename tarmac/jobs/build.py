"""Jobs that read, clean and build: typed reads, per-row derivations, the
dimensions, the fact and the checks around them.

Every job takes (spark, folder) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.codes import normalize_code
from tarmac.functions.flights import weather_category_id
from tarmac.operators.profile import value_counts
from tarmac.operators.relational import key_universe
from tarmac.plans import dimensions, facts
from tarmac.plans.model import FlightModel
from tarmac.plans.weather import (
    duplicate_weather_keys as _duplicate_weather_keys,
    first_weather_per_hour as _first_weather_per_hour,
    weather_readings,
)
from tarmac.plans.weather import attach_weather as _attach_weather
from tarmac.sources.tables import RawTables


def read_flight_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered flight row with the loader's columns, values unchanged."""
    return RawTables(spark, folder).flights(with_city=False)


def read_airport_directory(spark: SparkSession, folder: str) -> DataFrame:
    """The airport dictionary with its declared types, unchanged."""
    return RawTables(spark, folder).airport_directory()


def normalize_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Carrier and airport codes of every flight row, stripped and upper-cased."""
    f = RawTables(spark, folder).flight_records()
    return f.select("source_file", "row_num",
                    normalize_code("op_unique_carrier").alias("airline_code"),
                    normalize_code("origin").alias("origin_code"),
                    normalize_code("dest").alias("dest_code"))


def parse_flight_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each flight row's date text parsed into a date, with a parsed flag."""
    parsed = dimensions.parsed_flight_dates(RawTables(spark, folder).flight_records())
    return parsed.withColumn("parsed", F.col("flight_date").isNotNull())


def departure_hour_block(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled departure hour and part of day of every flight row."""
    p = facts.prepare_flights(RawTables(spark, folder).flight_records())
    return p.select("source_file", "row_num", "dep_hour", "time_block")


def weather_category_map(spark: SparkSession, folder: str) -> DataFrame:
    """Each hourly observation's WMO code and the category the fact assigns."""
    w = RawTables(spark, folder).weather_hourly()
    return w.select("line_no", "weathercode", weather_category_id("weathercode").alias("weather_category_id"))


def first_weather_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """One observation per airport, date and hour: the earliest in file order."""
    return _first_weather_per_hour(RawTables(spark, folder).weather_hourly())


def duplicate_weather_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Weather keys that occur more than once and would multiply flights."""
    return _duplicate_weather_keys(RawTables(spark, folder).weather_hourly())


def attach_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Every flight row with its origin's weather at the scheduled hour."""
    raw = RawTables(spark, folder)
    p = facts.prepare_flights(raw.flight_records())
    w = _attach_weather(p, weather_readings(raw.weather_hourly()))
    return w.select("source_file", "row_num", "temperature_2m", "precipitation", "windspeed_10m",
                    "weather_category_id", F.col("weather_matched").alias("matched"))


def keep_known_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Flight rows whose origin and destination are both dimension airports."""
    c = FlightModel(spark, folder).classified()
    return c.filter("kept").select("source_file", "row_num",
                                   F.col("origin_code").alias("origin_airport_code"),
                                   F.col("dest_code").alias("dest_airport_code"))


def rejected_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Flight rows dropped for an unknown or missing airport, each once."""
    return facts.rejected_flights(FlightModel(spark, folder).classified())


def assign_flight_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free ids of kept flights in file-name then row order."""
    numbered = facts.number_kept(FlightModel(spark, folder).classified(), 1)
    return numbered.select("source_file", "row_num", "flight_id")


def build_fact_flights(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched fact: one row per kept flight of accepted files."""
    return FlightModel(spark, folder).fact()


def build_dim_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Carriers seen in flights, named from their first directory row."""
    return FlightModel(spark, folder).dim_airline()


def build_dim_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Airports used by flights with directory details and time zone."""
    return FlightModel(spark, folder).dim_airport()


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """One row per observed flight date with calendar and holiday attributes."""
    return FlightModel(spark, folder).dim_date()


def airport_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw airport code used as origin or destination, once."""
    u = key_universe(RawTables(spark, folder).flight_records(), ["origin", "dest"])
    return u.select("code", F.col("as_origin"), F.col("as_dest"))


def count_distinct_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct codes per code column, raw and normalized."""
    raw = RawTables(spark, folder)

    def counts(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
        aggs = []
        for c in cols:
            aggs += [F.count_distinct(c).alias(f"{c}__raw"),
                     F.count_distinct(normalize_code(c)).alias(f"{c}__norm")]
        wide = df.agg(*aggs)
        return wide.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(f"{c}__raw").alias("distinct_raw"),
                     F.col(f"{c}__norm").alias("distinct_normalized")) for c in cols])).alias("r")
        ).select("r.*")

    return counts(raw.flight_records(), "flight_records", ["op_unique_carrier", "origin", "dest"]) \
        .unionByName(counts(raw.weather_hourly(), "weather_hourly", ["airport_iata"]))


def date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest date of the flights and of the weather."""
    raw = RawTables(spark, folder)
    fd = dimensions.parsed_flight_dates(raw.flight_records()).select("flight_date")
    wd = raw.weather_hourly().select(F.col("date").alias("flight_date"))

    def rng(df: DataFrame, source: str) -> DataFrame:
        return df.agg(F.lit(source).alias("source"), F.min("flight_date").alias("min_date"),
                      F.max("flight_date").alias("max_date"),
                      F.count_distinct("flight_date").alias("distinct_dates"))

    return rng(fd, "flights").unionByName(rng(wd, "weather"))


def unmatched_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized carrier and airport codes seen in flights that the
    dimensions lack, per role, with the rows carrying them."""
    m = FlightModel(spark, folder)
    f = m.raw.flights(with_city=False)
    roles = f.select(F.explode(F.array(
        F.struct(F.lit("carrier").alias("role"), normalize_code("op_unique_carrier").alias("code")),
        F.struct(F.lit("origin").alias("role"), normalize_code("origin").alias("code")),
        F.struct(F.lit("dest").alias("role"), normalize_code("dest").alias("code")),
    )).alias("r")).select("r.*").filter(F.col("code").isNotNull())
    counted = roles.groupBy("role", "code").agg(F.count(F.lit(1)).alias("flights"))
    mem = m.membership()
    known = (mem.airline_codes.select(F.lit("carrier").alias("role"), F.col("airline_code").alias("code"))
             .unionByName(mem.airport_codes.select(F.lit("origin").alias("role"),
                                                   F.col("airport_code").alias("code")))
             .unionByName(mem.airport_codes.select(F.lit("dest").alias("role"),
                                                   F.col("airport_code").alias("code"))))
    return counted.join(known, ["role", "code"], "left_anti")


def origin_city_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Airports whose flights spell the origin city more than one way, with
    the spelling of the first row (the one the airport dimension takes)."""
    f = RawTables(spark, folder).flights()
    rows = f.select(normalize_code("origin").alias("airport_code"), "origin_city_name",
                    "source_file", "row_num").filter(F.col("airport_code").isNotNull())
    per_code = rows.groupBy("airport_code").agg(
        F.count_distinct("origin_city_name").alias("variants"),
        F.min_by("origin_city_name", F.struct("source_file", "row_num")).alias("first_city"),
        F.count(F.lit(1)).alias("rows"))
    return per_code.filter(F.col("variants") >= 2)


def directory_duplicate_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes listed more than once in either directory after normalization."""
    raw = RawTables(spark, folder)
    airline = raw.airline_directory().select(
        F.lit("airline").alias("directory"), normalize_code("iata_code").alias("code"), "name",
        F.col("line_no").alias("line"))
    airport = (raw.airport_directory().filter(F.col("iso_country").isin(*dimensions.US_COUNTRIES))
               .select(F.lit("airport").alias("directory"), normalize_code("iata_code").alias("code"),
                       "name", F.col("airport_id").alias("line")))
    both = airline.unionByName(airport).filter(F.col("code").isNotNull() & (F.col("code") != ""))
    return (both.groupBy("directory", "code")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("name").alias("distinct_names"),
                 F.min("line").alias("first_line"))
            .filter(F.col("rows") > 1))


def carrier_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized carrier codes by frequency, most frequent first."""
    f = RawTables(spark, folder).flight_records()
    return value_counts(f, normalize_code("op_unique_carrier"), "carrier_code")



def airline_dimension_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Observed carriers the airline dimension drops, with the reason: no
    directory name, a blank first name, or a code longer than two."""
    raw = RawTables(spark, folder)
    return dimensions.airline_warnings(raw.flights(with_city=False), raw.airline_directory())
