"""Declared schemas of the raw inputs and of the warehouse tables.

Raw inputs are read with these schemas and columns are picked by name, so a
reordered or widened file still binds each column to the right field and a
missing column is an error rather than a column of NULLs.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    """A nullable StructType from (name, type) pairs."""
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D, B = StringType(), IntegerType(), LongType(), DoubleType(), BooleanType()

# The flight columns the loaders use, in the order a delivered file holds them.
FLIGHT_LOADER_COLUMNS = (
    "fl_date", "op_unique_carrier", "origin", "dest", "crs_dep_time",
    "arr_delay", "dep_delay", "carrier_delay", "weather_delay", "nas_delay",
    "security_delay", "late_aircraft_delay", "taxi_out", "taxi_in",
    "crs_elapsed_time", "air_time", "distance", "cancelled",
    "cancellation_code", "diverted",
)

FLIGHT_RECORDS = _struct(
    ("source_file", S), ("row_num", I), ("fl_date", S),
    ("op_unique_carrier", S), ("op_carrier_fl_num", I), ("tail_num", S),
    ("origin", S), ("origin_city_name", S), ("dest", S),
    ("crs_dep_time", I), ("dep_time", I), ("crs_arr_time", I), ("arr_time", I),
    ("dep_delay", D), ("arr_delay", D), ("cancelled", D),
    ("cancellation_code", S), ("diverted", D), ("crs_elapsed_time", D),
    ("air_time", D), ("distance", D), ("taxi_out", D), ("taxi_in", D),
    ("carrier_delay", D), ("weather_delay", D), ("nas_delay", D),
    ("security_delay", D), ("late_aircraft_delay", D),
)

AIRLINE_DIRECTORY = _struct(("iata_code", S), ("name", S), ("line_no", L))

AIRPORT_DIRECTORY = _struct(
    ("airport_id", L), ("iata_code", S), ("name", S), ("municipality", S),
    ("iso_country", S), ("iso_region", S), ("latitude_deg", D),
    ("longitude_deg", D), ("type", S),
)

WEATHER_HOURLY = _struct(
    ("observation_datetime", TimestampNTZType()), ("temperature_2m", D),
    ("precipitation", D), ("windspeed_10m", D), ("weathercode", D),
    ("airport_iata", S), ("date", DateType()), ("hour", I), ("line_no", L),
)

WEATHER_RESPONSES = _struct(
    ("airport_iata", S), ("start_date", DateType()), ("end_date", DateType()),
    ("body", S),
)

POINT = _struct(("lon", D), ("lat", D))
ZONE_SHAPES = _struct(
    ("timezone", S), ("polygon_id", L), ("rings", ArrayType(ArrayType(POINT))),
)

LOAD_LEDGER = _struct(
    ("file_name", S), ("loaded_at", TimestampType()), ("records_loaded", I),
    ("status", S),
)

RAW_TABLES = {
    "flight_records": FLIGHT_RECORDS,
    "airline_directory": AIRLINE_DIRECTORY,
    "airport_directory": AIRPORT_DIRECTORY,
    "weather_hourly": WEATHER_HOURLY,
    "weather_responses": WEATHER_RESPONSES,
    "zone_shapes": ZONE_SHAPES,
    "load_ledger": LOAD_LEDGER,
}

# Body of one saved hourly-weather response.
WEATHER_BODY = StructType([
    StructField("hourly", StructType([
        StructField("time", ArrayType(S)),
        StructField("temperature_2m", ArrayType(D)),
        StructField("precipitation", ArrayType(D)),
        StructField("windspeed_10m", ArrayType(D)),
        StructField("weathercode", ArrayType(D)),
    ])),
    StructField("reason", S),
])

# ---------------------------------------------------------------- warehouse

DIM_AIRLINE = _struct(("airline_code", S), ("airline_name", S))

DIM_AIRPORT = _struct(
    ("airport_code", S), ("airport_name", S), ("city", S), ("state", S),
    ("latitude", DecimalType(9, 6)), ("longitude", DecimalType(9, 6)),
    ("timezone", S), ("type", S),
)

DIM_DATE = _struct(
    ("flight_date", DateType()), ("year", I), ("quarter", I), ("month", I),
    ("day_of_week", S), ("is_weekend", B), ("is_us_holiday", B),
)

DIM_WEATHER = _struct(
    ("category_id", I), ("wmo_code_from", I), ("wmo_code_to", I),
    ("wmo_description", S), ("weather_category", S), ("is_adverse", B),
)

FACT_FLIGHTS = _struct(
    ("flight_id", L), ("airline_code", S), ("origin_airport_code", S),
    ("dest_airport_code", S), ("flight_date", DateType()),
    ("weather_category_id", I), ("arr_delay", D), ("dep_delay", D),
    ("carrier_delay", D), ("weather_delay", D), ("nas_delay", D),
    ("security_delay", D), ("late_aircraft_delay", D), ("taxi_out", D),
    ("taxi_in", D), ("elapsed_time", D), ("crs_elapsed_time", D),
    ("air_time", D), ("distance", D), ("dep_hour", I), ("time_block", S),
    ("cancelled", B), ("cancellation_code", S), ("cancellation_reason", S),
    ("diverted", B), ("is_delayed", B), ("temperature_c", DecimalType(4, 1)),
    ("precipitation_mm", DecimalType(5, 2)), ("windspeed_kmh", DecimalType(5, 2)),
    ("source_file", S),
)

# The matched-airport list written before a weather download.
MATCHED_AIRPORTS = _struct(
    ("iata_code", S), ("name", S), ("municipality", S), ("iso_region", S),
    ("latitude_deg", D), ("longitude_deg", D), ("type", S), ("state", S), ("timezone", S),
)

# Ledger events: the append-only log behind the current-state view.
LEDGER_EVENTS = _struct(
    ("file_name", S), ("loaded_at", TimestampType()), ("records_loaded", I),
    ("status", S), ("error", S), ("seq", L), ("keep_count", B), ("load_id", S),
)

WAREHOUSE_TABLES = {
    "dim_airline": DIM_AIRLINE,
    "dim_airport": DIM_AIRPORT,
    "dim_date": DIM_DATE,
    "dim_weather": DIM_WEATHER,
    "fact_flights": FACT_FLIGHTS,
}

# The sixteen summed cube measures, in cube order.
MEASURES = (
    "arr_delay", "dep_delay", "carrier_delay", "weather_delay", "nas_delay",
    "security_delay", "late_aircraft_delay", "taxi_out", "taxi_in",
    "elapsed_time", "crs_elapsed_time", "air_time", "distance",
    "temperature_c", "precipitation_mm", "windspeed_kmh",
)

DELAY_CAUSES = (
    ("carrier", "carrier_delay"), ("weather", "weather_delay"),
    ("nas", "nas_delay"), ("security", "security_delay"),
    ("late_aircraft", "late_aircraft_delay"),
)
