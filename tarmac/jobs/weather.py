"""Weather preparation jobs: which airports to request weather for, the
requests themselves, time zones, and flattening saved responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators.geo import assign_timezone as _assign_timezone
from tarmac.plans import weather
from tarmac.plans.model import FlightModel
from tarmac.schemas import MATCHED_AIRPORTS
from tarmac.sources.files import read_csv, write_csv
from tarmac.sources.tables import RawTables
from tarmac.session import new_scratch_folder


def match_airports(spark: SparkSession, folder: str) -> DataFrame:
    """US and territory directory rows that flights use, one per code, with state and zone."""
    raw = RawTables(spark, folder)
    return weather.match_airports(raw.flights(with_city=False), raw.airport_directory(),
                                  raw.zone_shapes())


def write_matched_airports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the matched airports as a header-CSV folder (replacing any
    earlier copy) and return what reads back."""
    out = out or new_scratch_folder(spark, "matched-airports")
    write_csv(match_airports(spark, folder), out)
    return read_csv(spark, out, MATCHED_AIRPORTS)


def weather_requests(spark: SparkSession, folder: str, span_of_data: bool = False,
                     fallback: bool = True) -> DataFrame:
    """One hourly-weather request per matched airport and date range."""
    raw = RawTables(spark, folder)
    ranges = (weather.flight_date_range(raw.flights(with_city=False)) if span_of_data
              else weather.DEFAULT_RANGES)
    return weather.weather_requests(match_airports(spark, folder), ranges,
                                    weather.FALLBACK_TIMEZONE if fallback else None)


def flatten_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly observations from the saved weather responses (rejects: see
    `flatten_weather_rejects`)."""
    return weather.flatten_weather(RawTables(spark, folder).weather_responses())[0]


def flatten_weather_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Saved weather responses that cannot be used, with their reason."""
    return weather.flatten_weather(RawTables(spark, folder).weather_responses())[1]


def assign_timezone(spark: SparkSession, folder: str) -> DataFrame:
    """The time zone of every directory airport with coordinates."""
    raw = RawTables(spark, folder)
    return _assign_timezone(raw.airport_directory(), raw.zone_shapes(), "airport_id")


def weather_gap_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The requests that would fill the hours in which flights found no weather category."""
    m = FlightModel(spark, folder)
    return weather.gap_requests(m.fact_measures(), m.airport_side(with_city=False))
