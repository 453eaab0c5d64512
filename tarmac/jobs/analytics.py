"""Analysis jobs: each reads a folder of raw tables, builds the fact and
answers one question about delays, traffic or weather.

Every job takes (spark, folder) and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans import analytics, connections, delay_risk, rotations
from tarmac.plans.model import FlightModel
from tarmac.sources.tables import read_flight_files


def route_delay_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per directed route: flights, cancellations, mean delay, delay rate, mean distance."""
    return analytics.route_delay_stats(FlightModel(spark, folder).fact_measures())


def airport_daily_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Departures, arrivals and cancelled departures per airport and day."""
    return analytics.airport_daily_traffic(FlightModel(spark, folder).fact_measures())


def delay_cause_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Delay minutes per airline and cause with each cause's share."""
    return analytics.delay_cause_breakdown(FlightModel(spark, folder).fact_measures())


def cancellation_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Cancelled flights per year, month and reason, with their monthly share."""
    return analytics.cancellation_by_month(FlightModel(spark, folder).fact_measures())


def taxi_time_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Mean taxi-out of departures and taxi-in of arrivals per airport."""
    return analytics.taxi_time_by_airport(FlightModel(spark, folder).fact_measures())


def holiday_delay_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Delays on US holidays, weekends and ordinary weekdays."""
    return analytics.holiday_delay_comparison(FlightModel(spark, folder).fact_measures())


def adverse_weather_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Delay and cancellation rates by departure weather and part of day."""
    m = FlightModel(spark, folder)
    return analytics.adverse_weather_impact(m.fact_measures(), m.dim_weather())


def carrier_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly delay rate per airline and its change from the previous month."""
    return analytics.carrier_monthly_trend(FlightModel(spark, folder).fact_measures())


def worst_routes_top_k(spark: SparkSession, folder: str, k: int = 10,
                       min_flagged: int = 50) -> DataFrame:
    """The k routes with the highest delay rate among routes with enough flights."""
    return analytics.worst_routes_top_k(FlightModel(spark, folder).fact_measures(), k, min_flagged)


def hourly_departure_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Flights, mean departure delay and delay rate by scheduled hour."""
    return analytics.hourly_departure_profile(FlightModel(spark, folder).fact_measures())


def weather_coverage_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin airport: flights without a weather observation."""
    return analytics.weather_coverage_by_airport(FlightModel(spark, folder).fact_measures())


def weather_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of fact flights with a weather category."""
    return analytics.weather_coverage(FlightModel(spark, folder).fact_measures())


def delay_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Overall delay rate of non-cancelled flights, two decimals."""
    return analytics.delay_rate(FlightModel(spark, folder).fact_measures())


def delay_by_airline_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Flights, total arrival delay and delay rate by airline and weather category."""
    m = FlightModel(spark, folder)
    return analytics.delay_by_airline_weather(m.fact_measures(), m.airline_side(), m.dim_weather())


def approx_distinct_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct routes per airline (HyperLogLog++)."""
    return analytics.approx_distinct_routes(FlightModel(spark, folder).fact_measures())


def approx_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate arrival-delay quantiles per airline."""
    return analytics.approx_delay_quantiles(FlightModel(spark, folder).fact_measures())


def approx_top_origins(spark: SparkSession, folder: str) -> DataFrame:
    """Origins with at least one percent of all fact flights."""
    return analytics.approx_top_origins(FlightModel(spark, folder).fact_measures())


def airport_hour_congestion(spark: SparkSession, folder: str) -> DataFrame:
    """Departures per origin and scheduled hour with their share and delay rate."""
    return analytics.airport_hour_congestion(FlightModel(spark, folder).fact_measures())


def route_weather_sensitivity(spark: SparkSession, folder: str, min_flagged: int = 20) -> DataFrame:
    """Per route, delay rate under adverse versus benign departure weather."""
    m = FlightModel(spark, folder)
    return analytics.route_weather_sensitivity(m.fact_measures(), m.dim_weather(), min_flagged)


def aircraft_delay_propagation(spark: SparkSession, folder: str) -> DataFrame:
    """Per airport, how much delay late arriving aircraft carried into their next flight."""
    flights = read_flight_files(spark, folder, extra_columns=("tail_num",))
    return rotations.delay_propagation(rotations.flown_legs(flights, FlightModel(spark, folder).airport_side(with_city=False)))


def predict_delay_risk(spark: SparkSession, folder: str, since: dt.date = dt.date(2023, 1, 1)) -> DataFrame:
    """The probability of a late arrival for flights from `since` on, learned from earlier ones."""
    return delay_risk.delay_risk(FlightModel(spark, folder).fact(), since)


def connection_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Per airport and airline, how many planned connections break."""
    flights = read_flight_files(spark, folder, extra_columns=("op_carrier_fl_num",))
    return connections.connection_reliability(
        connections.planned_flights(flights, FlightModel(spark, folder).airport_side(with_city=False)))


def explain_delay_change(spark: SparkSession, folder: str, before: int = 2022, after: int = 2023) -> DataFrame:
    """Each airline's change in delay rate, split into other routes and punctuality."""
    return analytics.delay_change(FlightModel(spark, folder).fact_measures(), before, after)
