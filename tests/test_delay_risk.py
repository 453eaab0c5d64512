"""Predictions against the share of late flights, and on made-up delays with a known rule."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tarmac.plans.delay_risk import delay_risk
from tarmac.plans.model import FlightModel
from tarmac.session import stored

SINCE = dt.date(2023, 1, 1)


@pytest.fixture(scope="module")
def fact(spark, small):
    return stored(FlightModel(spark, small).fact(), "fact")


def losses(rows, probability):
    return [-math.log(probability(r) if r.is_delayed else 1 - probability(r)) for r in rows]


def test_no_worse_than_the_share_of_late_flights(fact):
    known = fact.where("is_delayed is not null")
    rows = delay_risk(fact, SINCE).collect()
    assert {r.flight_id for r in rows} == {r.flight_id for r in known.where(F.col("flight_date") >= F.lit(SINCE)).collect()}
    share = known.where(F.col("flight_date") < F.lit(SINCE)).agg(F.avg(F.col("is_delayed").cast("int"))).first()[0]
    assert sum(losses(rows, lambda r: r.delay_probability)) <= 1.1 * sum(losses(rows, lambda r: share))


def test_finds_a_rule_and_ignores_what_happens_later(fact):
    """Made-up delays: flights from noon on are late, earlier ones never."""
    ruled = fact.withColumn("is_delayed", F.col("dep_hour") >= 12)
    rows = delay_risk(ruled, SINCE).collect()
    assert sum((r.delay_probability > 0.5) == r.is_delayed for r in rows) >= 0.95 * len(rows)
    changed = ruled
    for c in ("arr_delay", "dep_delay", "carrier_delay", "taxi_out", "taxi_in", "air_time", "elapsed_time"):
        changed = changed.withColumn(c, F.when(F.col("flight_date") < F.lit(SINCE), F.col(c)).otherwise(F.lit(999.0)))
    assert {tuple(r) for r in delay_risk(changed, SINCE).collect()} == {tuple(r) for r in rows}


def test_missing_inputs_and_nothing_to_learn_from(fact):
    bare = fact.select("flight_id", "flight_date", "is_delayed", *[
        (F.col(c) if c == "dep_hour" else F.when(F.col("flight_date") < F.lit(SINCE), F.col(c))).alias(c)
        for c in ("airline_code", "origin_airport_code", "dest_airport_code", "dep_hour", "time_block", "weather_category_id",
                  "distance", "crs_elapsed_time", "temperature_c", "precipitation_mm", "windspeed_kmh")])
    rows = delay_risk(bare, SINCE).collect()
    assert rows and all(0 <= r.delay_probability <= 1 for r in rows)
    new = delay_risk(fact.where(F.col("flight_date") >= F.lit(SINCE)), SINCE)
    assert new.where("delay_probability = 0.5").count() == len(rows)
