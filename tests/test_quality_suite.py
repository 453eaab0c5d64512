"""The 34 post-load rules on tables that pass all, break all, or are empty.

All airlines, airports and flights here are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest

from tarmac import schemas
from tarmac.plans.quality_suite import SuiteThresholds, run_quality_suite
from tarmac.session import on_one_machine

THRESHOLDS = SuiteThresholds(airlines=2, min_airports=3, dates=2, holidays=1, weather_categories=2, min_fact_rows=4)
JULY_4, SEPTEMBER_30 = dt.date(2022, 7, 4), dt.date(2023, 9, 30)
AIRPORT = {"airport_name": "Field", "state": "NY", "latitude": Decimal(1), "longitude": Decimal(2), "timezone": "UTC"}
FLIGHT = {"airline_code": "AA", "origin_airport_code": "AAA", "dest_airport_code": "BBB", "flight_date": JULY_4,
          "weather_category_id": 1, "arr_delay": 0.0, "carrier_delay": 0.0, "distance": 100.0, "air_time": 50.0,
          "cancelled": False, "diverted": False, "is_delayed": False}

SOUND = {
    "dim_airline": [{"airline_code": "AA", "airline_name": "A"}, {"airline_code": "BB", "airline_name": "B"}],
    "dim_airport": [AIRPORT | {"airport_code": c} for c in ("AAA", "BBB", "CCC")],
    "dim_date": [{"flight_date": JULY_4, "is_us_holiday": True}, {"flight_date": SEPTEMBER_30, "is_us_holiday": False}],
    "dim_weather": [{"category_id": i, "weather_category": "Clear", "is_adverse": i - 1} for i in (1, 2)],
    "fact_flights": [FLIGHT, FLIGHT, FLIGHT, FLIGHT | {"arr_delay": 16.0, "is_delayed": True}],
}
BROKEN = {
    "dim_airline": [{"airline_code": "AAX"}, {"airline_code": "AAX", "airline_name": "A"},
                    {"airline_code": "BB", "airline_name": "B"}],
    "dim_airport": [AIRPORT | {"airport_code": "AAA"}, {"airport_code": "AAA", "state": "NYC"}],
    "dim_date": [{"flight_date": JULY_4}, {"flight_date": JULY_4}, {"flight_date": dt.date(2022, 10, 1)}],
    "dim_weather": [{"category_id": 1, "is_adverse": 0}, {"category_id": 1, "weather_category": "Clear", "is_adverse": 2},
                    {"category_id": 2, "weather_category": "Rain", "is_adverse": 1}],
    "fact_flights": [
        {"airline_code": "ZZ", "origin_airport_code": "ZZZ", "flight_date": dt.date(2022, 12, 25),
         "arr_delay": 15.0, "is_delayed": True, "distance": 0.0, "air_time": 0.0},
        FLIGHT | {"airline_code": "BB", "dest_airport_code": "AAA", "arr_delay": 30.0, "is_delayed": True,
                  "cancellation_reason": "Weather"}],
}
BROKEN_VALUES = {rule: 1 for rule in range(1, 35)} | {
    1: 3, 3: 2, 5: 2, 10: 50, 11: 3, 13: 0, 15: 3, 19: 2, 27: 50, 34: 100}


def _run(spark, rows):
    # is_adverse is read as a number, so that a value other than 0 and 1 can be stored.
    own = {"dim_weather": "category_id int, weather_category string, is_adverse int"}
    tables = {name: spark.createDataFrame(rows.get(name, []), own.get(name, schema))
              for name, schema in schemas.WAREHOUSE_TABLES.items()}
    return {r.rule_no: r for r in run_quality_suite(tables, THRESHOLDS).collect()}


def test_sound_tables_pass_every_rule(spark):
    found = _run(spark, SOUND)
    assert sorted(found) == list(range(1, 35))
    assert [n for n, r in found.items() if not r.passed] == []


def test_each_rule_finds_its_fault(spark):
    found = _run(spark, BROKEN)
    assert {n: r.value for n, r in found.items()} == BROKEN_VALUES
    assert [n for n, r in found.items() if r.passed] == []


def test_empty_tables_fail_counts_and_percentages_only(spark):
    found = _run(spark, {})
    assert sorted(n for n, r in found.items() if not r.passed) == [1, 5, 10, 11, 13, 15, 19, 27, 34]
    assert sorted(n for n, r in found.items() if r.value is None) == [10, 27, 34]


@pytest.mark.parametrize("master, alone", [
    ("local", True), ("local[8]", True), ("local[*, 4]", True),
    ("local-cluster[2,1,1024]", False), ("yarn", False), ("spark://host:7077", False)])
def test_only_single_machine_sessions_may_use_a_private_folder(master, alone):
    assert on_one_machine(master) is alone
