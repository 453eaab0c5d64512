import datetime as dt
import math

import pytest

from tarmac import schemas
from tarmac.operators import cube
from tarmac.plans import dimensions, facts
from tarmac.plans.model import FlightModel
from tests import brute_force_model as ref


def normalize(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "as_tuple"):
        return round(float(v), 6)
    return v


def spark_rows(df):
    return [{k: normalize(v) for k, v in r.asDict().items()} for r in df.collect()]


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_fact_matches_brute_force_model(spark, folder):
    got = sorted(spark_rows(FlightModel(spark, folder).fact()), key=lambda r: r["flight_id"])
    want = [{k: normalize(v) for k, v in r.items()} for r in ref.fact(folder)]
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g == w


def test_dim_airline_matches_brute_force_model(spark, folder):
    got = {r.airline_code: r.airline_name for r in FlightModel(spark, folder).dim_airline().collect()}
    assert got == ref.dim_airline(folder)


def test_dim_airport_codes_and_cities(spark, folder):
    got = {r.airport_code: (r.airport_name, r.city, r.type)
           for r in FlightModel(spark, folder).dim_airport().collect()}
    want = {c: (d["name"], city, d["type"]) for c, (d, city) in ref.dim_airport_codes(folder).items()}
    assert got == want


def test_ids_gap_free_and_files_rejected_whole(spark, small):
    m = FlightModel(spark, small)
    ids = sorted(r[0] for r in m.fact().select("flight_id").collect())
    assert ids == list(range(1, len(ids) + 1))
    outcomes = {r.source_file: r for r in facts.file_outcomes(m.classified()).collect()}
    loaded = {r[0] for r in m.fact().select("source_file").distinct().collect()}
    assert loaded == {f for f, o in outcomes.items() if o.accepted and o.kept_rows > 0}


def test_kept_and_rejected_partition_the_input(spark, odd):
    m = FlightModel(spark, odd)
    c = m.classified()
    total = m.raw.flight_records().count()
    kept = c.filter("kept").count()
    rejected = c.filter("not kept").count()
    assert kept + rejected == total


def _one_row(spark, schema, **values):
    return spark.createDataFrame([tuple(values.get(name) for name in schema.fieldNames())], schema)


def test_numbered_facts_need_no_later_shuffle(spark):
    """Weather is joined before flights are numbered, so facts come out as they are stored."""
    fact = facts.build_fact_flights(
        _one_row(spark, schemas.FLIGHT_RECORDS, source_file="a.csv", row_num=1, fl_date="2023-09-01", origin="AAA", dest="AAA",
                 op_unique_carrier="XX", crs_dep_time=900),
        _one_row(spark, schemas.WEATHER_HOURLY, line_no=1, airport_iata="AAA", date=dt.date(2023, 9, 1), hour=9, temperature_2m=7.5),
        _one_row(spark, schemas.AIRPORT_DIRECTORY, airport_id=1, iata_code="AAA", iso_country="US", iso_region="US-CA", type="airport",
                 latitude_deg=34.0, longitude_deg=-118.0),
        _one_row(spark, schemas.AIRLINE_DIRECTORY, line_no=1, iata_code="XX", name="Made-up Air"))
    after_numbering = fact._jdf.queryExecution().executedPlan().toString().split("Window")[0]
    assert "Exchange" not in after_numbering and "Join" not in after_numbering
    assert [(r.flight_id, float(r.temperature_c)) for r in fact.collect()] == [(1, 7.5)]


def test_only_first_rows_are_compared_for_a_city(spark):
    rows = [("a.csv", n, "AAA", "BBB", "One" if n % 2 else "Two") for n in range(1, 9)]
    flights = spark.createDataFrame(rows, "source_file string, row_num int, origin string, dest string, origin_city_name string")
    assert sorted((r.code, r.city or "", r.row_num) for r in dimensions.airport_entries(flights).collect()) == [
        ("AAA", "One", 1), ("AAA", "Two", 2), ("BBB", "", 1)]
    assert {r.code: r.city_text for r in dimensions.airport_observations(flights).collect()} == {"AAA": "One", "BBB": None}
