import pytest
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.functions.codes import normalize_code
from tarmac.operators import cube, quality
from tarmac.plans.model import FlightModel


def test_dimension_members_refuses_a_repeated_key(spark):
    dim = spark.createDataFrame([("AA", "Alpha"), ("AA", "Again")], schemas.DIM_AIRLINE)
    with pytest.raises(cube.DuplicateKeyError):
        cube.dimension_members({"dim_airline": (dim, "airline_code", ("airline_name",))})


def test_dimension_members_counts_and_first_keys(spark, small):
    m = FlightModel(spark, small)
    rows = cube.dimension_members({
        "dim_date": (m.dim_date(), "flight_date", ("year", "month")),
        "dim_weather": (m.dim_weather(), "category_id", ("weather_category",)),
    }).collect()
    got = {(r.dimension, r.attribute, r.member): (r.key_count, r.first_key) for r in rows}
    assert got[("dim_weather", "weather_category", "Rain")] == (3, "3")
    assert got[("dim_weather", "weather_category", "Clear")] == (2, "0")
    dates = m.dim_date().toPandas()
    july_2022 = dates[(dates.year == 2022) & (dates.month == 7)]
    first = min(dates[dates.month == 7].flight_date).isoformat()
    assert got[("dim_date", "month", "7")][1] == first
    assert got[("dim_date", "month", "7")][0] == (dates.month == 7).sum() >= len(july_2022)


def test_audit_dim_airport_counts(spark, small):
    m = FlightModel(spark, small)
    dim = m.dim_airport()
    flights = m.raw.flights(with_city=False)
    observed = (flights.select(F.explode(F.array(normalize_code("origin"), normalize_code("dest"))).alias("code"))
                .filter(F.col("code").isNotNull()).distinct())
    r = quality.audit_dim_airport(dim, observed).first()
    n_obs, n_dim = observed.count(), dim.count()
    assert (r.observed_codes, r.airports, r.duplicate_codes) == (n_obs, n_dim, 0)
    assert r.unmatched_codes == n_obs - n_dim
    assert abs(r.name_coverage_pct - 100.0 * dim.filter("airport_name IS NOT NULL").count() / n_obs) < 1e-9
    assert r.coverage_ok == (r.name_coverage_pct >= 99.499)
