import datetime as dt

from tarmac import schemas
from tarmac.plans.model import FlightModel
from tarmac.plans.weather import duplicate_weather_keys, first_weather_per_hour, flatten_weather, gap_requests
from tarmac.session import stored

D = dt.date(2023, 7, 1)

# Made-up saved responses: one good body, one saved twice, and each kind of
# unusable body.
GOOD = ('{"hourly": {"time": ["2023-07-01T00:00", "2023-07-01T01:00"], "temperature_2m": [20.5, null],'
        ' "precipitation": [0.0, 0.1], "windspeed_10m": [5.0, 6.0], "weathercode": [3, 61]}}')
BAD_TIME = ('{"hourly": {"time": ["2023-02-30T00:00"], "temperature_2m": [1.0], "precipitation": [0.0],'
            ' "windspeed_10m": [1.0], "weathercode": [0]}}')
RESPONSES = [
    ("AAA", D, D, GOOD),
    ("AAA", D, D, GOOD),
    ("BBB", D, D, '{"error": true, "reason": "Rate limit"}'),
    ("CCC", D, D, '{"error": true}'),
    ("DDD", D, D, '{"hourly": {"time": ["2023-07-01T00:00"], "temperature_2m": [1.0, 2.0],'
                  ' "precipitation": [0.0], "windspeed_10m": [1.0], "weathercode": [0]}}'),
    ("EEE", D, D, '{"hourly": {"time": ["2023-07-01T00:00"'),
    ("FFF", D, D, None),
    ("GGG", D, D, BAD_TIME),
    ("HHH", D, D, GOOD + " xyz"),
    ("III", D, D, GOOD + "," + GOOD),
]


def test_flatten_weather_rows_and_rejects(spark):
    obs, rejects = flatten_weather(spark.createDataFrame(RESPONSES, schemas.WEATHER_RESPONSES))
    rows = sorted((r.airport_iata, r.observation_datetime, r.temperature_2m, r.weathercode, r.date, r.hour)
                  for r in obs.filter("airport_iata = 'AAA'").collect())
    t0, t1 = dt.datetime(2023, 7, 1, 0), dt.datetime(2023, 7, 1, 1)
    assert rows == [("AAA", t0, 20.5, 3.0, D, 0), ("AAA", t0, 20.5, 3.0, D, 0),
                    ("AAA", t1, None, 61.0, D, 1), ("AAA", t1, None, 61.0, D, 1)]
    bad_time = obs.filter("airport_iata = 'GGG'").collect()
    assert len(bad_time) == 1 and bad_time[0].observation_datetime is None
    got = sorted((r.airport_iata, r.reason) for r in rejects.collect())
    assert got == [("BBB", "Rate limit"), ("CCC", "?"), ("DDD", "?"), ("EEE", "?"), ("FFF", "?"),
                   ("HHH", "?"), ("III", "?")]


def test_first_weather_per_hour_and_duplicates(spark):
    t = dt.datetime(2023, 7, 1, 5)
    rows = [(t, 1.0, 0.0, 1.0, 0.0, " aaa", D, 5, 3),
            (t, 2.0, 0.0, 1.0, 0.0, "AAA", D, 5, 1),
            (t, 2.0, 0.0, 1.0, 0.0, "AAA", D, 5, 2),
            (t, None, 0.0, 1.0, 0.0, "BBB", D, 5, 4)]
    w = spark.createDataFrame(rows, schemas.WEATHER_HOURLY)
    first = {(r.airport_iata, r.hour): (r.temperature_2m, r.line_no) for r in first_weather_per_hour(w).collect()}
    assert first == {("AAA", 5): (2.0, 1), ("BBB", 5): (None, 4)}
    dups = [(r.airport_iata, r.rows, r.distinct_readings) for r in duplicate_weather_keys(w).collect()]
    assert dups == [("AAA", 3, 2)]


def test_gap_requests_join_consecutive_days(spark, small):
    """Ranges against a plain loop over the days with gaps."""
    model = FlightModel(spark, small)
    fact = stored(model.fact_measures(), "fact")
    days, airports = {}, {r.airport_code: r for r in model.dim_airport().collect()}
    for r in fact.where("weather_category_id is null").collect():
        days.setdefault((r.origin_airport_code, r.flight_date), []).append(r.dep_hour)
    want = set()
    for (code, date), hours in sorted(days.items()):
        if (code, date - dt.timedelta(days=1)) in days:
            continue
        end, missing, flights = date, 0, 0
        while (code, end) in days:
            missing, flights = missing + len(set(days[code, end])), flights + len(days[code, end])
            end += dt.timedelta(days=1)
        a = airports[code]
        want.add((code, a.latitude, a.longitude, date, end - dt.timedelta(days=1), a.timezone or "America/New_York", missing, flights))
    got = gap_requests(fact, model.dim_airport()).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 0
    assert sum(r.flights for r in got) == fact.where("weather_category_id is null").count()
    made_up = spark.createDataFrame(
        [("JFK", dt.date(2022, 7, d), h, None) for d, h in ((1, 5), (1, 5), (1, 6), (2, 0), (4, 1))],
        "origin_airport_code string, flight_date date, dep_hour int, weather_category_id int")
    assert [(r.start_date.day, r.end_date.day, r.missing_hours, r.flights) for r in gap_requests(
        made_up, model.dim_airport()).orderBy("start_date").collect()] == [(1, 2, 3, 4), (4, 4, 1, 1)]
