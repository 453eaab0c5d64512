import datetime as dt

from pyspark.sql import functions as F

from tarmac.functions.codes import city_name, normalize_code, state_from_region, strip_country_prefix
from tarmac.functions.dates import calendar_attributes, is_us_holiday, parse_mixed_date
from tarmac.functions.flights import (
    cancellation_reason,
    elapsed_minutes,
    hhmm_to_hour,
    is_delayed,
    time_block,
    weather_category_id,
)


def one_col(spark, values, dtype, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_normalize_code_strips_unicode_space_and_upper_cases(spark):
    vals = [" jfk ", "\tlax\n", "a b", "", "   ", None, "　sfo ", "\x1cord\x1f"]
    got = one_col(spark, vals, "string", normalize_code)
    assert got == ["JFK", "LAX", "A B", "", "", None, "SFO", "ORD"]
    again = one_col(spark, got, "string", normalize_code)
    assert again == got


def test_city_state_and_prefix(spark):
    assert one_col(spark, ["Dallas/Fort Worth, TX", " Boston , MA", None], "string", city_name) == \
        ["Dallas/Fort Worth", "Boston", None]
    assert one_col(spark, ["US-CA", "PR-U-A", "US-U-A", "US", None], "string", state_from_region) == \
        ["CA", "PR", "U", None, None]
    assert one_col(spark, ["US-CA", "PR-U-A"], "string", strip_country_prefix) == ["CA", "PR-U-A"]


def test_parse_mixed_dates(spark):
    vals = ["2022-07-01", "7/1/2022", "7/1/2022 12:00:00 AM", " 9/30/2023 11:15:00 PM ",
            "13/1/2022", "2/30/2022", "TBD", "", None]
    got = one_col(spark, vals, "string", parse_mixed_date)
    d = dt.date
    assert got == [d(2022, 7, 1), d(2022, 7, 1), d(2022, 7, 1), d(2023, 9, 30), None, None, None, None, None]


def test_calendar_attributes(spark):
    df = spark.createDataFrame([(dt.date(2022, 7, 2),)], "d date")
    row = df.select(*calendar_attributes("d")).first()
    assert (row.year, row.quarter, row.month, row.day_of_week, row.is_weekend) == \
        (2022, 3, 7, "Saturday", True)


def test_holidays_in_two_third_quarters(spark):
    start = dt.date(2022, 7, 1)
    days = [start + dt.timedelta(days=i) for i in range(92)]
    days += [dt.date(2023, 7, 1) + dt.timedelta(days=i) for i in range(92)]
    df = spark.createDataFrame([(x,) for x in days], "d date")
    flagged = sorted(r[0] for r in df.filter(is_us_holiday("d")).collect())
    assert flagged == [dt.date(2022, 7, 4), dt.date(2022, 9, 5), dt.date(2023, 7, 4), dt.date(2023, 9, 4)]


def test_holiday_observed_days_and_weekday_rules(spark):
    cases = {
        dt.date(2021, 12, 31): True,   # 1 January 2022 is a Saturday
        dt.date(2022, 12, 26): True,   # Christmas 2022 is a Sunday
        dt.date(2022, 12, 25): True,
        dt.date(2020, 6, 19): False,   # Juneteenth only from 2021
        dt.date(2023, 6, 19): True,
        dt.date(2023, 11, 23): True,   # fourth Thursday of November
        dt.date(2023, 5, 29): True,    # last Monday of May
        dt.date(2023, 10, 9): True,    # second Monday of October
        dt.date(2023, 1, 16): True,    # third Monday of January
        dt.date(2023, 2, 20): True,    # third Monday of February
        dt.date(2023, 2, 13): False,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "d date")
    got = {r[0]: r[1] for r in df.select("d", is_us_holiday("d")).collect()}
    assert got == cases


def test_departure_hour_and_block(spark):
    vals = [None, 59, 600, 2359, 2400, 2500, -5]
    assert one_col(spark, vals, "int", hhmm_to_hour) == [0, 0, 6, 23, 0, 23, 0]
    hours = [5, 6, 11, 12, 17, 18]
    assert one_col(spark, hours, "int", time_block) == \
        ["Night", "Morning", "Morning", "Afternoon", "Afternoon", "Evening"]


def test_weather_category_id(spark):
    vals = [0.9, 3.9, 4.0, 49.0, 94.0, 99.0, -1.0, 100.0, None, 0.0, -0.5, 44.0, 95.5, float("nan")]
    assert one_col(spark, vals, "double", weather_category_id) == \
        [0, 1, 2, 3, 11, 12, 1, None, None, 0, 0, 2, 11, None]


def test_elapsed_reason_and_delay_flag(spark):
    df = spark.createDataFrame([(20.0, 120.0, 5.0), (None, 120.0, 5.0)], "a double, s double, d double")
    assert [r[0] for r in df.select(elapsed_minutes("a", "s", "d")).collect()] == [135.0, None]
    assert one_col(spark, ["C", "c", "E", None, " C"], "string", cancellation_reason) == \
        ["National Air System", None, None, None, None]
    rows = [(15.0, False), (16.0, False), (30.0, True), (None, False)]
    df = spark.createDataFrame(rows, "a double, c boolean")
    assert [r[0] for r in df.select(is_delayed("a", "c")).collect()] == [False, True, None, False]
