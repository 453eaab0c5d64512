"""Comparisons of deliveries with earlier loads, recomputed in plain Python."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tarmac.functions.dates import parse_mixed_date
from tarmac.functions.codes import normalize_code
from tarmac.functions.flights import hhmm_to_hour
from tarmac.jobs import build, reconcile


def test_late_files(spark, small):
    rows = spark.read.parquet(f"{small}/flight_records.parquet").select(
        "source_file", parse_mixed_date("fl_date").alias("day"), "cancelled", "arr_delay").collect()
    flights, delayed, cancelled = Counter(), Counter(), Counter()
    for r in rows:
        if r.day:
            flights[r.source_file, r.day] += 1
            cancelled[r.source_file, r.day] += r.cancelled == 1
            delayed[r.source_file, r.day] += r.cancelled != 1 and r.arr_delay is not None and r.arr_delay > 15
    got = {(r.source_file, r.flight_date): r for r in reconcile.late_file_changes(spark, small).collect()}
    before = {k: sum(n for k2, n in flights.items() if k2[1] == k[1] and k2[0] < k[0]) for k in flights}
    assert set(got) == {k for k, n in before.items() if n}
    late = defaultdict(int)
    for k in got:
        late[k[0]] += flights[k]
    for k, r in got.items():
        assert (r.flights_before, r.flights_added, r.file_late_flights) == (before[k], flights[k], late[k[0]])
        assert (r.cancelled_added, r.delayed_added) == (cancelled[k], delayed[k])
        if r.flights_before > r.cancelled_before:
            assert r.delay_rate_before_pct == pytest.approx(100 * r.delayed_before / (r.flights_before - r.cancelled_before))


def test_ledger_findings(spark, small):
    delivered = dict(spark.read.parquet(f"{small}/flight_records.parquet").groupBy("source_file").count().collect())
    ledger = {r.file_name: r for r in spark.read.parquet(f"{small}/load_ledger.parquet").collect()}
    got = {r.file_name: r for r in reconcile.reconcile_ledger(spark, small).collect()}
    assert set(got) == set(delivered) | set(ledger)
    for name, r in got.items():
        assert r.delivered_rows == delivered.get(name, 0) >= r.fact_rows
        loaded = name in ledger and ledger[name].status == "SUCCESS"
        assert (r.finding == "gone") == (name not in delivered)
        assert (r.finding == "waiting") == (name in delivered and not loaded)


def test_readings_too_large_for_their_column(spark, small):
    weather = {}
    for table in ("weather_hourly", "weather_redelivery"):
        first = {}
        for r in spark.read.parquet(f"{small}/{table}.parquet").withColumn("code", normalize_code("airport_iata")).orderBy("line_no").collect():
            first.setdefault((r.code, r.date, r.hour), r)
        weather |= first
    kept = {(r.source_file, r.row_num) for r in build.keep_known_airports(spark, small).collect()}
    flights = spark.read.parquet(f"{small}/flight_records.parquet").select(
        "source_file", "row_num", normalize_code("origin").alias("code"), parse_mixed_date("fl_date").alias("day"),
        hhmm_to_hour("crs_dep_time").alias("hour")).collect()
    limits = {"temperature_c": ("temperature_2m", 999.95), "precipitation_mm": ("precipitation", 999.995),
              "windspeed_kmh": ("windspeed_10m", 999.995)}
    expected = set()
    for f in flights:
        found = weather.get((f.code, f.day, f.hour)) if (f.source_file, f.row_num) in kept else None
        for column, (reading, limit) in limits.items():
            if found and found[reading] is not None and abs(found[reading]) >= limit:
                expected.add((f.source_file, f.row_num, column, found[reading]))
    got = {tuple(r) for r in reconcile.fact_decimal_overflow(spark, small).collect()}
    assert got == expected and expected
