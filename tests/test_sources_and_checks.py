import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.operators import quality
from tarmac.sources.files import read_csv, write_csv
from tarmac.sources.landing import scan_flight_csv
from tarmac.sources.tables import MissingColumnError, RawTables, conform

HEADER = ("FL_DATE,OP_UNIQUE_CARRIER,ORIGIN,DEST,ORIGIN_CITY_NAME,CRS_DEP_TIME,ARR_DELAY,DEP_DELAY,"
          "CARRIER_DELAY,WEATHER_DELAY,NAS_DELAY,SECURITY_DELAY,LATE_AIRCRAFT_DELAY,TAXI_OUT,TAXI_IN,"
          "CRS_ELAPSED_TIME,AIR_TIME,DISTANCE,CANCELLED,CANCELLATION_CODE,DIVERTED,EXTRA")


def write_flight_csv(path, n, shift=0):
    with open(path, "w") as f:
        f.write(HEADER + "\n")
        for i in range(n):
            f.write(f'7/{1 + i % 28}/2022,AA,JFK,LAX,"New York, NY",{(i * 37) % 2400},{i - shift},1.00,'
                    f",,,,,10,5,300,280,2475,{'1.00' if i % 50 == 0 else '0.00'},{'B' if i % 50 == 0 else ''},0,x\n")


def test_csv_scan_numbers_lines_across_splits(spark, tmp_path):
    folder = tmp_path / "bts"
    folder.mkdir()
    write_flight_csv(folder / "bts_a.csv", 3000)
    write_flight_csv(folder / "bts_b.csv", 17, shift=5)
    (folder / "notes.txt").write_text("not a flight file\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        df = scan_flight_csv(spark, str(folder))
        rows = df.select("source_file", "row_num", "arr_delay", "cancelled", "origin_city_name").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in rows:
        by_file.setdefault(r.source_file, []).append(r)
    assert set(by_file) == {"bts_a.csv", "bts_b.csv"}
    for name, shift in (("bts_a.csv", 0), ("bts_b.csv", 5)):
        got = sorted(by_file[name], key=lambda r: r.row_num)
        assert [r.row_num for r in got] == list(range(1, len(got) + 1))
        assert all(r.arr_delay == r.row_num - 1 - shift for r in got)
    assert by_file["bts_a.csv"][0].origin_city_name == "New York, NY"
    assert {r.cancelled for r in rows} == {0.0, 1.0}


def test_missing_column_is_an_error(spark, tmp_path):
    folder = tmp_path / "bad"
    folder.mkdir()
    (folder / "f.csv").write_text("FL_DATE,ORIGIN\n7/1/2022,JFK\n")
    with pytest.raises(MissingColumnError):
        scan_flight_csv(spark, str(folder))
    df = spark.createDataFrame([(1, "x")], "airport_id long, iata_code string")
    with pytest.raises(MissingColumnError):
        conform(df, schemas.AIRPORT_DIRECTORY)


def test_csv_round_trip_keeps_nulls_commas_and_quotes(spark, tmp_path):
    rows = [("A1", 'Say "hi", world', None, "", 1.5, None, "small", "ST", "Zone/X"),
            ("B2", "plain", "Town, ST", "US-CA", None, 2.25, None, None, None)]
    df = spark.createDataFrame(rows, schemas.MATCHED_AIRPORTS)
    out = str(tmp_path / "matched")
    write_csv(df, out)
    write_csv(df, out)
    back = read_csv(spark, out, schemas.MATCHED_AIRPORTS)
    assert sorted(back.collect()) == sorted(df.collect())


def test_raw_tables_read_declared_types(spark, small):
    raw = RawTables(spark, small)
    assert raw.airport_directory().schema == schemas.AIRPORT_DIRECTORY
    assert raw.flights(with_city=False).columns[:3] == ["source_file", "row_num", "fl_date"]
    assert raw.flights(with_city=False).count() == raw.flight_records().count()


def test_rules_pass_fail_and_null(spark):
    t = spark.createDataFrame([(1, True), (2, None), (3, False)], "k int, f boolean")
    empty = spark.createDataFrame([], "k int, f boolean")
    rules = [quality.Rule(1, "t", "3 rows", quality.row_count(), lambda v: v == 3),
             quality.Rule(2, "t", "no NULL flag", quality.count_where(F.col("f").isNull()), lambda v: v == 0),
             quality.Rule(3, "e", "coverage", quality.coverage_pct("f"), lambda v: v >= 0),
             quality.Rule(4, "t", "dups", None, lambda v: v == 0)]
    got = {r.rule_no: (r.value, r.passed) for r in quality.run_rules(
        {"t": t, "e": empty}, rules, {4: quality.duplicated_keys(t, "k")}).collect()}
    assert got == {1: (3.0, True), 2: (1.0, False), 3: (None, False), 4: (0.0, True)}
