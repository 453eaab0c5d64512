"""Delivered flight CSVs with odd layouts and values; all of them are made up."""

import csv

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType

from tarmac import schemas
from tarmac.sources.files import read_airline_file, typed
from tarmac.sources.landing import FILE_COLUMNS, FlightFolder

NAMES = [f.name for f in FILE_COLUMNS]
ODD_TEXTS = ["NA", "None", " padded ", 'say "hi"', "a,b", "^", '"', "null", "#N/A", "São Paulo, SP"]


def write(path, rows, names=NAMES, end="\n"):
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator=end)
        writer.writerow(names)
        writer.writerows([row.get(n.strip().lower(), "") for n in names] for row in rows)


def names(spark, *files):
    return spark.createDataFrame([(f,) for f in files], "file_name string")


def flight(**values):
    return {"fl_date": "2022-07-01", "op_unique_carrier": "AA", "origin": "JFK", "dest": "LAX", "crs_dep_time": "900", **values}


def test_text_comes_back_as_it_was(spark, tmp_path):
    write(tmp_path / "a.csv", [flight(origin_city_name=t, tail_num="", distance="1.50", crs_dep_time="905.0") for t in ODD_TEXTS])
    rows = FlightFolder(spark, str(tmp_path)).land(names(spark, "a.csv")).rows.orderBy("row_num").collect()
    assert [r.origin_city_name for r in rows] == ODD_TEXTS
    assert [r.row_num for r in rows] == list(range(1, len(ODD_TEXTS) + 1))
    assert {(r.source_file, r.tail_num, r.distance, r.crs_dep_time, r.arr_delay) for r in rows} == {("a.csv", None, 1.5, 905, None)}

    (tmp_path / "airlines.txt").write_text("name^iata_code\nNorth^NA\n^XX\n None ^N1\n")
    airlines = read_airline_file(spark, str(tmp_path / "airlines.txt")).orderBy("line_no").collect()
    assert [tuple(r) for r in airlines] == [("NA", "North", 1), ("XX", None, 2), ("N1", " None ", 3)]


def test_every_file_has_its_own_layout(spark, tmp_path):
    cities = [flight(origin_city_name=f"{i},x") for i in range(50)]
    write(tmp_path / "a.csv", cities)
    write(tmp_path / "b.csv", cities, [n.upper() for n in reversed(NAMES)], end="\r\n")
    write(tmp_path / "c.csv", cities, ["extra", *NAMES[::2], " more ", *NAMES[1::2]])
    write(tmp_path / "d.csv", cities, list(schemas.FLIGHT_LOADER_COLUMNS) + ["origin_city_name"])
    write(tmp_path / "lacks.csv", cities, [n for n in NAMES if n != "dest"])
    write(tmp_path / "no_date.csv", cities, [n for n in NAMES if n != "fl_date"])
    write(tmp_path / "only_titles.csv", [])
    (tmp_path / "blank.csv").write_text("\n")
    (tmp_path / "not_written_yet.csv").write_text("")
    folder = FlightFolder(spark, str(tmp_path))
    landed = folder.land(folder.files())
    for name in "abcd":
        rows = landed.rows.where(F.col("source_file") == f"{name}.csv").orderBy("row_num").collect()
        assert [(r.row_num, r.origin_city_name, r.dest, r.fl_date) for r in rows] == [
            (i + 1, f"{i},x", "LAX", "2022-07-01") for i in range(50)]
    assert landed.rows.select("source_file").distinct().count() == 4
    problems = {r.file_name: r.problem for r in landed.problems.collect()}
    assert set(problems) == {"lacks.csv", "no_date.csv", "blank.csv"} and "dest" in problems["lacks.csv"]
    assert folder.land(names(spark, "b.csv")).rows.count() == 50


def test_numbers_are_read_without_a_look_at_empty_text(spark):
    """That look, in twenty columns, made the code of a row too large for the JVM to compile."""
    assert "nullif" in str(typed(F.col("cell"), StringType()))
    assert "nullif" not in str(typed(F.col("cell"), DoubleType()))
    cells = spark.createDataFrame([("",), (" ",), ("NA",), ("1.50",)], "cell string")
    assert [r[0] for r in cells.select(typed(F.col("cell"), DoubleType())).collect()] == [None, None, None, 1.5]
    assert [r[0] for r in cells.select(typed(F.col("cell"), IntegerType())).collect()] == [None, None, None, 1]
