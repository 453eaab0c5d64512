"""Loads from delivered text files, written here from the Parquet tables."""

from tarmac import schemas
from tarmac.sources.files import read_delimited
from tarmac.sources.landing import scan_flight_csv


def _rows(df):
    return sorted(map(str, df.drop("source_file").collect()))


def test_several_tasks_share_a_large_flight_file(spark, tmp_path):
    header = ",".join(schemas.FLIGHT_LOADER_COLUMNS)
    lines = [f"7/4/2022,AA,JFK,LAX,{i}" + "," * 15 for i in range(3000)]
    (tmp_path / "flights.csv").write_text("\n".join([header, *lines]) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        parts = read_delimited(spark, str(tmp_path), schemas._struct(("origin", schemas.S)), line_breaks=False)
        assert parts.select("_block").distinct().count() > 3
        rows = scan_flight_csv(spark, str(tmp_path), with_city=False)
        assert rows.filter("row_num = crs_dep_time + 1").count() == 3000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
