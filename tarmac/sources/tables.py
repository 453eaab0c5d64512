"""Reading the raw input tables with their declared schemas.

Columns are selected by name and cast to the declared type, so a file whose
columns are reordered or widened still reads correctly, and a missing
required column fails the job instead of silently yielding NULLs. Parquet
scans keep column pruning and filter push-down because the projection is a
plain select over the scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac import schemas

if TYPE_CHECKING:
    from tarmac.sources.landing import FlightFolder


class MissingColumnError(ValueError):
    """A required input column is absent."""


def conform(df: DataFrame, schema: StructType, table: str = "input") -> DataFrame:
    """Select the schema's columns by name, cast to the declared types."""
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnError(f"{table}: missing required column(s) {missing}")
    return df.select([
        F.col(f"`{present[f.name.lower()]}`").cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read one raw table of a folder of Parquet tables with its declared schema."""
    schema = schema or schemas.RAW_TABLES[name]
    return conform(spark.read.parquet(table_path(folder, name)), schema, name)


def glob_filter(column: str, pattern: str):
    """SQL predicate matching a file-name glob ('*.csv', 'bts_*.csv')."""
    like = pattern.replace("%", r"\%").replace("_", r"\_").replace("*", "%").replace("?", "_")
    return F.col(column).like(like)


def read_flight_files(spark: SparkSession, folder: str, file_glob: str = "*.csv",
                      extra_columns: tuple[str, ...] = (), delivered: DataFrame | None = None) -> DataFrame:
    """The delivered flight rows: source_file, row_num and the loader columns.

    Values are unchanged (no trimming or parsing; NaN stays NaN). Only files
    whose name matches `file_glob` count.
    """
    wanted = ("source_file", "row_num") + schemas.FLIGHT_LOADER_COLUMNS + tuple(extra_columns)
    by_name = {f.name: f for f in schemas.FLIGHT_RECORDS.fields}
    schema = StructType([by_name[c] for c in wanted])
    rows = delivered if delivered is not None else spark.read.parquet(table_path(folder, "flight_records"))
    df = conform(rows, schema, "flight_records")
    if file_glob not in ("*", None):
        df = df.filter(glob_filter("source_file", file_glob))
    return df


@dataclass
class RawTables:
    """The raw inputs of the warehouse, read lazily from one folder of tables.

    `flight_glob` picks which delivered flight files count (default all
    names ending in .csv). `delivered` replaces the folder's flight rows, for
    instance by those of one micro-batch, and `texts` by those of a folder of
    delivered CSVs. `given` replaces other tables by name.
    """

    spark: SparkSession
    folder: str
    flight_glob: str = "*.csv"
    delivered: DataFrame | None = None
    texts: FlightFolder | None = None
    given: dict[str, DataFrame] = field(default_factory=dict)
    _cache: dict = field(default_factory=dict, repr=False)

    def flights(self, with_city: bool = True) -> DataFrame:
        extra = ("origin_city_name",) if with_city else ()
        if self.texts is not None and "flights" not in self._cache:
            self._cache["flights"] = self.texts.rows()
        rows = self._cache.get("flights", self.delivered)
        return read_flight_files(self.spark, self.folder, self.flight_glob, extra, rows)

    def flight_files(self) -> DataFrame:
        """Distinct names (file_name) of the delivered flight files that count."""
        if self.texts is not None:
            return self.texts.files()
        return self.flights(with_city=False).select(F.col("source_file").alias("file_name")).distinct()

    def _table(self, name: str) -> DataFrame:
        if name in self.given:
            return conform(self.given[name], schemas.RAW_TABLES[name], name)
        return read_table(self.spark, self.folder, name)

    def flight_records(self) -> DataFrame:
        return read_table(self.spark, self.folder, "flight_records")

    def airline_directory(self) -> DataFrame:
        return self._table("airline_directory")

    def airport_directory(self) -> DataFrame:
        return self._table("airport_directory")

    def weather_hourly(self) -> DataFrame:
        return self._table("weather_hourly")

    def weather_responses(self) -> DataFrame:
        return read_table(self.spark, self.folder, "weather_responses")

    def zone_shapes(self) -> DataFrame:
        return read_table(self.spark, self.folder, "zone_shapes")

    def load_ledger(self) -> DataFrame:
        return read_table(self.spark, self.folder, "load_ledger")

    def row_count(self, name: str) -> int:
        """Row count of a raw table (from the footers where it is Parquet)."""
        if name not in self._cache:
            self._cache[name] = self._table(name).count()
        return self._cache[name]
