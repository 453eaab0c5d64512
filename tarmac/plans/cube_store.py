"""The cube's stored aggregate, kept current as files are loaded or replaced.

Every flight file has its own partial sums, and every month the sums of all files
at the grain of the five dimension keys. A refresh reads only the facts of the
files that are new or changed, replaces their partial sums, and adds up again the
months that these files touch or touched. Coarser questions are answered from the
months alone.

Nothing is overwritten: a refresh adds a version of the groups it replaces, and
readers take each group's newest one. A refresh that was cut off is repeated as a
whole.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from tarmac import schemas
from tarmac.operators.cube import KEYS, measure_sum
from tarmac.session import stored

# Counts beside the sixteen sums that rollups need.
COUNTS = ("flights", "delayed", "flagged")


class VersionedGroups:
    """A table of groups of rows, each replaced as a whole by adding a new version.

    Rows lie in one folder per write. A write counts once the table of versions
    names it for its groups, so what a cut-off write left behind is never read.
    """

    def __init__(self, spark: SparkSession, path: str, group: str, schema: StructType):
        self.spark, self.group, self.schema = spark, group, schema
        self.rows, self.versions = os.path.join(path, "rows"), os.path.join(path, "versions")
        spark.createDataFrame([], self._stored_rows()).write.mode("ignore").partitionBy("load").parquet(self.rows)
        spark.createDataFrame([], self._version_rows()).write.mode("ignore").parquet(self.versions)

    def _stored_rows(self) -> StructType:
        return StructType([*self.schema.fields]).add("load", "string")

    def _version_rows(self) -> StructType:
        return StructType([self.schema[self.group]]).add("version", "long").add("load", "string")

    def add(self, rows: DataFrame) -> str:
        """Write rows that no reader of `current` sees before `publish` names their load."""
        load = uuid.uuid4().hex
        rows.select(*self.schema.fieldNames()).write.parquet(os.path.join(self.rows, f"load={load}"))
        return load

    def publish(self, load: str, groups: DataFrame) -> None:
        """Make the rows of `load` the whole content of `groups`; a group without rows becomes empty."""
        versions = self.spark.read.schema(self._version_rows()).parquet(self.versions)
        version = (versions.agg(F.max("version")).first()[0] or 0) + 1
        groups.select(self.group, F.lit(version).alias("version"), F.lit(load).alias("load")).distinct().write.mode(
            "append").parquet(self.versions)

    def replace(self, rows: DataFrame, groups: DataFrame) -> None:
        """Make `rows` the whole content of `groups`."""
        self.publish(self.add(rows), groups)

    def every_version(self) -> DataFrame:
        return self.spark.read.schema(self._stored_rows()).parquet(self.rows)

    def current(self) -> DataFrame:
        """The newest version of every group."""
        newest = self.spark.read.schema(self._version_rows()).parquet(self.versions).groupBy(self.group).agg(
            F.max_by("load", "version").alias("load"))
        return self.every_version().join(newest, [self.group, "load"], "left_semi").select(*self.schema.fieldNames())


def _sums(rows: DataFrame, measures: tuple[str, ...] = schemas.MEASURES) -> list[Column]:
    """Sums of measures that are sums already, in the types that they have."""
    return [F.sum(m).cast(rows.schema[m].dataType).alias(m) for m in measures]


class CubeStore:
    """Key-grain sums of the loaded facts under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        fact = schemas.FACT_FLIGHTS
        sums = StructType([fact[k] for k in KEYS])
        for count in COUNTS:
            sums = sums.add(count, "long")
        for m in schemas.MEASURES:
            kind = fact[m].dataType
            sums = sums.add(m, DecimalType(kind.precision + 10, kind.scale) if isinstance(kind, DecimalType) else kind)
        self.files = VersionedGroups(spark, os.path.join(path, "files"), "source_file", StructType([*sums.fields]).add("source_file", "string"))
        self.months = VersionedGroups(spark, os.path.join(path, "months"), "month", StructType([*sums.fields]).add("month", "string"))

    def refresh(self, facts: DataFrame, files: DataFrame) -> None:
        """Take in `files` (source_file), whose facts are now `facts` and nothing else."""
        month = F.coalesce(F.date_format("flight_date", "yyyy-MM"), F.lit("")).alias("month")
        files = files.select("source_file").distinct()
        load = self.files.add(facts.join(files, "source_file", "left_semi").groupBy("source_file", *KEYS).agg(
            F.count(F.lit(1)).alias("flights"), F.count_if("is_delayed").alias("delayed"), F.count("is_delayed").alias("flagged"),
            *[measure_sum(facts, m) for m in schemas.MEASURES]))
        # Old and new versions tell which months the files touch or touched, also after a refresh that was cut off.
        touched = stored(self.files.every_version().join(files, "source_file", "left_semi").select(month).distinct(), "cube-months")
        self.files.publish(load, files)
        rows = self.files.current().withColumn("month", month).join(touched, "month", "left_semi")
        self.months.replace(rows.groupBy("month", *KEYS).agg(*_sums(rows, COUNTS), *_sums(rows)), touched)

    def aggregate(self) -> DataFrame:
        """Flights, the counts for rollups and the sixteen sums by the five keys."""
        return self.months.current().drop("month")


def monthly_totals(aggregate: DataFrame) -> DataFrame:
    """Flights and the sixteen sums per year and month, from the stored aggregate."""
    return aggregate.groupBy(F.year("flight_date").alias("year"), F.month("flight_date").alias("month")).agg(
        *_sums(aggregate, ("flights",)), *_sums(aggregate))
