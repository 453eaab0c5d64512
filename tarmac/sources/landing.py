"""Delivered flight CSVs, landed as a table before anything is computed.

The text is parsed once, into plain cells that keep the file and the place of
every row, and written to shared storage. Verdicts, dimensions and facts then
read that table instead of the text. Columns are found by each file's own
header, so files may order them differently; a file that lacks one is reported
instead of read.
"""

from __future__ import annotations

import csv
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tarmac import schemas
from tarmac.session import stored
from tarmac.sources.files import CSV_OPTIONS, list_files, typed
from tarmac.sources.tables import MissingColumnError

# Columns of a delivered file; where a row came from is not among them.
FILE_COLUMNS = tuple(f for f in schemas.FLIGHT_RECORDS.fields if f.name not in ("source_file", "row_num"))
REQUIRED = (*schemas.FLIGHT_LOADER_COLUMNS, "origin_city_name")
BETWEEN_TITLES = "\x1f"


def _cells(width: int) -> list[str]:
    return [f"c{i}" for i in range(width)]


def flight_lines(reader, folder: str, file_glob: str = "*.csv", width: int = len(FILE_COLUMNS)) -> DataFrame:
    """Every line of the CSVs in a folder, headers included, cut into `width` cells.

    `reader` is `spark.read` or `spark.readStream`. A line with another number
    of cells also keeps its whole text in `line`.
    """
    schema = StructType([StructField(c, StringType()) for c in (*_cells(width), "line")])
    options = {**CSV_OPTIONS, "header": "false", "multiLine": "false", "mode": "PERMISSIVE",
               "columnNameOfCorruptRecord": "line", "pathGlobFilter": file_glob}
    return reader.options(**options).schema(schema).csv(folder).select(
        "*", F.col("_metadata.file_name").alias("source_file"), F.col("_metadata.file_block_start").alias("block"))


def first_width(spark: SparkSession, path: str, file_glob: str) -> int:
    """How many cells the first line in a folder has."""
    return len(spark.read.options(pathGlobFilter=file_glob, quote='"', escape='"').csv(path).columns) or len(FILE_COLUMNS)


@dataclass
class Landed:
    """Typed flight rows, the names (file_name) of the files found, and the
    (file_name, problem) of those that could not be read."""

    rows: DataFrame
    files: DataFrame
    problems: DataFrame


def _titles(cells: list[str]) -> Column:
    """The header as text on lines that can be one: those of a file's first block with a required title."""
    title = F.lit(REQUIRED[0])
    found = F.lower("line").contains(title)
    for c in cells:
        found = found | (F.trim(F.lower(c)) == title)
    # One look at the whole line spares almost all rows the look at each cell.
    possible = F.lower(F.concat_ws(BETWEEN_TITLES, "line", *cells)).contains(title)
    return F.when((F.col("block") == 0) & possible & found, F.struct(F.col("line").isNotNull().alias("whole"), F.coalesce(
        "line", F.concat_ws(BETWEEN_TITLES, *[F.coalesce(c, F.lit("")) for c in cells])).alias("text")))


def land(lines: DataFrame, required: tuple[str, ...] = REQUIRED) -> Landed:
    """Store lines of `flight_lines` and give the flight rows that they hold.

    `row_num` is a row's place after its header. Places come from counts per
    file block, so no task holds a whole file.
    """
    spark = lines.sparkSession
    cells = [c for c in lines.columns if c not in ("line", "source_file", "block")]
    table = stored(lines.select("*", _titles(cells).alias("titles"), F.monotonically_increasing_id().alias("pos")),
                   "landed-flights")
    counted = table.groupBy("source_file", "block").agg(F.count(F.lit(1)).alias("lines"), F.min("pos").alias("first"))
    headers = table.where("titles is not null").select("source_file", "block", F.col("pos").alias("first"), "titles")
    blocks = counted.join(headers, ["source_file", "block", "first"], "left")
    of_file = Window.partitionBy("source_file").orderBy("block")
    blocks = stored(blocks.select(
        "source_file", "block", F.first("titles").over(of_file).alias("titles"),
        (F.coalesce(F.sum("lines").over(of_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
         - F.col("first")).alias("shift")), "landed-blocks")
    placed = table.drop("titles").join(blocks, ["source_file", "block"]).withColumn(
        "row_num", (F.col("pos") + F.col("shift")).cast("int")).where("row_num > 0")

    # Providers change their layout rarely, so there are only a few headers.
    parts, problems = [], []
    for (titles,) in blocks.select("titles").distinct().collect():
        names = [] if titles is None else (
            next(csv.reader([titles.text])) if titles.whole else titles.text.split(BETWEEN_TITLES))
        place = {name.strip().strip("\ufeff").lower(): i for i, name in reversed(list(enumerate(names)))}
        same = F.col("titles").isNull() if titles is None else F.col("titles.text") == titles.text
        missing = [c for c in required if c not in place]
        if missing:
            problems.append(blocks.where(same).select(
                F.col("source_file").alias("file_name"), F.lit(f"no column {', '.join(missing)}").alias("problem")).distinct())
        else:
            parts.append(_typed_rows(placed.where(same), cells, place, len(names)))
    return Landed(_union(parts) if parts else spark.createDataFrame([], schemas.FLIGHT_RECORDS),
                  blocks.select(F.col("source_file").alias("file_name")).distinct(),
                  _union(problems) if problems else spark.createDataFrame([], "file_name string, problem string"))


def _union(frames: list[DataFrame]) -> DataFrame:
    first, *others = frames
    for other in others:
        first = first.unionByName(other)
    return first


def _typed_rows(placed: DataFrame, cells: list[str], place: dict[str, int], width: int) -> DataFrame:
    """Flight columns of the rows of one layout; columns that it lacks are NULL."""
    whole = F.from_csv("line", ", ".join(f"{c} string" for c in _cells(width)),
                       {k: v for k, v in CSV_OPTIONS.items() if k in ("quote", "escape")})

    def cell(i: int) -> Column:
        short = F.col(cells[i]) if i < len(cells) else F.lit(None).cast("string")
        return short if width == len(cells) else F.when(F.col("line").isNull(), short).otherwise(whole[f"c{i}"])

    return placed.select("source_file", "row_num", *[
        (typed(cell(place[f.name]), f.dataType) if f.name in place else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in FILE_COLUMNS])


@dataclass
class FlightFolder:
    """A folder that flight CSVs are delivered to."""

    spark: SparkSession
    path: str
    file_glob: str = "*.csv"

    def files(self) -> DataFrame:
        """Names (file_name) of the files now in the folder; files of zero bytes
        have not been written yet."""
        return list_files(self.spark, self.path, self.file_glob)

    def rows(self) -> DataFrame:
        """The flight rows of all files now in the folder."""
        return scan_flight_csv(self.spark, self.path, self.file_glob)

    def land(self, wanted: DataFrame) -> Landed:
        """The rows of the files named in `wanted` (file_name).

        Only files between the first and the last wanted name are opened.
        """
        lines = flight_lines(self.spark.read, self.path, self.file_glob, first_width(self.spark, self.path, self.file_glob))
        landed = land(within_names(lines, "source_file", wanted))
        names = wanted.select("file_name")
        empty = names.join(landed.files, "file_name", "left_anti").withColumn("problem", F.lit("no lines"))
        return Landed(landed.rows.join(names.withColumnRenamed("file_name", "source_file"), "source_file", "left_semi"),
                      names, landed.problems.join(names, "file_name", "left_semi").unionByName(empty))


def scan_flight_csv(spark: SparkSession, path: str, file_glob: str = "*.csv", with_city: bool = True) -> DataFrame:
    """All delivered flight CSVs of a folder as flight rows; every file must have the loader's columns."""
    required = REQUIRED if with_city else schemas.FLIGHT_LOADER_COLUMNS
    landed = land(flight_lines(spark.read, path, file_glob, first_width(spark, path, file_glob)), required)
    bad = landed.problems.first()
    if bad:
        raise MissingColumnError(f"{bad.file_name}: {bad.problem}")
    return landed.rows.select("source_file", "row_num", *required)


def within_names(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """Rows whose file name lies between the first and the last wanted one.

    Two names suffice for the scan to skip most other files: deliveries are
    named by date, and a load takes them in the order of their names.
    """
    first, last = wanted.agg(F.min("file_name"), F.max("file_name")).first()
    return rows.where(F.col(column).between(first, last)) if first is not None else rows.limit(0)
