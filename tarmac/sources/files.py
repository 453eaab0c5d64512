"""Delimited-file sources and sinks: the `^`-separated airline file,
comma-separated dictionaries and weather, and header-CSV folders.

CSV columns are read as strings and picked by header name; every file's
header is validated against the first (`enforceSchema=False`), so a file with
a different layout fails instead of binding columns by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, NumericType, StructField, StructType

from tarmac import schemas
from tarmac.session import stored
from tarmac.sources.tables import MissingColumnError

CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def typed(text: Column, kind: DataType) -> Column:
    """A cell's text as a value. Only an empty cell is NULL: text such as 'NA'
    stays as it is. Numbers go through double, so '1.00' reads as an integer;
    what is no number where one belongs is NULL."""
    if isinstance(kind, NumericType):
        number = text.try_cast("double")
        return number if isinstance(kind, DoubleType) else number.try_cast(kind)
    return F.nullif(text, F.lit("")).try_cast(kind)


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ",",
                   file_glob: str | None = None, line_breaks: bool = True) -> DataFrame:
    """Read header CSV files, picking the schema's columns by header name
    (case-insensitive) and casting them (see `typed`). Where no value holds a
    line break, `line_breaks=False` lets several tasks share a large file."""
    reader = (spark.read.options(**CSV_OPTIONS).option("sep", sep).option("multiLine", line_breaks)
              .option("enforceSchema", "false").option("inferSchema", "false"))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    raw = reader.csv(path)
    present = {c.strip().lower(): c for c in raw.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnError(f"{path}: missing required column(s) {missing}")
    return raw.select(*[typed(F.col(f"`{present[f.name.lower()]}`"), f.dataType).alias(f.name) for f in schema.fields],
                      F.col("_metadata.file_name").alias("_file"),
                      F.col("_metadata.file_block_start").alias("_block"),
                      F.monotonically_increasing_id().alias("_pos"))


def number_lines(df: DataFrame, file_col: str = "_file") -> DataFrame:
    """Add the 1-based line number of each row within its file.

    Rows of one file split are read in order by one task, so their
    monotonically increasing ids are consecutive. Counting rows per
    (file, split) and taking a running total over that small table gives each
    split's offset; no window ever holds a whole file, however large it is.
    The rows are stored first: how Spark splits a file changes with the number
    of executors, so two readings of the text might disagree.
    """
    df = stored(df, "landed-lines")
    splits = (df.groupBy(file_col, "_block")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")))
    w = Window.partitionBy(file_col).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return (df.join(splits.select(file_col, "_block", "_offset", "_first"), [file_col, "_block"])
            .withColumn("row_num", (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("int"))
            .drop("_block", "_offset", "_first", "_pos"))


def read_airline_file(spark: SparkSession, path: str) -> DataFrame:
    """The '^'-separated carrier dictionary with its line number."""
    schema = StructType([f for f in schemas.AIRLINE_DIRECTORY.fields if f.name != "line_no"])
    df = read_delimited(spark, path, schema, "^")
    return number_lines(df).withColumnRenamed("row_num", "line_no").select(
        "iata_code", "name", F.col("line_no").cast("long"))


def list_files(spark: SparkSession, path: str, file_glob: str = "*.csv") -> DataFrame:
    """Names (file_name) of the files in a folder, without reading them."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", file_glob).load(path)
            .select(F.col("_metadata.file_name").alias("file_name")))


def read_airport_file(spark: SparkSession, path: str) -> DataFrame:
    """The comma-separated airport dictionary, whose key column is `id`."""
    schema = StructType([StructField("id", LongType()), *schemas.AIRPORT_DIRECTORY.fields[1:]])
    return stored(read_delimited(spark, path, schema).drop("_file", "_block", "_pos"), "landed-airports").withColumnRenamed(
        "id", "airport_id")


def read_weather_file(spark: SparkSession, path: str) -> DataFrame:
    """Downloaded hourly weather with its line number."""
    schema = StructType([f for f in schemas.WEATHER_HOURLY.fields if f.name != "line_no"])
    return number_lines(read_delimited(spark, path, schema, line_breaks=False)).withColumn(
        "line_no", F.col("row_num").cast("long")).drop("_file", "row_num")


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a folder with header CSV; NULL is written empty and an empty
    string as "" so both survive a read back."""
    (df.write.mode("overwrite").options(**CSV_OPTIONS)
     .option("emptyValue", '""').option("nullValue", None).csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a header-CSV folder written by `write_csv` with declared types.

    An unquoted empty field reads as NULL and a quoted one ("") as the empty
    string: the NULL marker is set to a character that never occurs, so only
    the parser's own missing-value case yields NULL.
    """
    return (spark.read.options(**CSV_OPTIONS).option("enforceSchema", "false")
            .option("nullValue", "\u0000").schema(schema).csv(path))
