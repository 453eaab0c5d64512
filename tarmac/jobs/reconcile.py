"""Jobs that compare deliveries with what was loaded before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.functions.flights import flag, is_delayed
from tarmac.plans import facts
from tarmac.plans.model import FlightModel
from tarmac.plans.weather import weather_readings
from tarmac.sources.tables import read_table


def fact_decimal_overflow(spark: SparkSession, folder: str) -> DataFrame:
    """Kept flights whose weather reading, redelivered if possible, does not
    fit its fact column; each of them refuses its whole file."""
    keys = ["w_airport", "w_date", "w_hour"]
    redelivered = weather_readings(read_table(spark, folder, "weather_redelivery", schemas.WEATHER_HOURLY))
    model = FlightModel(spark, folder)
    earlier = weather_readings(model.raw.weather_hourly()).join(redelivered.select(*keys), keys, "left_anti")
    return facts.decimal_overflows(model.classified().filter("kept"), redelivered.unionByName(earlier))


def reconcile_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Per file of the ledger or the deliveries: whether it changed after
    loading ('changed', 'unchanged', 'uncounted'), still waits or is gone."""
    model = FlightModel(spark, folder)
    delivered = model.raw.flight_records().groupBy(F.col("source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("delivered"))
    kept = facts.file_outcomes(model.classified()).filter("accepted").select(
        F.col("source_file").alias("file_name"), "kept_rows")
    ledger = model.raw.load_ledger().select("file_name", "status", F.col("records_loaded").alias("recorded_rows"))
    finding = (F.when(F.col("delivered").isNull(), "gone")
               .when(F.col("status").isNull() | (F.col("status") != "SUCCESS"), "waiting")
               .when(F.col("recorded_rows").isNull(), "uncounted")
               .when(F.col("recorded_rows") == F.col("fact_rows"), "unchanged").otherwise("changed"))
    return (ledger.join(delivered, "file_name", "full").join(kept, "file_name", "left")
            .withColumn("fact_rows", F.coalesce("kept_rows", F.lit(0)).cast("long"))
            .select("file_name", "status", "recorded_rows",
                    F.coalesce("delivered", F.lit(0)).cast("long").alias("delivered_rows"), "fact_rows",
                    finding.alias("finding")))


def late_file_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How each late file changes the totals of dates that earlier files hold."""
    cancelled = F.coalesce(flag("cancelled_raw"), F.lit(False))
    rows = facts.prepare_flights(FlightModel(spark, folder).raw.flights(with_city=False))
    daily = rows.filter("flight_date is not null").groupBy("source_file", "flight_date").agg(
        F.count(F.lit(1)).alias("flights_added"), F.count_if(cancelled).alias("cancelled_added"),
        F.count_if(is_delayed("arr_delay", flag("cancelled_raw"))).alias("delayed_added"))
    earlier = Window.partitionBy("flight_date").orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    late = daily.select("*", *[F.sum(f"{c}_added").over(earlier).alias(f"{c}_before")
                               for c in ("flights", "cancelled", "delayed")]).filter("flights_before is not null")

    def rate(delayed: str, flights: str, cancelled: str) -> Column:
        return F.try_divide(100.0 * F.expr(delayed), F.expr(f"{flights} - ({cancelled})"))

    return late.select(
        "source_file", "flight_date",
        F.sum("flights_added").over(Window.partitionBy("source_file")).alias("file_late_flights"),
        "flights_before", "flights_added", "cancelled_before", "cancelled_added", "delayed_before", "delayed_added",
        rate("delayed_before", "flights_before", "cancelled_before").alias("delay_rate_before_pct"),
        rate("delayed_before + delayed_added", "flights_before + flights_added", "cancelled_before + cancelled_added")
        .alias("delay_rate_after_pct"))
