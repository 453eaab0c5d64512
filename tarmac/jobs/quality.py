"""Quality jobs: the post-load rule suite and the load-time audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.codes import normalize_code
from tarmac.operators import quality
from tarmac.plans import loads
from tarmac.plans.loads import DEFAULT_RUN_TIME
from tarmac.plans.model import FlightModel
from tarmac.plans.quality_suite import run_quality_suite as _suite
from tarmac.plans.warehouse import DIMENSIONS, Warehouse
from tarmac.session import new_scratch_folder


def run_quality_suite(spark: SparkSession, folder: str, at: dt.datetime = DEFAULT_RUN_TIME,
                      root: str | None = None) -> DataFrame:
    """Run the 34 rules on the tables a first full load stores."""
    model = FlightModel(spark, folder)
    wh = Warehouse(spark, root or new_scratch_folder(spark, "quality-suite")).ensure_tables()
    loads.initial_load(model, wh, at)
    tables = {name: wh.dimension(name) for name in DIMENSIONS}
    tables["fact_flights"] = wh.visible_facts()
    return _suite(tables, bounds={"dim_airline": model.airline_bound,
                                  "dim_airport": model.airport_bound})


def audit_fact_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per loaded file: weather coverage, delay rate, unexplained missing delays."""
    return quality.audit_fact_batch(FlightModel(spark, folder).fact_measures())


def observed_airport_codes(flights: DataFrame) -> DataFrame:
    """Distinct normalized non-NULL origin and destination codes."""
    return (flights.select(F.explode(F.array(normalize_code("origin"), normalize_code("dest")))
                           .alias("code")).filter(F.col("code").isNotNull()).distinct())


def audit_dim_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Warnings about the airport dimension against the codes flights use."""
    model = FlightModel(spark, folder)
    return quality.audit_dim_airport(model.dim_airport(),
                                     observed_airport_codes(model.raw.flights(with_city=False)))


def quality_verdict(spark: SparkSession, folder: str, at: dt.datetime = DEFAULT_RUN_TIME,
                    root: str | None = None) -> DataFrame:
    """One row: whether all 34 rules passed, and how many failed."""
    return quality.overall_verdict(run_quality_suite(spark, folder, at, root))
