"""Load jobs: each runs against a fresh warehouse under the session's
checkpoint folder (or a given root) and returns what the run left behind.

The raw `load_ledger` table seeds the ledger of incremental runs; facts of
files it lists as loaded are not part of the raw inputs, so ids start after
the facts the warehouse itself holds.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import constraints as C
from tarmac.plans import loads
from tarmac.plans.loads import DEFAULT_RUN_TIME, LEDGER_COLUMNS
from tarmac.plans.model import FlightModel
from tarmac.plans.warehouse import Warehouse
from tarmac.session import new_scratch_folder, stored


def _warehouse(spark: SparkSession, root: str | None, purpose: str) -> Warehouse:
    return Warehouse(spark, root or new_scratch_folder(spark, purpose)).ensure_tables()


def _seeded(spark: SparkSession, model: FlightModel, root: str | None, purpose: str) -> Warehouse:
    wh = _warehouse(spark, root, purpose)
    wh.seed_ledger(model.raw.load_ledger())
    return wh


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered flight files not yet loaded successfully, in load order."""
    model = FlightModel(spark, folder)
    delivered = loads.delivered_files(model.raw.flight_records(), model.raw.flight_glob)
    ledger = model.raw.load_ledger()
    return loads.pending_files(delivered, ledger)


def record_load_results(spark: SparkSession, folder: str, at: dt.datetime = DEFAULT_RUN_TIME,
                        root: str | None = None) -> DataFrame:
    """The ledger after upserting every pending file's outcome."""
    model = FlightModel(spark, folder)
    wh = _seeded(spark, model, root, "record-load-results")
    return loads.record_load_results(model, wh, at).select(*LEDGER_COLUMNS, "error")


def mark_loaded(spark: SparkSession, folder: str, at: dt.datetime = DEFAULT_RUN_TIME,
                root: str | None = None) -> DataFrame:
    """The ledger after merging the pending files in as loaded."""
    model = FlightModel(spark, folder)
    wh = _seeded(spark, model, root, "mark-loaded")
    return loads.mark_loaded(wh, loads.pending_files(model.flight_files(), wh.ledger_state()), at).select(*LEDGER_COLUMNS)


def overwrite_dimension(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The stored airline dimension after replacing earlier content with a new build."""
    model = FlightModel(spark, folder)
    wh = _warehouse(spark, root, "overwrite-dimension")
    earlier = model.raw.airline_directory().select(
        F.col("iata_code").alias("airline_code"), F.col("name").alias("airline_name"))
    wh.write_dimension("dim_airline", earlier)
    return wh.write_dimension("dim_airline", model.dim_airline())


def append_fact_file(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stored rows and id range per file after appending every file once and
    the first file a second time."""
    model = FlightModel(spark, folder)
    wh = _warehouse(spark, root, "append-fact-file")
    fact = model.fact()
    wh.write_facts(fact)
    first = fact.agg(F.min("source_file")).first()[0]
    if first is not None:
        wh.write_facts(fact.filter(F.col("source_file") == first))
    return loads.stored_file_summary(wh.stored_facts())


def initial_load(spark: SparkSession, folder: str, at: dt.datetime = DEFAULT_RUN_TIME,
                 root: str | None = None) -> DataFrame:
    """The ledger after a first full load into an empty warehouse."""
    model = FlightModel(spark, folder)
    wh = _warehouse(spark, root, "initial-load")
    return loads.initial_load(model, wh, at).select(*LEDGER_COLUMNS)


def incremental_load(spark: SparkSession, folder: str, at: dt.datetime = DEFAULT_RUN_TIME,
                     root: str | None = None) -> DataFrame:
    """The ledger after a daily load of the files not yet loaded successfully."""
    model = FlightModel(spark, folder)
    wh = _seeded(spark, model, root, "incremental-load")
    return loads.incremental_load(model, wh, at).select(*LEDGER_COLUMNS)


def enforce_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Every constraint violation of the five built tables before writing."""
    m = FlightModel(spark, folder)
    dims = {name: stored(rows, name) for name, rows in loads.build_dimensions(m).items()}
    checks = [C.check_constraints(dims[name], C.DIMENSION_SPECS[name]) for name in dims]
    fact = stored(m.fact(as_delivered=True), "fact-to-check")
    checks.append(C.check_constraints(fact, C.fact_spec(m.airline_bound, m.airport_bound), dims))
    return reduce(DataFrame.unionByName, checks)
