"""Spark session settings and the shared scratch location.

Jobs that write tables (loads, streams, checkpoints) put them under the
folder the cluster names in `spark.checkpoint.dir`, which must be shared
storage on a cluster. Where it is unset, a session on a single machine gets a
private temporary folder, and a session on a cluster an error.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def local_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tarmac", extra: dict | None = None) -> SparkSession:
    """A session for single-machine runs and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF, **{"spark.sql.shuffle.partitions": str(shuffle_partitions)})
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def on_one_machine(master: str) -> bool:
    """Whether the driver and all tasks of a session run in one process."""
    return re.fullmatch(r"local(\[.*\])?", master) is not None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if still unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not on_one_machine(spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir must name a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="tarmac-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a table to a fresh scratch folder and read it back.

    What follows reads a plain scan: nothing before it is computed twice, lost
    executors cost no recomputation, and the planner knows the table's size.
    """
    path = new_scratch_folder(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
