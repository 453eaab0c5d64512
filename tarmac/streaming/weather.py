"""Structured Streaming of saved weather responses into hourly observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans.weather import flatten_weather


def stream_weather_ingest(spark: SparkSession, responses: DataFrame, out_dir: str,
                          checkpoint_dir: str) -> tuple[DataFrame, DataFrame]:
    """Flatten arriving weather responses into observations and rejects.

    Flattening is row-wise, so it stays a plain streaming plan; each output
    goes to a Parquet file sink whose checkpoint makes it exactly-once.
    """
    obs, rejects = flatten_weather(responses)
    targets = ((obs, f"{out_dir}/observations", f"{checkpoint_dir}/observations"),
               (rejects, f"{out_dir}/rejects", f"{checkpoint_dir}/rejects"))
    for df, path, ckpt in targets:
        (df.writeStream.format("parquet").option("path", path)
         .option("checkpointLocation", ckpt).trigger(availableNow=True).start()
         .awaitTermination())
    return (spark.read.schema(obs.schema).parquet(f"{out_dir}/observations"),
            spark.read.schema(rejects.schema).parquet(f"{out_dir}/rejects"))

