"""How likely a flight is to arrive late, from what is known before it departs.

A logistic regression over hashed categories (airline, airports, hour, weekday,
weather) and a few scaled numbers. Training is Spark's own: every pass over the
flights adds up gradients on the executors, and only the coefficients travel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import stored

CATEGORIES = ("airline_code", "origin_airport_code", "dest_airport_code", "dep_hour", "time_block", "weekday",
              "weather_category_id")
# Numbers and what they are divided by, so that all have a similar range.
NUMBERS = {"distance": 3000.0, "crs_elapsed_time": 400.0, "temperature_c": 40.0, "precipitation_mm": 10.0, "windspeed_kmh": 60.0}
BUCKETS = 1 << 12
# Keeps a probability off 0 and 1 even if all flights learned from were alike.
CERTAINTY = 0.999


def known_before_departure(fact: DataFrame) -> DataFrame:
    """The inputs of a prediction; a missing category or number has no effect on it."""
    facts = fact.withColumn("weekday", F.dayofweek("flight_date"))
    return facts.select(
        *[c for c in ("flight_id",) if c in fact.columns], "flight_date", "is_delayed",
        *[F.col(c).cast("string").alias(c) for c in CATEGORIES],
        *[F.least(F.greatest(F.coalesce(F.col(c).cast("double") / unit, F.lit(0.0)), F.lit(-3.0)), F.lit(3.0)).alias(c)
          for c, unit in NUMBERS.items()])


def learn(flights: DataFrame, penalty: float = 0.002) -> PipelineModel | None:
    """A model from flights whose delay flag is known; None if there are none.

    Rare categories share the penalty of common ones, so a few flights move a
    prediction little.
    """
    labelled = flights.where("is_delayed is not null").withColumn("label", F.col("is_delayed").cast("double"))
    if labelled.isEmpty():
        return None
    hasher = FeatureHasher(inputCols=[*CATEGORIES, *NUMBERS], outputCol="features", numFeatures=BUCKETS)
    regression = LogisticRegression(regParam=penalty, standardization=False, maxIter=60)
    return PipelineModel([hasher, regression.fit(hasher.transform(labelled).select("features", "label"))])


def delay_risk(fact: DataFrame, since: dt.date) -> DataFrame:
    """Learn from the flights before `since` and score those from that date on.

    Returns flight_id, flight_date, is_delayed and delay_probability for every
    flight with a known delay flag. Without flights to learn from it is 0.5.
    """
    flights = stored(known_before_departure(fact.where("is_delayed is not null")), "delay-risk")
    model = learn(flights.where(F.col("flight_date") < F.lit(since)))
    scored = flights.where(F.col("flight_date") >= F.lit(since))
    if model is None:
        return scored.select("flight_id", "flight_date", "is_delayed", F.lit(0.5).alias("delay_probability"))
    late = vector_to_array("probability")[1]
    return model.transform(scored).select(
        "flight_id", "flight_date", "is_delayed", (0.5 + (late - 0.5) * CERTAINTY).alias("delay_probability"))
