"""Calibrate detector confidence scores into probabilities that a candidate is a true event."""

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from actigrid.cadence import STEPS_PER_MINUTE
from actigrid.plans.evaluation import candidate_errors
from actigrid.sources.scratch import checkpoint


def calibrate_candidate_scores(
    candidates: DataFrame,
    annotations: DataFrame,
    tolerance: int = 10 * STEPS_PER_MINUTE,
) -> DataFrame:
    """Estimate the hit probability for each event type and score using isotonic regression.

    A candidate is a hit if an annotation of the same event is within ``tolerance`` steps.
    Recordings with no annotation for the event are excluded. MLlib pools adjacent violators within
    each score range partition, so only the few remaining breakpoints are collected to the driver.
    """
    errors = candidate_errors(candidates.filter(col("score").isNotNull()), annotations)
    hit_rates = checkpoint(
        errors.filter(col("error_steps").isNotNull())
        .groupBy("event", "score")
        .agg(
            count("*").alias("n_candidates"),
            count_if(F.abs("error_steps") <= tolerance).alias("n_hits"),
        )
        .withColumn("rate", col("n_hits") / col("n_candidates"))
    )
    regression = IsotonicRegression(
        featuresCol="score",
        labelCol="rate",
        weightCol="n_candidates",
        predictionCol="probability",
    )
    curves = []
    for (event,) in hit_rates.select("event").distinct().collect():
        event_rates = hit_rates.filter(col("event") == event)
        curves.append(regression.fit(event_rates).transform(event_rates).drop("rate"))
    if not curves:
        return hit_rates.withColumnRenamed("rate", "probability")
    return reduce(DataFrame.unionByName, curves)
