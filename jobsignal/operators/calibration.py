"""Turn a model's confidence into the share of predictions that are right at that confidence."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_calibration(scores: DataFrame) -> IsotonicRegressionModel | None:
    """The non-decreasing function of confidence that is closest to whether the predictions of
    the test rows are right; None if there are no test rows.

    Rows of equal confidence enter as one weighted row. Tasks merge neighbours that are out of
    order first, so only the steps of the function reach Spark's driver.
    """
    right = (F.col("predicted_category") == F.col("v1_category")).cast("double")
    rows = scores.where(F.col("in_test") & F.col("confidence").isNotNull()).groupBy("confidence").agg(
        F.avg(F.coalesce(right, F.lit(0.0))).alias("correct"), F.count("*").cast("double").alias("n"))
    if rows.isEmpty():
        return None
    return IsotonicRegression(featuresCol="confidence", labelCol="correct", weightCol="n", predictionCol="calibrated_confidence").fit(rows)


def calibrate(scores: DataFrame, model: IsotonicRegressionModel | None) -> DataFrame:
    """Add calibrated_confidence: straight lines between the steps, the end values beyond
    them, and null without a model."""
    if model is None:
        return scores.withColumn("calibrated_confidence", F.lit(None).cast("double"))
    return model.transform(scores)


def reliability(calibrated: DataFrame) -> DataFrame:
    """Per tenth of confidence, over the test rows: mean confidence before and after, and the share that is right."""
    tenth = F.least(F.floor(F.col("confidence") * 10), F.lit(9)).cast("int")
    right = F.coalesce((F.col("predicted_category") == F.col("v1_category")).cast("double"), F.lit(0.0))
    return calibrated.where("in_test").groupBy(tenth.alias("tenth")).agg(
        F.count("*").alias("jobs"), F.avg("confidence").alias("mean_confidence"), F.avg("calibrated_confidence").alias("mean_calibrated"), F.avg(right).alias("share_correct"))
