"""Calibrate model scores to probabilities that match observed churn rates."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numbers import safe_divide
from holdfast.workspace import materialize


def fit_isotonic_calibration(scored: DataFrame) -> DataFrame:
    """Return the ``calibrated`` churn probability for each distinct score.

    Isotonic regression fits the non-decreasing function of the score that minimizes squared error.
    Expected value multiplies scores by revenue, which is valid only if they are probabilities.
    """
    counts_by_score = materialize(
        scored.groupBy("preds").agg(
            F.expr("count(*) AS observations"), F.expr("count_if(churn) AS churned")
        )
    )
    regression = IsotonicRegression(
        featuresCol="preds",
        labelCol="rate",
        weightCol="observations",
        predictionCol="calibrated",
    )
    model = regression.fit(
        counts_by_score.withColumn("rate", safe_divide("churned", "observations"))
    )
    return model.transform(counts_by_score)
