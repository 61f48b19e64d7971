"""Hold-out metrics, computed as distributed aggregates.

Each metric is one aggregation with map-side partial aggregation, except the
area under the ROC curve, which needs scores in order: it uses MLlib's exact
(unbinned) computation, a distributed sort of the distinct scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def classification_summary(df: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """n_test and accuracy (share of rows whose prediction equals the label)."""
    return df.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.when(F.col(prediction) == F.col(label), 1.0).otherwise(0.0)).alias("accuracy"),
    )


def area_under_roc(df: DataFrame, label: str, score: str) -> float:
    """P(score of a random positive > score of a random negative), ties counting one half."""
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(df.select(F.col(score).cast("double").alias(score), F.col(label).cast("double").alias(label))))


def regression_summary(df: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """n_test, rmse, mae and the population standard deviation of the label."""
    err = F.col(prediction) - F.col(label)
    return df.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.stddev_pop(F.col(label)).alias("label_sd"),
    )


def clustering_cost(df: DataFrame, features: Sequence[str], centres: Sequence[Sequence[float]]) -> DataFrame:
    """n_test; cost, the summed squared distance to the nearest centre; spread, the same to the mean point.

    spread = n * sum of the coordinates' population variances, so both come
    from one aggregation pass.
    """
    dists = []
    for centre in centres:
        d = None
        for f, v in zip(features, centre):
            diff = F.col(f) - F.lit(float(v))
            d = diff * diff if d is None else d + diff * diff
        dists.append(d)
    nearest = F.least(*dists) if len(dists) > 1 else dists[0]
    spread = None
    for f in features:
        term = F.var_pop(F.col(f)) * F.count(F.lit(1))
        spread = term if spread is None else spread + term
    return df.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.coalesce(F.sum(nearest), F.lit(0.0)).alias("cost"),
        F.coalesce(spread, F.lit(0.0)).alias("spread"),
    )
