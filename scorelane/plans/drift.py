"""Whether the scores arriving on the clinical topics still look like those the classifiers learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelane.operators import messages as msg
from scorelane.plans import clinical
from scorelane.plans.messages import read_topic

TOPICS = (msg.CLINICAL, msg.SCREENING)


def score_drift(train: DataFrame, live: DataFrame, features: list[str]) -> DataFrame:
    """One row per topic and feature: n_train, n_live, mean_train, mean_live, drift.

    ``live`` has a topic column beside the features.  ``drift`` is the largest difference between the two
    sides' shares of rows with a score of at most v, over all v (0: alike, 1: apart).  Rows are first counted per
    distinct score, so only those counts are put in order.  A topic without rows gives none.
    """
    topics = live.select("topic").distinct()
    learned = train.select(*features).unpivot([], features, "feature", "score").groupBy("feature", "score").agg(F.count("*").alias("n_train"))
    arrived = live.select("topic", *features).unpivot("topic", features, "feature", "score").groupBy("topic", "feature", "score").agg(F.count("*").alias("n_live"))
    learned = learned.join(F.broadcast(topics.groupBy().agg(F.collect_set("topic").alias("topics")))).withColumn("topic", F.explode("topics"))
    counts = learned.drop("topics").unionByName(arrived, allowMissingColumns=True)
    counts = counts.groupBy("topic", "feature", "score").agg(*(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in ("n_train", "n_live")))
    every = Window.partitionBy("topic", "feature")
    upto = every.orderBy("score").rowsBetween(Window.unboundedPreceding, 0)
    share = {n: F.sum(n).over(upto) / F.sum(n).over(every) for n in ("n_train", "n_live")}
    counts = counts.withColumn("apart", F.abs(share["n_train"] - share["n_live"]))
    return counts.groupBy("topic", "feature").agg(
        F.sum("n_train").alias("n_train"),
        F.sum("n_live").alias("n_live"),
        (F.sum(F.col("score") * F.col("n_train")) / F.sum("n_train")).alias("mean_train"),
        (F.sum(F.col("score") * F.col("n_live")) / F.sum("n_live")).alias("mean_live"),
        F.max("apart").alias("drift"),
    )


def clinical_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of each of the nine scores on both clinical topics against the training rows."""
    train = clinical.split_rows(spark, data_dir).filter(F.col("side") == "train")
    live = None
    for spec in TOPICS:
        parsed = msg.with_validity(msg.parse_topic(read_topic(spark, data_dir, spec.topic), spec), spec).filter("_valid")
        rows = parsed.select(F.lit(spec.topic).alias("topic"), *(F.col(c).cast("double").alias(c) for c in clinical.FEATURES))
        live = rows if live is None else live.unionByName(rows)
    return score_drift(train, live, clinical.FEATURES)
