"""Product reviews: a text sentiment classifier, batch and stream scoring, lookups.

The classifier reads only the review text.  Its 70/30 split hashes the review
id, so identical repeated reviews share a side.  Scored reviews live in a
table keyed by review id that writers upsert and readers see merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelane import schemas, storage
from scorelane.functions.messages import encode_json
from scorelane.models import estimators
from scorelane.operators import splits
from scorelane.plans.registry import get_model, model_dir, training_summary
from scorelane.sources import files, keyed, topics
from scorelane.sources import models as model_io
from scorelane.sources.tables import load_table, table_path

TABLE = "product_reviews"
SPLIT_SEED = 5043
TRAIN_PCT = 70
TEXT = schemas.REVIEW_TEXT
LABEL = schemas.REVIEW_LABEL
COLUMNS = [*schemas.REVIEW.fieldNames(), "prediction"]


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews by their fixed schema."""
    return files.conform(load_table(spark, data_dir, TABLE), schemas.REVIEW)


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled reviews tagged with their side by a keyed hash of the review id."""
    rows = reviews(spark, data_dir).filter(F.col(LABEL).isNotNull())
    return splits.keyed_split(rows, "_id", SPLIT_SEED, TRAIN_PCT)


def train_review_model(split: DataFrame):
    return estimators.fit_text_classifier(split.filter(F.col("side") == "train"), TEXT, LABEL)


def review_path(spark: SparkSession, data_dir: str) -> str:
    return model_dir(spark, data_dir, TABLE, "review")


def train_review_classifier_to(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Fit the sentiment classifier, save it with its text feature at ``path``, and summarise."""
    split = split_rows(spark, data_dir)
    model_io.save_model(spark, train_review_model(split), path)
    return training_summary(split, "review", path, [TEXT])


def train_review_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the review sentiment classifier for this dataset."""
    return train_review_classifier_to(spark, data_dir, review_path(spark, data_dir))


def review_model(spark: SparkSession, data_dir: str):
    """The saved review classifier, trained first if this dataset has none yet."""
    return get_model(spark, review_path(spark, data_dir), lambda: train_review_model(split_rows(spark, data_dir)))


def evaluate_review_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out accuracy of the saved classifier, beside the share of positive reviews."""
    test = split_rows(spark, data_dir).filter(F.col("side") == "test")
    scored = review_model(spark, data_dir).transform(test)
    return scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.when(F.col("prediction") == F.col(LABEL), 1.0).otherwise(0.0)).alias("accuracy"),
        F.avg(F.when(F.col(LABEL) == 1.0, 1.0).otherwise(0.0)).alias("positive_share"),
    )


def score_reviews(model, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select(*COLUMNS)


def batch_score_reviews_to(spark: SparkSession, data_dir: str, table_dir: str) -> DataFrame:
    """Score every review into the table at ``table_dir``, keyed by review id; a later run's rows replace earlier ones."""
    scored = score_reviews(review_model(spark, data_dir), reviews(spark, data_dir))
    keyed.append_rows(scored, table_dir, F.struct(F.current_timestamp().alias("run")))
    # Repeated ids are identical copies, so any of them may stand for the id.
    return keyed.read_table(spark, table_dir, "_id", COLUMNS)


def batch_score_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    fp = storage.fingerprint(spark, table_path(data_dir, TABLE))
    return batch_score_reviews_to(spark, data_dir, storage.workspace(spark, "tables", fp, "review-scores"))


def summarise_products(scored: DataFrame) -> DataFrame:
    """One row per product: n_reviews, mean_stars, positive_share, n_labelled, n_contrary.

    The product is the review id up to its first ``_``.  Repeated ids are identical copies and count once;
    only the narrow columns are shuffled to find them.  ``n_contrary`` counts labels that the prediction contradicts.
    """
    rows = scored.select("_id", F.nanvl("overall", F.lit(None).cast("double")).alias("overall"), LABEL, "prediction").dropDuplicates(["_id"])
    return rows.groupBy(F.substring_index("_id", "_", 1).alias("product")).agg(
        F.count("*").alias("n_reviews"),
        F.avg("overall").alias("mean_stars"),
        F.avg(F.when(F.col("prediction") == 1.0, 1.0).otherwise(0.0)).alias("positive_share"),
        F.count(LABEL).alias("n_labelled"),
        F.count_if(F.col(LABEL) != F.col("prediction")).alias("n_contrary"),
    )


def product_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stars and predicted sentiment of each product's reviews."""
    return summarise_products(score_reviews(review_model(spark, data_dir), reviews(spark, data_dir)))


def publish_reviews_to(spark: SparkSession, data_dir: str, sink: topics.TopicSink) -> DataFrame:
    """Publish every review as one JSON message (null fields omitted) to ``sink``, after what it already holds."""
    rows = reviews(spark, data_dir)
    topics.publish_table(rows, sink)
    if sink.kind == "kafka":
        return rows.select(encode_json(*rows.columns).alias("value"))
    return topics.read_published(spark, sink).select("value")


def publish_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    sink = topics.TopicSink(topic="review_feed", kind="files", path=storage.fresh_dir(spark, "review-feed"))
    return publish_reviews_to(spark, data_dir, sink)


# ---- lookups over the scored review table ----------------------------------

FIND_LIMIT = 5


def find(table: DataFrame, where=None, fields=None, limit: int = FIND_LIMIT, order_by: str = "_id") -> DataFrame:
    """The first ``limit`` rows matching ``where`` in ``order_by`` order, projected to ``fields``.

    Planned as a top-k over the filtered rows: no full sort.
    """
    hits = table if where is None else table.filter(where)
    top = hits.orderBy(order_by).limit(limit)
    return top if fields is None else top.select(*fields)


def find_sample(table: DataFrame, limit: int = FIND_LIMIT) -> DataFrame:
    """The first rows of the table in review-id order."""
    return find(table, limit=limit)


def find_by_rating_and_id(table: DataFrame, rating: float = 5.0, pattern: str = "P7Q0XK21MA", limit: int = FIND_LIMIT) -> DataFrame:
    """Reviews with the given rating whose id contains ``pattern``: id, prediction, summary."""
    where = (F.col("overall") == F.lit(rating)) & F.col("_id").contains(pattern)
    return find(table, where, ["_id", "prediction", "summary"], limit)


def find_true_negatives(table: DataFrame, limit: int = FIND_LIMIT) -> DataFrame:
    """Reviews labelled and predicted negative: id, summary, text."""
    where = (F.col("prediction") == 0.0) & (F.col("label") == 0.0)
    return find(table, where, ["_id", "summary", "reviewText"], limit)
