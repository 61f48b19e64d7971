"""Ride pickups: k-means clustering of pickup positions.

Clusters are numbered by ascending centre latitude (then longitude), so the
numbers mean the same thing across refits.  Assignment is an expression over
the k centres (k is a model parameter, so it is small): no join, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelane import schemas, storage
from scorelane.functions.messages import encode_json
from scorelane.models import estimators, inspect
from scorelane.operators import cleaning, evaluation, scoring, splits
from scorelane.plans.registry import get_model, model_dir
from scorelane.sources import files
from scorelane.sources import models as model_io
from scorelane.sources.tables import load_table

TABLE = "trip_points"
SPLIT_SEED = 5043
TRAIN_PCT = 70
FEATURES = schemas.TRIP_FEATURES
BATCH_K = 20
STREAM_K = 4


CONFORM_SQL = "SELECT timezone('UTC', dt) AS dt, lat, lon, base FROM trip_points"


def conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip records checked against the trip schema; fails early naming a bad field."""
    return files.conform(load_table(spark, data_dir, TABLE), schemas.TRIP)


def usable(df: DataFrame) -> DataFrame:
    """Pickups with a position (repeats and 0,0 points kept)."""
    return df.filter(cleaning.valid_numbers(FEATURES))


def split_pickups(rows: DataFrame) -> DataFrame:
    """Pickups with a position tagged with their side."""
    return splits.row_hash_split(usable(rows), schemas.TRIP.fieldNames(), SPLIT_SEED, TRAIN_PCT)


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_pickups(conform(spark, data_dir))


def train_kmeans_model(split: DataFrame, k: int):
    return estimators.fit_kmeans(split.filter(F.col("side") == "train"), FEATURES, k)


def kmeans_path(spark: SparkSession, data_dir: str, k: int) -> str:
    return model_dir(spark, data_dir, TABLE, f"kmeans-{k}")


def kmeans_model(spark: SparkSession, data_dir: str, k: int = BATCH_K):
    """The saved k-cluster model for this dataset, fitted first if absent."""
    return get_model(spark, kmeans_path(spark, data_dir, k), lambda: train_kmeans_model(split_rows(spark, data_dir), k))


def _centres_with_counts(spark: SparkSession, model, rows: DataFrame, count_name: str) -> DataFrame:
    centres = inspect.kmeans_centres(model)
    table = spark.createDataFrame(
        [(j, float(c[0]), float(c[1])) for j, c in enumerate(centres)], "cluster int, lat double, lon double"
    )
    counts = scoring.assign_clusters(rows, FEATURES, centres, "cluster").groupBy("cluster").agg(
        F.count(F.lit(1)).alias(count_name)
    )
    # The centre table has k rows (a model parameter), so broadcasting it is safe.
    return F.broadcast(table).join(counts, "cluster", "left").select(
        "cluster", "lat", "lon", F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name)
    )


def train_kmeans_to(spark: SparkSession, data_dir: str, path: str, k: int = BATCH_K) -> DataFrame:
    """Fit k clusters on the training side, save the model at ``path``, list centres with hold-out counts."""
    split = split_rows(spark, data_dir)
    model = train_kmeans_model(split, k)
    model_io.save_model(spark, model, path)
    return _centres_with_counts(spark, model, split.filter(F.col("side") == "test"), "n_test")


def train_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pickups into 20 groups, save the model, and count hold-out pickups per centre."""
    return train_kmeans_to(spark, data_dir, kmeans_path(spark, data_dir, BATCH_K), BATCH_K)


def fit_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four-cluster model of the trip stream: centres with their training sizes."""
    split = split_rows(spark, data_dir)
    model = kmeans_model(spark, data_dir, STREAM_K)
    return _centres_with_counts(spark, model, split.filter(F.col("side") == "train"), "n_train")


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pickup with a position, tagged with the nearest of the 20 saved centres."""
    centres = inspect.kmeans_centres(kmeans_model(spark, data_dir, BATCH_K))
    return scoring.assign_clusters(usable(conform(spark, data_dir)), FEATURES, centres)


def batch_assign_trips_to(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Tag every valid pickup with its saved-model cluster and write the table as the new folder ``out_path``."""
    model = kmeans_model(spark, data_dir, BATCH_K)
    tagged = model.transform(usable(conform(spark, data_dir)))
    storage.write_new(spark, tagged.select(*schemas.TRIP.fieldNames(), "prediction"), out_path)
    return spark.read.parquet(out_path)


def batch_assign_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every valid pickup into a new table under the shared folder."""
    return batch_assign_trips_to(spark, data_dir, storage.fresh_dir(spark, "trip-clusters"))


def evaluate_kmeans_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out cost of the 20-cluster model against the spread around the mean point."""
    centres = inspect.kmeans_centres(kmeans_model(spark, data_dir, BATCH_K))
    test = split_rows(spark, data_dir).filter(F.col("side") == "test")
    return evaluation.clustering_cost(test, FEATURES, centres)


def encode_json_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pickup as one JSON object, null fields omitted, time in UTC with milliseconds."""
    return conform(spark, data_dir).select(encode_json("dt", "lat", "lon", "base").alias("value"))
