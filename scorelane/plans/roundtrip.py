"""Save every trained model, load it back, and check that both copies score alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelane import storage
from scorelane.models import inspect
from scorelane.plans import clinical, energy, trips
from scorelane.sources import models as model_io


def compare_copies(spark: SparkSession, name: str, model, rows: DataFrame, path: str) -> DataFrame:
    """Save ``model`` at ``path``, reload it, and count rows both copies predict identically."""
    model_io.save_model(spark, model, path)
    loaded = model_io.load_model(spark, path)
    if inspect.feature_list(loaded) != inspect.feature_list(model):
        raise AssertionError(f"{name}: loaded feature list {inspect.feature_list(loaded)} differs from the saved one")
    first = model.transform(rows).select(*rows.columns, F.col("prediction").alias("_saved"))
    both = loaded.transform(first)
    return both.agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.count(F.when(F.col("prediction").eqNullSafe(F.col("_saved")), 1)).alias("n_equal"),
    ).select(F.lit(name).alias("model"), "n_scored", "n_equal")


def model_round_trip_in(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    cases = [
        ("logistic", clinical.logistic_model(spark, data_dir), clinical.scorable(spark, data_dir)),
        ("mlp", clinical.mlp_model(spark, data_dir), clinical.scorable(spark, data_dir)),
        ("gbt", energy.gbt_model(spark, data_dir), energy.scorable(energy.readings(spark, data_dir))),
        ("kmeans", trips.kmeans_model(spark, data_dir, trips.BATCH_K), trips.usable(trips.conform(spark, data_dir))),
    ]
    out = None
    for name, model, rows in cases:
        part = compare_copies(spark, name, model, rows, f"{root}/{name}")
        out = part if out is None else out.unionByName(part)
    return out


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the four models of this dataset through new folders."""
    return model_round_trip_in(spark, data_dir, storage.fresh_dir(spark, "round-trip"))
