"""Where a dataset's trained models live, and how downstream jobs get them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelane import storage
from scorelane.sources import models as model_io
from scorelane.sources.tables import table_path


def model_dir(spark: SparkSession, data_dir: str, table: str, name: str) -> str:
    """The model folder for ``name`` trained on ``table`` of ``data_dir``."""
    return storage.workspace(spark, "registry", storage.fingerprint(spark, table_path(data_dir, table)), name)


def training_summary(split: DataFrame, name: str, path: str, features: list[str]) -> DataFrame:
    """One row describing a training run: model, path, features and the rows on each side."""
    return split.agg(
        F.count(F.when(F.col("side") == "train", 1)).alias("n_train"),
        F.count(F.when(F.col("side") == "test", 1)).alias("n_test"),
    ).select(
        F.lit(name).alias("model"),
        F.lit(path).alias("path"),
        F.array(*[F.lit(c) for c in features]).alias("features"),
        "n_train",
        "n_test",
    )


def get_model(spark: SparkSession, path: str, train):
    """The saved model at ``path``, training and saving it first when absent."""
    return model_io.ensure_model(spark, path, train)
