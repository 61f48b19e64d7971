"""Training straight from CSV exports, without loading them into tables first."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelane import schemas
from scorelane.plans import clinical, energy, trips
from scorelane.plans.registry import training_summary
from scorelane.sources import files
from scorelane.sources import models as model_io


def clinical_records(exported: DataFrame) -> DataFrame:
    """Clinical records read with inferred types, in the types that cleaning expects.

    One stray cell makes a whole column text; cells that are no numbers become null here, so they never stop a job.
    """
    types = {"id": "bigint", "bnuc": "string"}
    return exported.select(*[F.col(c).try_cast(types.get(c, "double")).alias(c) for c in schemas.CLINICAL_RAW.fieldNames()])


def train_from_csv(spark: SparkSession, clinical_csv: str, energy_csv: str, trips_csv: str, path: str) -> DataFrame:
    """Train all four models from CSV files and save each in its own folder under ``path``.

    The clinical file has a header; the other two have none and follow their fixed schemas.  Rules and parameters are those of
    training from tables.  One row per model: model, path, features, n_usable (rows fit for training or testing), n_test.
    """
    samples = clinical.split_records(clinical_records(files.read_csv_inferred(spark, clinical_csv)))
    readings = energy.split_readings(files.read_csv_typed(spark, energy_csv, schemas.ENERGY))
    pickups = trips.split_pickups(files.read_csv_typed(spark, trips_csv, schemas.TRIP))

    def train(name: str, split: DataFrame, fit: Callable, features: list[str]) -> DataFrame:
        model_io.save_model(spark, fit(split), f"{path}/{name}")
        counts = training_summary(split, name, f"{path}/{name}", features)
        return counts.select("model", "path", "features", (F.col("n_train") + F.col("n_test")).alias("n_usable"), "n_test")

    return (
        train("logistic", samples, clinical.train_logistic_model, clinical.FEATURES)
        .unionByName(train("mlp", samples, clinical.train_mlp_model, clinical.FEATURES))
        .unionByName(train("gbt", readings, energy.train_gbt_model, energy.FEATURES))
        .unionByName(train("kmeans", pickups, lambda split: trips.train_kmeans_model(split, trips.BATCH_K), trips.FEATURES))
    )
