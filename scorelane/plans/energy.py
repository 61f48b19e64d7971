"""Site energy: boosted regression trees predicting daily consumption.

Features are position and remaining energy; the date is carried along but
never a feature.  The table has no key, so the 80/20 split hashes the whole
reading: identical resent readings share a side, and the split is the same
for any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelane import schemas, storage
from scorelane.models import estimators, inspect
from scorelane.operators import cleaning, evaluation, splits
from scorelane.plans.registry import get_model, model_dir, training_summary
from scorelane.sources import files
from scorelane.sources import models as model_io
from scorelane.sources.tables import load_table

TABLE = "energy_readings"
SPLIT_SEED = 100
TRAIN_PCT = 80
FEATURES = schemas.ENERGY_FEATURES
LABEL = schemas.ENERGY_LABEL


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings by the fixed five-field schema."""
    return files.conform(load_table(spark, data_dir, TABLE), schemas.ENERGY)


def scorable(df: DataFrame) -> DataFrame:
    """Readings whose features are present and not NaN (labelled or not)."""
    return df.filter(cleaning.valid_numbers(FEATURES))


def split_readings(rows: DataFrame) -> DataFrame:
    """Labelled, valid readings tagged with their side."""
    rows = scorable(rows).filter(F.col(LABEL).isNotNull())
    return splits.row_hash_split(rows, schemas.ENERGY.fieldNames(), SPLIT_SEED, TRAIN_PCT)


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_readings(readings(spark, data_dir))


def train_gbt_model(split: DataFrame):
    return estimators.fit_gbt(split.filter(F.col("side") == "train"), FEATURES, LABEL)


def gbt_path(spark: SparkSession, data_dir: str) -> str:
    return model_dir(spark, data_dir, TABLE, "gbt")


def train_gbt_to(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Fit the 90-round boosted trees, save them with the feature list at ``path``, and summarise."""
    split = split_rows(spark, data_dir)
    model_io.save_model(spark, train_gbt_model(split), path)
    return training_summary(split, "gbt", path, FEATURES)


def train_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the consumption model for this dataset."""
    return train_gbt_to(spark, data_dir, gbt_path(spark, data_dir))


def gbt_model(spark: SparkSession, data_dir: str):
    """The saved boosted trees, trained first if this dataset has none yet."""
    return get_model(spark, gbt_path(spark, data_dir), lambda: train_gbt_model(split_rows(spark, data_dir)))


def fit_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tree of the consumption model: boosting order, weight, depth and leaf count."""
    trees = inspect.gbt_trees(gbt_model(spark, data_dir))
    return spark.createDataFrame(trees, "tree int, weight double, depth int, n_leaves int")


def score_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted consumption for every reading with valid features."""
    model = gbt_model(spark, data_dir)
    rows = scorable(readings(spark, data_dir)).select("Date", *FEATURES)
    return model.transform(rows).select("Date", *FEATURES, "prediction")


def batch_score_energy_to(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Score every valid reading with the saved model and write the table as the new folder ``out_path``."""
    model = gbt_model(spark, data_dir)
    scored = model.transform(scorable(readings(spark, data_dir)))
    storage.write_new(spark, scored.select(*schemas.ENERGY.fieldNames(), "prediction"), out_path)
    return spark.read.parquet(out_path)


def batch_score_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid reading into a new table under the shared folder."""
    return batch_score_energy_to(spark, data_dir, storage.fresh_dir(spark, "energy-scores"))


def evaluate_gbt_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out error of the saved model: rmse and mae against the label's spread."""
    test = split_rows(spark, data_dir).filter(F.col("side") == "test")
    return evaluation.regression_summary(gbt_model(spark, data_dir).transform(test), LABEL)


def reading_month() -> Column:
    """First day of the month of a ``dd-MM-yy`` or ``dd/MM/yy`` date; null for other text and impossible dates."""
    known = F.col("Date").rlike(r"\A[0-9]{2}(?:-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}\z")
    day = F.concat(F.lit("20"), F.substring("Date", 7, 2), F.lit("-"), F.substring("Date", 4, 2), F.lit("-"), F.substring("Date", 1, 2))
    return F.trunc(F.when(known, day).try_cast("date"), "month")


def site_months(spark: SparkSession, rows: DataFrame, model, out_dir: str) -> DataFrame:
    """One row per site and month: n_readings, n_estimated, n_unknown, measured, estimated.

    Exact repeats count once.  The model estimates readings without a consumption, if their remaining energy is
    known.  Readings without a usable date or position go to the new table ``set_aside`` in ``out_dir``.
    """
    storage.write_new(spark, rows.distinct().withColumn("month", reading_month()), f"{out_dir}/distinct")
    rows = spark.read.parquet(f"{out_dir}/distinct")
    placed = F.col("month").isNotNull() & cleaning.valid_numbers(["lat", "lon"])
    storage.write_new(spark, rows.filter(~placed).drop("month"), f"{out_dir}/set_aside")
    reported, known = cleaning.valid_numbers([LABEL]), cleaning.valid_numbers(["Energy_restante"])
    rows = rows.filter(placed)
    estimated = model.transform(rows.filter(~reported & known)).select(*rows.columns, "prediction")
    rows = rows.filter(reported | ~known).withColumn("prediction", F.lit(None).cast("double")).unionByName(estimated)
    return rows.groupBy("lat", "lon", "month").agg(
        F.count("*").alias("n_readings"),
        F.count("prediction").alias("n_estimated"),
        F.count_if(~reported & ~known).alias("n_unknown"),
        F.coalesce(F.sum(F.when(reported, F.col(LABEL))), F.lit(0.0)).alias("measured"),
        F.coalesce(F.sum("prediction"), F.lit(0.0)).alias("estimated"),
    )


def energy_site_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured and estimated consumption of every site and month."""
    return site_months(spark, readings(spark, data_dir), gbt_model(spark, data_dir), storage.fresh_dir(spark, "site-months"))


PREVIEW_SQL = """
SELECT * FROM energy_readings
ORDER BY Date ASC NULLS FIRST, lat ASC NULLS FIRST, lon ASC NULLS FIRST,
         Energy_restante ASC NULLS FIRST, Energy_consomme ASC NULLS FIRST
LIMIT 5
"""


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five readings in a fixed order, for a quick look at the input."""
    return files.preview(readings(spark, data_dir), 5, schemas.ENERGY.fieldNames())
