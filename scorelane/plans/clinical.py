"""Tumour screening: cleaning, the two classifiers, and their scoring and evaluation.

Both classifiers train on cleaned records (``usable_clinical``) with the
diagnosis recoded to 0/1 and a keyed 70/30 split on the sample id, so a
re-examined sample never sits on both sides and the split does not depend on
partitioning.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelane import schemas, storage
from scorelane.models import estimators, inspect
from scorelane.operators import cleaning, evaluation, features, scoring, splits
from scorelane.plans.registry import get_model, model_dir, training_summary
from scorelane.sources import models as model_io
from scorelane.sources.tables import load_table

TABLE = "tumour_samples"
SPLIT_SEED = 5043
TRAIN_PCT = 70
FEATURES = schemas.CLINICAL_FEATURES
LABEL = schemas.CLINICAL_LABEL


def raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, TABLE, schemas.CLINICAL_RAW)


# ---- cleaning steps -------------------------------------------------------

DROP_SENTINEL_SQL = "SELECT * FROM tumour_samples WHERE bnuc IS NOT NULL AND bnuc <> '?'"


def drop_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records without the missing-value token '?' (or null) in the nucleus score."""
    return cleaning.drop_sentinel(raw_records(spark, data_dir), ["bnuc"], "?")


# A decimal numeral after trimming white space, else null.
_BNUC_DOUBLE_SQL = (
    "CASE WHEN regexp_matches(regexp_replace(bnuc, '^\\s+|\\s+$', '', 'g'), '^[+-]?[0-9]+(\\.[0-9]+)?$') "
    "THEN CAST(regexp_replace(bnuc, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"
)

CAST_COLUMN_SQL = f"""
SELECT id, thickness, size, shape, madh, epsize, {_BNUC_DOUBLE_SQL} AS bnuc, bchrom, nNuc, mit, class
FROM tumour_samples
"""


def cast_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nucleus score read as a double; unparsable text becomes null."""
    return cleaning.cast_column(raw_records(spark, data_dir), "bnuc", "double")


BINARIZE_LABEL_SQL = """
SELECT id, thickness, size, shape, madh, epsize, bnuc, bchrom, nNuc, mit,
       CASE WHEN class = 2 THEN 0 ELSE 1 END AS class
FROM tumour_samples
"""


def binarize_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The diagnosis recoded: 0 for benign code 2, 1 for anything else."""
    return cleaning.binarize_label(raw_records(spark, data_dir), "class", 2)


CLEAN_CLINICAL_RECORDS_SQL = f"""
SELECT CAST(id AS BIGINT) AS id,
       CAST(thickness AS DOUBLE) AS thickness, CAST(size AS DOUBLE) AS size,
       CAST(shape AS DOUBLE) AS shape, CAST(madh AS DOUBLE) AS madh,
       CAST(epsize AS DOUBLE) AS epsize, {_BNUC_DOUBLE_SQL} AS bnuc,
       CAST(bchrom AS DOUBLE) AS bchrom, CAST(nNuc AS DOUBLE) AS nNuc, CAST(mit AS DOUBLE) AS mit,
       CASE WHEN class = 2 THEN 0.0 ELSE 1.0 END AS class
FROM tumour_samples
WHERE bnuc IS NOT NULL AND bnuc <> '?'
"""


def clean_clinical_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records in training form: sentinel rows dropped, scores and label as doubles."""
    return cleaning.clean_clinical(raw_records(spark, data_dir))


KEYED_SPLIT_SQL = """
SELECT id, CASE WHEN ('0x' || substr(md5('5043:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT % 100 < 70
                THEN 'train' ELSE 'test' END AS side
FROM (SELECT DISTINCT id FROM tumour_samples WHERE bnuc IS NOT NULL AND bnuc <> '?')
"""


def keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct sample id with its side, 'train' or 'test'."""
    ids = clean_clinical_records(spark, data_dir).select("id").distinct()
    return splits.keyed_split(ids, "id", SPLIT_SEED, TRAIN_PCT)


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of Spark's seeded 70/30 random split of the cleaned records."""
    side = splits.random_side(SPLIT_SEED, 0.7)
    return clean_clinical_records(spark, data_dir).select(side.alias("side")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("side") == "train", 1)).alias("n_train"),
        F.count(F.when(F.col("side") == "test", 1)).alias("n_test"),
    ).withColumn("train_share", F.col("n_train") / F.col("n_rows"))


ASSEMBLE_SQL = """
SELECT id, [thickness, size, shape, madh, epsize, bnuc, bchrom, nNuc, mit] AS features, class AS label
FROM (""" + CLEAN_CLINICAL_RECORDS_SQL + """) c
WHERE thickness IS NOT NULL AND size IS NOT NULL AND shape IS NOT NULL AND madh IS NOT NULL
  AND epsize IS NOT NULL AND bnuc IS NOT NULL AND bchrom IS NOT NULL AND nNuc IS NOT NULL AND mit IS NOT NULL
  AND NOT isnan(thickness) AND NOT isnan(size) AND NOT isnan(shape) AND NOT isnan(madh) AND NOT isnan(epsize)
  AND NOT isnan(bnuc) AND NOT isnan(bchrom) AND NOT isnan(nNuc) AND NOT isnan(mit)
"""


def assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine scores packed into one ordered feature array; rows that cannot be packed are skipped."""
    rows = clean_clinical_records(spark, data_dir)
    packed = features.assemble(rows, FEATURES, "features", on_invalid="skip")
    return packed.select("id", vector_to_array("features").alias("features"), F.col("class").alias("label"))


INDEX_LABEL_SQL = """
SELECT class, n, CAST(row_number() OVER (ORDER BY n DESC, CAST(class AS VARCHAR)) - 1 AS DOUBLE) AS label
FROM (SELECT CASE WHEN class = 2 THEN 0.0 ELSE 1.0 END AS class, count(*) AS n
      FROM tumour_samples WHERE bnuc IS NOT NULL AND bnuc <> '?' GROUP BY 1)
"""


def index_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recoded diagnosis values with their counts and frequency indices."""
    return features.index_label(clean_clinical_records(spark, data_dir).select("class"), "class", "label")


# ---- training -------------------------------------------------------------


def split_records(raw: DataFrame) -> DataFrame:
    """Usable cleaned rows tagged with their keyed side."""
    return splits.keyed_split(cleaning.usable_clinical(raw), "id", SPLIT_SEED, TRAIN_PCT)


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_records(raw_records(spark, data_dir))


def train_logistic_model(split: DataFrame):
    return estimators.fit_logistic(split.filter(F.col("side") == "train"), FEATURES, LABEL)


def train_mlp_model(split: DataFrame):
    return estimators.fit_mlp(split.filter(F.col("side") == "train"), FEATURES, LABEL)


def train_logistic_to(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Fit the elastic-net classifier, save it with its feature list at ``path``, and summarise."""
    split = split_rows(spark, data_dir)
    model_io.save_model(spark, train_logistic_model(split), path)
    return training_summary(split, "logistic", path, FEATURES)


def train_mlp_to(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Fit the 9-5-12-2 network, save it at ``path``, and summarise."""
    split = split_rows(spark, data_dir)
    model_io.save_model(spark, train_mlp_model(split), path)
    return training_summary(split, "mlp", path, FEATURES)


def logistic_path(spark: SparkSession, data_dir: str) -> str:
    return model_dir(spark, data_dir, TABLE, "logistic")


def mlp_path(spark: SparkSession, data_dir: str) -> str:
    return model_dir(spark, data_dir, TABLE, "mlp")


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the logistic tumour classifier for this dataset."""
    return train_logistic_to(spark, data_dir, logistic_path(spark, data_dir))


def train_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the multilayer perceptron tumour classifier for this dataset."""
    return train_mlp_to(spark, data_dir, mlp_path(spark, data_dir))


def logistic_model(spark: SparkSession, data_dir: str):
    """The saved logistic model, trained first if this dataset has none yet."""
    return get_model(spark, logistic_path(spark, data_dir), lambda: train_logistic_model(split_rows(spark, data_dir)))


def mlp_model(spark: SparkSession, data_dir: str):
    """The saved network, trained first if this dataset has none yet."""
    return get_model(spark, mlp_path(spark, data_dir), lambda: train_mlp_model(split_rows(spark, data_dir)))


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted classifier's terms: the nine coefficients on the raw scale, then the intercept.

    The dataset's saved model is this same fit, so it is reused when present.
    """
    terms = inspect.logistic_terms(logistic_model(spark, data_dir))
    return spark.createDataFrame(terms, "term string, coefficient double")


def fit_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted network's 148 weights as (layer, unit, input, weight); input -1 is a bias.

    The dataset's saved network is this same fit, so it is reused when present.
    """
    weights = inspect.mlp_weights(mlp_model(spark, data_dir))
    return spark.createDataFrame(weights, "layer int, unit int, input int, weight double")


# ---- scoring and evaluation -------------------------------------------------


def scorable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows whose nine scores are all present and not NaN (any label)."""
    return clean_clinical_records(spark, data_dir).filter(cleaning.valid_numbers(FEATURES))


def score_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin, class-1 probability and prediction from the saved model's terms."""
    terms = inspect.logistic_terms(logistic_model(spark, data_dir))
    return scoring.logistic_scores(scorable(spark, data_dir), terms, keep=["id"])


def score_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both network outputs, class-1 probability and prediction from the saved weights."""
    model = mlp_model(spark, data_dir)
    return scoring.mlp_scores(
        scorable(spark, data_dir), FEATURES, inspect.mlp_layers(model), inspect.mlp_weights(model), keep=["id"]
    )


def score_with_model(model, rows: DataFrame) -> DataFrame:
    """id, features, class-1 probability and prediction from a saved classifier."""
    scored = model.transform(rows)
    return scored.select(
        "id",
        vector_to_array("features").alias("features"),
        vector_to_array("probability").getItem(1).alias("probability"),
        "prediction",
    )


def batch_score_clinical_to(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Score every cleaned record with the saved logistic model and write the table as the new folder ``out_path``."""
    model = logistic_model(spark, data_dir)
    storage.write_new(spark, score_with_model(model, scorable(spark, data_dir)), out_path)
    return spark.read.parquet(out_path)


def batch_score_clinical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every cleaned record into a new table under the shared folder."""
    return batch_score_clinical_to(spark, data_dir, storage.fresh_dir(spark, "clinical-scores"))


def _evaluate(model, split: DataFrame) -> DataFrame:
    test = split.filter(F.col("side") == "test")
    scored = model.transform(test).withColumn("p1", vector_to_array("probability").getItem(1))
    auc = evaluation.area_under_roc(scored, LABEL, "p1")
    return evaluation.classification_summary(scored, LABEL).withColumn("auc", F.lit(auc))


def evaluate_logistic_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and ROC area of the saved logistic model on the hold-out rows."""
    return _evaluate(logistic_model(spark, data_dir), split_rows(spark, data_dir))


def evaluate_mlp_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and ROC area of the saved network on the hold-out rows."""
    return _evaluate(mlp_model(spark, data_dir), split_rows(spark, data_dir))
