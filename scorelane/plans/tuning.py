"""Choosing and replacing models by what they predict on rows they have not seen."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelane import storage
from scorelane.models import estimators
from scorelane.operators import cleaning, evaluation
from scorelane.operators import messages as msg
from scorelane.operators.splits import keyed_side
from scorelane.plans import clinical, energy
from scorelane.plans.messages import read_topic
from scorelane.sources import models as model_io
from scorelane.sources.files import cached

REGULARISATION = (0.01, 0.1, 0.3)
L1_RATIOS = (0.0, 0.5, 0.8)
FOLDS = 3


def cross_validate(train: DataFrame, key: str, features: Sequence[str], label: str, grid: Sequence[tuple[float, float]], folds: int = FOLDS) -> list[tuple]:
    """(reg, l1_ratio, auc) for each pair of ``grid``: the mean area under the ROC curve over the folds left out in turn.

    All rows of one ``key`` share a fold, so no example is measured by a model that saw its twin.  A fold that lacks one
    of the two labels has no such area and does not count; without any area ``auc`` is null.
    """
    fold = F.pmod(F.xxhash64(F.lit("fold"), F.col(key)), F.lit(folds))
    rows = cached(train.select(fold.alias("fold"), *features, label))
    areas: dict[tuple[float, float], list[float]] = {pair: [] for pair in grid}
    try:
        labels = {r["fold"]: r["n"] for r in rows.groupBy("fold").agg(F.count_distinct(label).alias("n")).collect()}
        for i in (i for i, n in sorted(labels.items()) if n == 2):
            seen, held = rows.where(F.col("fold") != i), rows.where(F.col("fold") == i)
            for reg, l1_ratio in grid:
                model = estimators.fit_logistic(seen, features, label, regParam=reg, elasticNetParam=l1_ratio)
                scored = model.transform(held).withColumn("p1", vector_to_array("probability").getItem(1))
                areas[reg, l1_ratio].append(evaluation.area_under_roc(scored, label, "p1"))
    finally:
        rows.unpersist()
    return [(*pair, sum(found) / len(found) if found else None) for pair, found in areas.items()]


def tune_logistic_to(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Choose the tumour classifier's regularisation on the training side, fit it there once more, and save it at ``path``.

    One row per pair: reg, l1_ratio, auc, chosen.  Of equal areas the stronger regularisation wins, then the higher L1 ratio.
    """
    train = clinical.split_rows(spark, data_dir).where("side = 'train'")
    found = cross_validate(train, "id", clinical.FEATURES, clinical.LABEL, [(r, l) for r in REGULARISATION for l in L1_RATIOS])
    best = max(found, key=lambda f: (f[2] is not None, f[2] or 0.0, f[0], f[1]))
    model = estimators.fit_logistic(train, clinical.FEATURES, clinical.LABEL, regParam=best[0], elasticNetParam=best[1])
    model_io.save_model(spark, model, path)
    return spark.createDataFrame([(*f, f is best) for f in found], "reg double, l1_ratio double, auc double, chosen boolean")


def tune_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the tumour classifier for this dataset and save it under the shared folder."""
    return tune_logistic_to(spark, data_dir, storage.fresh_dir(spark, "tuned-logistic"))


def replace_if_better(spark: SparkSession, history: DataFrame, live: DataFrame, path: str, held_pct: int = 20) -> DataFrame:
    """Refit the energy model on ``history`` and most of ``live``; save it at ``path`` only if it predicts the rest better.

    One row: n_history, n_live, n_test, rmse_old, rmse_new, replaced.  Only rows with all features and the label count.  Equal
    readings share a side.  Errors are null if no row is held out, and the saved model then stays.
    """
    columns = [*energy.FEATURES, energy.LABEL]
    history = history.where(cleaning.valid_numbers(columns)).select(*columns)
    side = keyed_side(F.xxhash64(*columns), energy.SPLIT_SEED, 100 - held_pct)
    live = cached(live.where(cleaning.valid_numbers(columns)).select(*columns, side.alias("side")))
    try:
        test = live.where("side = 'test'")
        old = model_io.load_model(spark, path)
        new = estimators.fit_gbt(history.unionByName(live.where("side = 'train'").drop("side")), energy.FEATURES, energy.LABEL)
        n_test, rmse_old = evaluation.regression_summary(old.transform(test), energy.LABEL).select("n_test", "rmse").first()
        rmse_new = evaluation.regression_summary(new.transform(test), energy.LABEL).first()["rmse"]
        replaced = n_test > 0 and rmse_new < rmse_old
        if replaced:
            model_io.save_model(spark, new, path)
        counts = (history.count(), live.count(), n_test)
    finally:
        live.unpersist()
    schema = "n_history long, n_live long, n_test long, rmse_old double, rmse_new double, replaced boolean"
    return spark.createDataFrame([(*counts, rmse_old, rmse_new, replaced)], schema)


def retrain_energy_model_at(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Retrain the model saved at ``path`` with the labelled readings of the live topic, redelivered ones once."""
    live = msg.parse_topic(msg.drop_redeliveries(read_topic(spark, data_dir, msg.ENERGY.topic)), msg.ENERGY)
    return replace_if_better(spark, energy.readings(spark, data_dir), live, path)


def retrain_energy_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain a copy of this dataset's energy model, so that other jobs keep theirs."""
    path = storage.fresh_dir(spark, "retrained-energy")
    model_io.save_model(spark, energy.gbt_model(spark, data_dir), path)
    return retrain_energy_model_at(spark, data_dir, path)
