"""Tuning and retraining: no influence of held-out rows, and models that change only for the better."""

import random

import pytest
from pyspark.sql import functions as F

from scorelane.models import estimators
from scorelane.plans import clinical, energy, tuning
from scorelane.sources import models

ENERGY = "lat double, lon double, Energy_restante double, Energy_consomme double"


def test_tuned_model_is_the_best_pair_fitted_on_all_training_rows(spark, tiny, scratch):
    rows = tuning.tune_logistic_to(spark, tiny, scratch).collect()
    assert len(rows) == 9 == len({(r["reg"], r["l1_ratio"]) for r in rows})
    best = max(rows, key=lambda r: (r["auc"], r["reg"], r["l1_ratio"]))
    assert [r for r in rows if r["chosen"]] == [best] and best["auc"] > 0.9
    train = clinical.split_rows(spark, tiny).where("side = 'train'")
    again = estimators.fit_logistic(train, clinical.FEATURES, clinical.LABEL, regParam=best["reg"], elasticNetParam=best["l1_ratio"])
    saved = models.load_model(spark, scratch)
    assert saved.stages[-1].coefficients.toArray() == pytest.approx(again.stages[-1].coefficients.toArray(), abs=1e-9)


def test_folds_without_both_labels_do_not_count(spark):
    # Made-up rows: all positive examples share an id, hence a fold.
    rows = [(i, float(i % 7), 0.0) for i in range(30)] + [(99, 9.0, 1.0)] * 5
    train = spark.createDataFrame(rows, "id int, x double, y double")
    [(reg, l1, auc)] = tuning.cross_validate(train, "id", ["x"], "y", [(0.1, 0.0)])
    assert (reg, l1) == (0.1, 0.0) and auc == pytest.approx(0.5)  # the models never saw a positive example
    assert tuning.cross_validate(train.where("y = 0"), "id", ["x"], "y", [(0.1, 0.0)]) == [(0.1, 0.0, None)]


@pytest.fixture()
def quick_trees(monkeypatch):
    monkeypatch.setitem(estimators.GBT_PARAMS, "maxIter", 3)


def test_model_is_replaced_only_by_a_better_one(spark, scratch, quick_trees):
    # Made-up readings: consumption rises with what is left in one set and falls in the other.
    rng = random.Random(3)
    rows = lambda slope, n: spark.createDataFrame([(48.0, 2.0, x, slope * x) for x in (rng.random() for _ in range(n))], ENERGY)
    odd = spark.createDataFrame([(None, 2.0, 1.0, 1.0), (48.0, float("nan"), 1.0, 1.0), (48.0, 2.0, 1.0, None)], ENERGY)
    up, down = rows(1.0, 300), rows(-1.0, 300)
    models.save_model(spark, estimators.fit_gbt(up, energy.FEATURES, energy.LABEL), scratch)
    first = models.versions(spark, scratch)
    kept = tuning.replace_if_better(spark, down.unionByName(odd), up.limit(60).unionByName(odd), scratch).first()
    assert not kept["replaced"] and kept["rmse_new"] >= kept["rmse_old"] and models.versions(spark, scratch) == first
    assert (kept["n_history"], kept["n_live"]) == (300, 60) and 0 < kept["n_test"] < 30
    better = tuning.replace_if_better(spark, down, down.limit(100), scratch).first()
    assert better["replaced"] and better["rmse_new"] < better["rmse_old"] and len(models.versions(spark, scratch)) == 2
    none = tuning.replace_if_better(spark, up, up.limit(0), scratch).first()
    assert (none["n_live"], none["n_test"], none["rmse_old"], none["rmse_new"], none["replaced"]) == (0, 0, None, None, False)
