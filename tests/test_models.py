"""Models: fitted parameters, scores recomputed from the weights, persistence and hold-out quality."""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from scorelane import storage
from scorelane.models import estimators, inspect
from scorelane.operators import evaluation, scoring
from scorelane.plans import clinical, energy, reviews, roundtrip, trips
from scorelane.sources import models as model_io


@pytest.fixture(scope="module")
def logistic(spark, small):
    return clinical.train_logistic_model(clinical.split_rows(spark, small))


@pytest.fixture(scope="module")
def mlp(spark, small):
    return clinical.train_mlp_model(clinical.split_rows(spark, small))


def test_logistic_parameters_and_numpy_scores(spark, small, logistic):
    lr = inspect.stage(logistic, __import__("pyspark.ml.classification", fromlist=["x"]).LogisticRegressionModel)
    assert lr.getMaxIter() == 10 and lr.getRegParam() == 0.3 and lr.getElasticNetParam() == 0.8
    assert lr.getStandardization() and lr.getFitIntercept() and lr.getTol() == 1e-6
    assert inspect.feature_list(logistic) == clinical.FEATURES
    terms = inspect.logistic_terms(logistic)
    assert [t for t, _ in terms] == [*clinical.FEATURES, "intercept"]
    rows = clinical.scorable(spark, small).limit(300)
    got = logistic.transform(rows).select(*clinical.FEATURES, vector_to_array("probability").getItem(1).alias("p"), "prediction").collect()
    w = np.array([v for _, v in terms[:-1]])
    b = terms[-1][1]
    for r in got:
        m = b + float(np.dot(w, [r[c] for c in clinical.FEATURES]))
        p = 1 / (1 + np.exp(-m))
        assert abs(p - r["p"]) < 1e-9
        assert r["prediction"] == (1.0 if p > 0.5 else 0.0)
    scored = logistic.transform(clinical.scorable(spark, small)).select(
        *clinical.FEATURES,
        vector_to_array("rawPrediction").getItem(1).alias("m_model"),
        vector_to_array("probability").getItem(1).alias("p_model"),
        F.col("prediction").alias("pred_model"),
    )
    explicit = scoring.logistic_scores(scored, terms, keep=["m_model", "p_model", "pred_model"]).collect()
    assert len(explicit) > 1000
    for r in explicit:
        assert abs(r["margin"] - r["m_model"]) < 1e-9 and abs(r["probability"] - r["p_model"]) < 1e-9
        assert r["prediction"] == r["pred_model"]


def test_logistic_holdout_quality(spark, small, logistic):
    test = clinical.split_rows(spark, small).filter(F.col("side") == "test")
    scored = logistic.transform(test).withColumn("p1", vector_to_array("probability").getItem(1))
    acc = evaluation.classification_summary(scored, "class").collect()[0]["accuracy"]
    auc = evaluation.area_under_roc(scored, "class", "p1")
    assert acc >= 0.9 and auc >= 0.95
    # Area under the curve against the pairwise definition, ties counting one half.
    pts = [(r["p1"], r["class"]) for r in scored.select("p1", "class").collect()]
    pos = np.array([p for p, c in pts if c == 1.0])
    neg = np.array([p for p, c in pts if c == 0.0])
    pairwise = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert abs(auc - pairwise) < 1e-9


def test_mlp_weights_reproduce_the_network(spark, small, mlp):
    layers = inspect.mlp_layers(mlp)
    assert layers == [9, 5, 12, 2]
    m = inspect.stage(mlp, __import__("pyspark.ml.classification", fromlist=["x"]).MultilayerPerceptronClassificationModel)
    assert (m.getMaxIter(), m.getTol(), m.getSeed(), m.getSolver(), m.getBlockSize()) == (100, 1e-6, -763139545, "l-bfgs", 128)
    weights = inspect.mlp_weights(mlp)
    assert len(weights) == 148
    assert [sum(1 for w in weights if w[0] == layer) for layer in (1, 2, 3)] == [50, 72, 26]
    rows = clinical.scorable(spark, small)
    scored = mlp.transform(rows).select(
        *clinical.FEATURES,
        vector_to_array("rawPrediction").alias("raw"),
        vector_to_array("probability").alias("prob"),
        F.col("prediction").alias("model_prediction"),
    )
    ours = scoring.mlp_scores(scored, clinical.FEATURES, layers, weights, keep=["raw", "prob", "model_prediction"]).collect()
    assert len(ours) > 1000
    for r in ours:
        assert abs(r["raw0"] - r["raw"][0]) < 1e-9 and abs(r["raw1"] - r["raw"][1]) < 1e-9
        assert abs(r["probability"] - r["prob"][1]) < 1e-9
        assert r["prediction"] == r["model_prediction"]


def test_mlp_is_reproducible(spark, small, mlp):
    again = clinical.train_mlp_model(clinical.split_rows(spark, small))
    assert inspect.mlp_weights(again) == inspect.mlp_weights(mlp)


def test_gbt_trees_and_holdout(spark, tiny):
    split = energy.split_rows(spark, tiny)
    model = energy.train_gbt_model(split)
    trees = inspect.gbt_trees(model)
    assert len(trees) == 90 and trees[0][1] == 1.0 and all(t[1] == 0.1 for t in trees[1:])
    assert all(t[2] <= 5 and t[3] <= 32 for t in trees)
    g = inspect.stage(model, __import__("pyspark.ml.regression", fromlist=["x"]).GBTRegressionModel)
    assert (g.getMaxDepth(), g.getMaxBins(), g.getStepSize(), g.getSubsamplingRate()) == (5, 32, 0.1, 1.0)
    assert (g.getLossType(), g.getSeed(), g.getMaxIter()) == ("squared", -131597770, 90)
    test = split.filter(F.col("side") == "test")
    rows = g.transform(model.stages[0].transform(test)).select("features", "prediction").collect()
    for r in rows[:50]:
        total = sum(w * t.predict(r["features"]) for t, w in zip(g.trees, g.treeWeights))
        assert abs(total - r["prediction"]) < 1e-9
    m = evaluation.regression_summary(model.transform(test), energy.LABEL).collect()[0]
    assert m["rmse"] < m["label_sd"] / 2


def test_kmeans_numbering_and_assignment(spark, tiny):
    split = trips.split_rows(spark, tiny)
    model = trips.train_kmeans_model(split, 4)
    centres = inspect.kmeans_centres(model)
    assert centres == sorted(centres)
    km = inspect.stage(model, __import__("pyspark.ml.clustering", fromlist=["x"]).KMeansModel)
    assert (km.getK(), km.getMaxIter(), km.getTol(), km.getInitMode(), km.getInitSteps(), km.getSeed()) == (
        4, 5, 1e-4, "k-means||", 2, -1689246527
    )
    train = split.filter(F.col("side") == "train")
    bounds = train.agg(F.min("lat"), F.max("lat"), F.min("lon"), F.max("lon")).collect()[0]
    for lat, lon in centres:
        assert bounds[0] <= lat <= bounds[1] and bounds[2] <= lon <= bounds[3]
    tagged = model.transform(train).select("lat", "lon", "prediction").collect()
    c = np.array(centres)
    for r in tagged[:500]:
        d = ((c - np.array([r["lat"], r["lon"]])) ** 2).sum(axis=1)
        assert r["prediction"] == int(np.argmin(d))
    explicit = scoring.assign_clusters(model.transform(train), trips.FEATURES, centres, "p2").select("prediction", "p2")
    assert explicit.filter(F.col("prediction") != F.col("p2")).count() == 0


def test_save_refuses_folders_holding_other_models(spark, small, logistic, mlp, scratch):
    assert model_io.try_save_model(spark, logistic, f"{scratch}/new")
    assert model_io.try_save_model(spark, logistic, f"{scratch}/new")
    mlp.write().save(f"{scratch}/shelf/a")
    assert not model_io.try_save_model(spark, logistic, f"{scratch}/shelf")
    assert storage.exists(spark, f"{scratch}/shelf/a/metadata")
    storage.write_text(spark, f"{scratch}/notes/readme.txt", "kept")
    assert not model_io.try_save_model(spark, logistic, f"{scratch}/notes")
    assert storage.read_text(spark, f"{scratch}/notes/readme.txt") == "kept"
    loaded = model_io.load_model(spark, f"{scratch}/new")
    assert inspect.logistic_terms(loaded) == inspect.logistic_terms(logistic)


def test_model_round_trip_scores_identically(spark, tiny, scratch):
    rows = {r["model"]: r for r in roundtrip.model_round_trip_in(spark, tiny, scratch).collect()}
    assert set(rows) == {"logistic", "mlp", "gbt", "kmeans"}
    for r in rows.values():
        assert r["n_scored"] > 0 and r["n_equal"] == r["n_scored"]


def test_review_classifier_quality_and_whitespace_law(spark, small):
    split = reviews.split_rows(spark, small)
    model = reviews.train_review_model(split)
    test = split.filter(F.col("side") == "test")
    scored = model.transform(test)
    m = evaluation.classification_summary(scored, "label").collect()[0]
    share = test.agg(F.avg(F.when(F.col("label") == 1.0, 1.0).otherwise(0.0))).collect()[0][0]
    assert m["accuracy"] >= 0.85 and m["accuracy"] > max(share, 1 - share)
    padded = test.withColumn("reviewText", F.concat(F.lit("  \t"), F.coalesce("reviewText", F.lit("")), F.lit(" ​\n")))
    a = {r["_id"]: r["prediction"] for r in model.transform(test).select("_id", "prediction").collect()}
    b = {r["_id"]: r["prediction"] for r in model.transform(padded).select("_id", "prediction").collect()}
    assert a == b


def test_keyed_split_is_partitioning_independent(spark, small):
    rows = clinical.clean_clinical_records(spark, small)
    one = {tuple(r) for r in clinical.splits.keyed_split(rows.coalesce(1), "id").select("id", "side").collect()}
    four = {tuple(r) for r in clinical.splits.keyed_split(rows.repartition(4), "id").select("id", "side").collect()}
    assert one == four
    sides = {}
    for i, s in one:
        sides.setdefault(i, set()).add(s)
    assert all(len(v) == 1 for v in sides.values())


def test_index_label_swaps_when_positives_lead(spark):
    df = spark.createDataFrame([(1.0,)] * 5 + [(0.0,)] * 3, "class double")
    got = {r["class"]: r["label"] for r in clinical.features.index_label(df, "class").collect()}
    assert got == {1.0: 0.0, 0.0: 1.0}
    tie = spark.createDataFrame([(1.0,)] * 2 + [(0.0,)] * 2, "class double")
    assert {r["class"]: r["label"] for r in clinical.features.index_label(tie, "class").collect()} == {0.0: 0.0, 1.0: 1.0}


def test_kmeans_estimator_params():
    assert estimators.KMEANS_PARAMS["seed"] == -1689246527 and estimators.KMEANS_PARAMS["maxIter"] == 5
    assert estimators.GBT_PARAMS["maxIter"] == 90 and estimators.GBT_PARAMS["seed"] == -131597770
    assert estimators.MLP_PARAMS["seed"] == -763139545


FIT_IN_NEW_PROCESS = """
import json, sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "8").getOrCreate())
from scorelane.models import inspect
from scorelane.plans import clinical
model = clinical.train_mlp_model(clinical.split_rows(spark, sys.argv[2]))
print("WEIGHTS " + json.dumps(inspect.mlp_weights(model)))
"""


def test_mlp_fits_agree_across_processes(spark, tiny):
    import json
    import os
    import subprocess
    import sys

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    runs = []
    for _ in range(2):
        out = subprocess.run(
            [sys.executable, "-c", FIT_IN_NEW_PROCESS, repo, tiny], capture_output=True, text=True, timeout=600
        ).stdout
        line = [ln for ln in out.splitlines() if ln.startswith("WEIGHTS ")][0]
        runs.append([tuple(w) for w in json.loads(line[len("WEIGHTS "):])])
    assert runs[0] == runs[1]
    here = clinical.train_mlp_model(clinical.split_rows(spark, tiny))
    assert [tuple(w) for w in inspect.mlp_weights(here)] == runs[0]


def test_trees_are_fitted_on_all_rows_as_weighted_bins(spark):
    rows = spark.range(20_000).selectExpr("id % 3 * 1.0 as few", "pow(id % 9973, 2) as many", "id % 7 * 1.0 as y")
    binned = estimators.binned_rows(rows, ["few", "many"], "y", 8).toPandas()
    assert len(binned) <= 24 and set(binned["few"]) == {0.0, 1.0, 2.0} and binned["many"].nunique() == 8
    assert binned["n_rows"].sum() == 20_000
    assert abs((binned["n_rows"] * binned["y"]).sum() - sum(i % 7 for i in range(20_000))) < 1e-6
