"""Job-level laws: trainer summaries, batch scoring against explicit scoring, metrics, lookups."""

import pytest
from pyspark.sql import functions as F

from scorelane.models import inspect
from scorelane.operators import cleaning
from scorelane.plans import clinical, energy, reviews, trips
from scorelane.streaming import jobs


def test_clinical_trainer_summary(spark, small):
    row = clinical.train_logistic(spark, small).collect()[0]
    usable = cleaning.usable_clinical(clinical.raw_records(spark, small)).count()
    assert row["model"] == "logistic" and row["features"] == clinical.FEATURES
    assert row["n_train"] + row["n_test"] == usable
    assert inspect.feature_list(clinical.logistic_model(spark, small)) == clinical.FEATURES


def test_batch_scores_equal_explicit_terms(spark, small):
    batch = clinical.batch_score_clinical(spark, small).collect()
    explicit = clinical.score_logistic(spark, small).collect()
    assert len(batch) == len(explicit)
    key = lambda r: (r["id"], round(r["probability"], 9), r["prediction"])
    assert sorted(map(key, batch)) == sorted(map(key, explicit))
    margins = {round(r["probability"], 12) for r in explicit}
    assert all(0.0 <= m <= 1.0 for m in margins)


def test_mlp_explicit_scores_cover_every_scorable_row(spark, small):
    ours = clinical.score_mlp(spark, small)
    assert ours.count() == clinical.scorable(spark, small).count()
    assert ours.filter(F.abs(F.col("probability") - 1 / (1 + F.exp(F.col("raw0") - F.col("raw1")))) > 1e-12).count() == 0


def test_batch_assignment_equals_explicit_assignment(spark, small):
    batch = trips.batch_assign_trips(spark, small)
    explicit = trips.assign_clusters(spark, small)
    cols = ["dt", "lat", "lon", "base", "prediction"]
    assert batch.select(*cols).exceptAll(explicit.select(*cols)).count() == 0
    assert explicit.select(*cols).exceptAll(batch.select(*cols)).count() == 0


def test_batch_energy_equals_score_gbt(spark, small):
    batch = energy.batch_score_energy(spark, small).select("Date", "lat", "lon", "Energy_restante", "prediction")
    scored = energy.score_gbt(spark, small)
    assert batch.exceptAll(scored).count() == 0 and scored.exceptAll(batch).count() == 0


@pytest.mark.parametrize("which", ["small", "odd"])
def test_evaluation_requirements(spark, request, which):
    small = request.getfixturevalue(which)
    lr = clinical.evaluate_logistic_holdout(spark, small).collect()[0]
    mlp = clinical.evaluate_mlp_holdout(spark, small).collect()[0]
    n_test = clinical.split_rows(spark, small).filter("side = 'test'").count()
    for m in (lr, mlp):
        assert m["n_test"] == n_test and m["accuracy"] >= 0.9 and m["auc"] >= 0.95
    g = energy.evaluate_gbt_holdout(spark, small).collect()[0]
    assert g["rmse"] < g["label_sd"] / 2 and g["mae"] <= g["rmse"]
    k = trips.evaluate_kmeans_cost(spark, small).collect()[0]
    assert 0 <= k["cost"] < k["spread"]
    r = reviews.evaluate_review_classifier(spark, small).collect()[0]
    assert r["accuracy"] >= 0.85 and r["accuracy"] > max(r["positive_share"], 1 - r["positive_share"])


def test_kmeans_centre_tables(spark, small):
    fitted = trips.fit_kmeans(spark, small).collect()
    n_train = trips.split_rows(spark, small).filter("side = 'train'").count()
    assert len(fitted) == 4 and sum(r["n_train"] for r in fitted) == n_train
    assert [r["cluster"] for r in fitted] == [0, 1, 2, 3]
    assert [(r["lat"], r["lon"]) for r in fitted] == sorted((r["lat"], r["lon"]) for r in fitted)
    trained = trips.train_kmeans(spark, small).collect()
    n_test = trips.split_rows(spark, small).filter("side = 'test'").count()
    assert len(trained) == 20 and sum(r["n_test"] for r in trained) == n_test


def test_lookups_select_exactly(spark, small):
    table = jobs.review_table(spark, small)
    rows = [r.asDict() for r in table.collect()]
    ids = sorted(r["_id"] for r in rows)
    assert [r["_id"] for r in jobs.find_reviews_sample(spark, small).collect()] == ids[:5]
    hits = sorted(r["_id"] for r in rows if r["overall"] == 5.0 and "P7Q0XK21MA" in r["_id"])
    got = jobs.find_reviews_by_rating_and_id(spark, small).collect()
    assert [r["_id"] for r in got] == hits[:5]
    neg = sorted(r["_id"] for r in rows if r["prediction"] == 0.0 and r["label"] == 0.0)
    got = jobs.find_reviews_true_negatives(spark, small).collect()
    assert [r["_id"] for r in got] == neg[:5]
    by_id = {r["_id"]: r for r in rows}
    assert all(by_id[r["_id"]]["reviewText"] == r["reviewText"] for r in got)


def test_command_line_runs_a_job(spark, tiny, capsys):
    from scorelane import cli

    cli.main(["run", "preview", tiny, "--show", "3"])
    out = capsys.readouterr().out
    assert "Energy_restante" in out and out.count("\n") >= 5
    cli.main(["run", "validate_messages", tiny, "--explain"])
    assert "Physical Plan" in capsys.readouterr().out
    assert set(cli.STREAMS) == {"logistic", "mlp", "gbt", "kmeans"}


def test_serve_starts_the_four_streams(spark, tiny, scratch, monkeypatch):
    import threading
    import time

    from scorelane import cli, storage
    from scorelane.plans import messages as log
    from scorelane.sources import models as model_io
    from scorelane.sources import topics

    models = f"{scratch}/models"
    for name, model in (("logistic", clinical.logistic_model(spark, tiny)), ("mlp", clinical.mlp_model(spark, tiny)),
                        ("gbt", energy.gbt_model(spark, tiny)), ("kmeans", trips.kmeans_model(spark, tiny, 4))):
        model_io.save_model(spark, model, f"{models}/{name}")
    # Folder-backed stand-ins for the broker: the data folder's log in, folder logs out.
    monkeypatch.setattr(topics, "kafka_source", lambda servers, topic, **kw: log.log_source(tiny, topic))
    monkeypatch.setattr(topics, "kafka_sink", lambda servers, topic, **kw: topics.TopicSink(topic, "files", f"{scratch}/out/{topic}"))
    errors = []

    def serve():
        try:
            cli.main(["serve", "--brokers", "unused", "--models", models, "--work", f"{scratch}/work", "--starting", "earliest"])
        except Exception as e:
            errors.append(e)

    t = threading.Thread(target=serve)
    t.start()
    wanted = [f"{scratch}/out/{topic}_scored" for topic in ("tumour_screening", "tumour_screening_mlp", "energy_live", "trip_requests")]
    deadline = time.time() + 180
    while time.time() < deadline and not all(storage.exists(spark, p) for p in wanted):
        time.sleep(1)
    names = {q.name for q in spark.streams.active}
    for q in spark.streams.active:
        q.stop()
    t.join(60)
    assert not errors and not t.is_alive()
    assert {"stream_logistic", "stream_mlp", "stream_gbt", "stream_kmeans"} <= names
    assert all(storage.exists(spark, p) for p in wanted)
