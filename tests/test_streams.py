"""Scoring streams: same rows as batch scoring, exactly once across restarts, start positions."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import StreamingQueryException

from scorelane import storage
from scorelane.operators import cleaning
from scorelane.operators import messages as msg
from scorelane.plans import clinical, messages as plans, reviews
from scorelane.sources import topics
from scorelane.streaming import jobs, scoring


def _log(spark, data_dir, topic):
    return spark.read.parquet(f"{data_dir}/broker_records.parquet").filter(F.col("topic") == topic)


def _stage(spark, df, folder, name):
    staging = storage.fresh_dir(spark, "test-staging")
    df.write.parquet(staging)
    for fname, is_dir in storage.list_dir(spark, staging):
        if not is_dir and fname.endswith(".parquet"):
            storage.rename(spark, f"{staging}/{fname}", f"{folder}/{name}-{fname}")


def _key(row, cols):
    return tuple(row[c] for c in cols)


def test_stream_equals_batch_scoring(spark, tiny):
    out = jobs.stream_logistic(spark, tiny)
    model = clinical.logistic_model(spark, tiny)
    parsed = plans.parse_json_clinical(spark, tiny)
    valid = parsed.filter(cleaning.valid_numbers(msg.CLINICAL.required))
    batch = model.transform(valid).select(*msg.CLINICAL.fields, "prediction")
    cols = [*msg.CLINICAL.fields, "prediction"]
    assert sorted(map(repr, (_key(r, cols) for r in out.collect()))) == sorted(map(repr, (_key(r, cols) for r in batch.collect())))
    rows = out.collect()
    for r in rows:
        p = r["probability"][1]
        assert abs(r["probability"][0] + p - 1) < 1e-12 and abs(r["rawPrediction"][0] + r["rawPrediction"][1]) < 1e-12
        assert r["prediction"] == (1.0 if p > 0.5 else 0.0)
        assert r["location"] == (None if r["lat"] is None or r["lon"] is None else f"{r['lat']},{r['lon']}")
        assert r["agent_timestamp"].endswith("Z") and len(r["agent_timestamp"]) == 24


def test_published_json_shape(spark, tiny, scratch):
    job = jobs.build_job(spark, tiny, "stream_kmeans")
    paths = jobs.RunPaths(scratch)
    jobs.start_topic_stream(spark, job, plans.log_source(tiny, "trip_requests"), paths).awaitTermination()
    values = [json.loads(r["value"]) for r in spark.read.parquet(paths.out).select("value").collect()]
    assert values
    for v in values:
        assert set(v) <= {"dt", "lat", "lon", "base", "features", "prediction"} and None not in v.values()
        assert v["features"] == {"type": 1, "values": [v["lat"], v["lon"]]}
        assert isinstance(v["prediction"], int)
    n_topic = _log(spark, tiny, "trip_requests").count()
    assert len(values) + spark.read.parquet(paths.dead).count() == n_topic


def test_restart_is_exactly_once(spark, tiny, scratch):
    job = jobs.build_job(spark, tiny, "stream_logistic")
    log_dir, paths = f"{scratch}/log", jobs.RunPaths(f"{scratch}/run")
    source = topics.TopicSource(topic=job.spec.topic, kind="files", path=log_dir, max_files_per_trigger=1)
    records = _log(spark, tiny, job.spec.topic)
    cut = records.agg(F.percentile_approx("offset", 0.5)).collect()[0][0]
    _stage(spark, records.filter(F.col("offset") <= cut), log_dir, "a")
    jobs.start_topic_stream(spark, job, source, paths).awaitTermination()
    # As if the process died after logging the last batch but before committing it.
    commits = sorted(int(n) for n, d in storage.list_dir(spark, f"{paths.checkpoint}/commits") if n.isdigit())
    storage.delete_own(spark, f"{paths.checkpoint}/commits/{commits[-1]}")
    _stage(spark, records.filter(F.col("offset") > cut), log_dir, "b")
    jobs.start_topic_stream(spark, job, source, paths).awaitTermination()
    resumed = jobs.published(spark, job, paths).drop("agent_timestamp")

    whole = jobs.RunPaths(f"{scratch}/whole")
    jobs.start_topic_stream(spark, job, plans.log_source(tiny, job.spec.topic), whole).awaitTermination()
    uninterrupted = jobs.published(spark, job, whole).drop("agent_timestamp")
    assert sorted(map(repr, resumed.collect())) == sorted(map(repr, uninterrupted.collect()))


def test_latest_skips_records_present_at_first_start(spark, tiny, scratch):
    job = jobs.build_job(spark, tiny, "stream_logistic")
    log_dir, paths = f"{scratch}/log", jobs.RunPaths(f"{scratch}/run")
    source = topics.TopicSource(topic=job.spec.topic, kind="files", path=log_dir)
    records = _log(spark, tiny, job.spec.topic)
    cut = records.agg(F.percentile_approx("timestamp", 0.5)).collect()[0][0]
    _stage(spark, records.filter(F.col("timestamp") <= F.lit(cut)), log_dir, "a")
    jobs.start_topic_stream(spark, job, source, paths, starting="latest").awaitTermination()
    assert jobs.published(spark, job, paths).count() == 0
    later = records.filter(F.col("timestamp") > F.lit(cut))
    _stage(spark, later, log_dir, "b")
    jobs.start_topic_stream(spark, job, source, paths, starting="latest").awaitTermination()
    got = jobs.published(spark, job, paths).count()
    parsed = msg.with_validity(msg.parse_topic(later, job.spec), job.spec)
    assert got == parsed.filter("_valid").count() > 0


def test_file_source_reads_new_files_once(spark, tiny, scratch):
    job = jobs.build_job(spark, tiny, "stream_logistic")
    folder, paths = f"{scratch}/inbox", jobs.RunPaths(f"{scratch}/run")
    lines = _log(spark, tiny, job.spec.topic).select(F.coalesce(F.col("value").cast("string"), F.lit("")).alias("value"))
    sink = scoring.PublishSink(topics.TopicSink(topic="scored", kind="files", path=paths.out))
    parts = lines.randomSplit([0.5, 0.5], 7)
    for i, part in enumerate(parts):
        staging = storage.fresh_dir(spark, "test-staging")
        part.write.text(staging)
        for fname, is_dir in storage.list_dir(spark, staging):
            if fname.startswith("part-"):
                storage.rename(spark, f"{staging}/{fname}", f"{folder}/{i}-{fname}.jsonl")
        q = scoring.start_scoring_stream(spark, job, scoring.read_lines_stream(spark, folder), sink, paths.checkpoint, paths.dead, available_now=True)
        q.awaitTermination()
    got = jobs.published(spark, job, paths).drop("agent_timestamp")
    direct = jobs.stream_logistic(spark, tiny).drop("agent_timestamp")
    assert sorted(map(repr, got.collect())) == sorted(map(repr, direct.collect()))


def test_error_handling_fails_on_every_restart(spark, tiny, scratch):
    job = jobs.build_job(spark, tiny, "stream_logistic")
    paths = jobs.RunPaths(scratch)
    for _ in range(2):
        q = jobs.start_topic_stream(spark, job, plans.log_source(tiny, job.spec.topic), paths, on_invalid="error")
        with pytest.raises(StreamingQueryException, match="unscorable message"):
            q.awaitTermination()


def test_run_streams_counts_cover_each_topic(spark, tiny):
    counts = {r["name"]: r for r in jobs.run_streams(spark, tiny).collect()}
    topics_n = {r["topic"]: r["n_records"] for r in plans.topic_counts(spark, tiny).collect()}
    for name, (make, _) in jobs.JOBS.items():
        topic = make(None).spec.topic
        assert counts[name]["n_out"] + counts[name]["n_dead"] == topics_n[topic]


def test_review_table_keeps_latest_record_per_id(spark, tiny):
    table = jobs.stream_reviews_to_table(spark, tiny)
    rows = table.collect()
    assert len(rows) == len({r["_id"] for r in rows})
    parsed = msg.parse_topic(_log(spark, tiny, "review_feed"), msg.REVIEWS, keep=["timestamp", "partition", "offset"])
    latest = {}
    for r in parsed.filter(F.col("_id").isNotNull()).collect():
        k = (r["timestamp"], r["partition"], r["offset"])
        if r["_id"] not in latest or k > latest[r["_id"]][0]:
            latest[r["_id"]] = (k, r)
    assert {r["_id"] for r in rows} == set(latest)
    for r in rows:
        want = latest[r["_id"]][1]
        assert (r["overall"], r["summary"], r["reviewText"], r["label"]) == (want["overall"], want["summary"], want["reviewText"], want["label"])
        assert r["prediction"] in (0.0, 1.0)


def test_review_service_equals_batch_scoring(spark, tiny, scratch):
    rows, model = reviews.reviews(spark, tiny), reviews.review_model(spark, tiny)
    sink, source = topics.TopicSink("review_feed", path=f"{scratch}/topic"), topics.TopicSource("review_feed", path=f"{scratch}/topic")
    early, late = rows.where("overall > 3"), rows.where("overall <= 3 or overall is null")
    got = jobs.serve_reviews(spark, model, [early, rows.limit(0), late, early.limit(20)], sink, source, scratch)
    want = sorted(map(repr, reviews.batch_score_reviews(spark, tiny).collect()))
    assert sorted(map(repr, got.collect())) == want and want
    assert sorted(map(repr, jobs.publish_and_score_reviews(spark, tiny).collect())) == want
    # A made-up change of one review, published by a later run on the same table.
    changed = spark.createDataFrame([(got.first()["_id"], 1.0, "changed", None, None)], rows.schema)
    after = jobs.serve_reviews(spark, model, [changed], sink, source, scratch)
    assert after.where("summary = 'changed'").count() == 1 and after.count() == len(want)


def test_latency_figures_cover_every_valid_record(spark, tiny, scratch):
    spark.read.parquet(f"{tiny}/broker_records.parquet").repartition(4).write.parquet(f"{scratch}/broker_records.parquet")
    spark.read.parquet(f"{tiny}/tumour_samples.parquet").write.parquet(f"{scratch}/tumour_samples.parquet")
    seconds = lambda c: F.unix_micros(c) / 1e6
    stamp = seconds(F.to_timestamp("agent_timestamp"))
    rows = jobs.evaluate_stream_latency(spark, scratch).select(
        "*", stamp.alias("t"), seconds("oldest").alias("first"), seconds("newest").alias("last")).collect()
    parsed = msg.with_validity(msg.parse_topic(_log(spark, tiny, "tumour_screening"), msg.CLINICAL, keep=["timestamp"]), msg.CLINICAL)
    n, mean = parsed.where("_valid").agg(F.count("*"), F.avg(seconds("timestamp"))).first()
    assert len({r["batch_id"] for r in rows}) == len(rows) == 4 and sum(r["n_messages"] for r in rows) == n
    assert all(abs(r["min_latency"] - r["t"] + r["last"]) < 1e-3 and abs(r["max_latency"] - r["t"] + r["first"]) < 1e-3 for r in rows)
    assert abs(sum((r["t"] - r["mean_latency"]) * r["n_messages"] for r in rows) / n - mean) < 1e-2


def test_processing_time_is_one_per_micro_batch(spark, tiny, scratch):
    job = jobs.build_job(spark, tiny, "stream_logistic")
    log_dir, paths = f"{scratch}/log", jobs.RunPaths(f"{scratch}/run")
    records = _log(spark, tiny, job.spec.topic)
    for i, part in enumerate(records.randomSplit([0.5, 0.5], 3)):
        _stage(spark, part, log_dir, f"p{i}")
    source = topics.TopicSource(topic=job.spec.topic, kind="files", path=log_dir, max_files_per_trigger=1)
    jobs.start_topic_stream(spark, job, source, paths).awaitTermination()
    stamped = spark.read.parquet(paths.out).select("batch", F.get_json_object(F.col("value").cast("string"), "$.agent_timestamp").alias("t"))
    per_batch = stamped.groupBy("batch").agg(F.countDistinct("t").alias("n")).collect()
    assert len(per_batch) >= 2 and all(r["n"] == 1 for r in per_batch)


def test_vectors_can_be_published_as_plain_arrays(spark):
    df = spark.createDataFrame([([1.0, 2.0], None, 3)], "features array<double>, base string, prediction int")
    obj = json.loads(scoring.encode_published(df).collect()[0]["value"])
    arr = json.loads(scoring.encode_published(df, "array").collect()[0]["value"])
    assert obj == {"features": {"type": 1, "values": [1.0, 2.0]}, "prediction": 3}
    assert arr == {"features": [1.0, 2.0], "prediction": 3}


def test_topic_read_as_stream_equals_batch(spark, tiny, scratch):
    source = plans.log_source(tiny, "trip_requests")
    q = (
        topics.read_records_stream(spark, source, "earliest", f"{scratch}/ck")
        .writeStream.format("parquet").option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/ck")
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    streamed = spark.read.parquet(f"{scratch}/out")
    batch = plans.read_topic(spark, tiny)
    assert streamed.count() == batch.count() > 0
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_throughput_report_covers_the_topic(spark, tiny):
    report = jobs.stream_throughput(spark, tiny).collect()
    assert report and all(r["trigger_ms"] >= 0 and r["n_input"] > 0 for r in report)
    # The source reads whole log files, all topics included, before the topic filter.
    assert sum(r["n_input"] for r in report) == spark.read.parquet(f"{tiny}/broker_records.parquet").count()


def test_skip_drops_unscorable_messages_without_dead_letters(spark, tiny, scratch):
    job = jobs.build_job(spark, tiny, "stream_gbt")
    paths = jobs.RunPaths(scratch)
    jobs.start_topic_stream(spark, job, plans.log_source(tiny, job.spec.topic), paths, on_invalid="skip").awaitTermination()
    parsed = msg.with_validity(msg.parse_topic(_log(spark, tiny, job.spec.topic), job.spec), job.spec)
    assert jobs.published(spark, job, paths).count() == parsed.filter("_valid").count() > 0
    assert parsed.filter("NOT _valid").count() > 0 and not storage.exists(spark, paths.dead)


@pytest.mark.parametrize("name", ["stream_mlp", "stream_gbt", "stream_kmeans"])
def test_every_stream_predicts_as_batch_scoring(spark, tiny, name):
    job = jobs.build_job(spark, tiny, name)
    streamed = getattr(jobs, name)(spark, tiny)
    parsed = msg.parse_topic(_log(spark, tiny, job.spec.topic), job.spec)
    valid = parsed.filter(cleaning.valid_numbers(job.spec.required))
    keys = [c for c in job.spec.required]
    batch = job.model.transform(valid).select(*keys, F.col("prediction").cast("double").alias("p"))
    got = streamed.select(*[c for c in keys if c in streamed.columns], F.col("prediction").cast("double").alias("p"))
    if name == "stream_gbt":
        # Published energy rows carry the remaining energy but not the position.
        batch = job.model.transform(valid).select("Energy_restante", F.col("prediction").alias("p"))
        got = streamed.select("Energy_restante", F.col("prediction").alias("p"))
    assert got.count() == batch.count() > 0
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_runner_returns_when_any_stream_stops(spark, tiny, scratch):
    import threading

    job = jobs.build_job(spark, tiny, "stream_gbt")
    drained = jobs.start_topic_stream(spark, job, plans.log_source(tiny, job.spec.topic), jobs.RunPaths(f"{scratch}/a"))
    endless = jobs.start_topic_stream(
        spark, job, plans.log_source(tiny, job.spec.topic), jobs.RunPaths(f"{scratch}/b"), available_now=False
    )
    done = threading.Event()
    t = threading.Thread(target=lambda: (scoring.run_streams(spark, [drained, endless], until="any"), done.set()))
    t.start()
    t.join(120)
    assert done.is_set() and not drained.isActive and not endless.isActive
