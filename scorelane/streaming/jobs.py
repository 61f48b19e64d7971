"""The scoring streams over a data folder's message log.

Each job loads its saved model once (training it first only when the dataset
has none), reads its topic as a stream, and publishes to a folder log beside
its checkpoint and dead-letter folder.  ``*_to`` variants take explicit
locations and start positions; the plain ones drain the log into a new run
folder and return what was published, read back from the sink.
"""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from scorelane import storage
from scorelane.plans import clinical, energy, reviews, trips
from scorelane.plans.messages import log_source
from scorelane.sources import keyed, models, topics
from scorelane.sources.tables import table_path
from scorelane.streaming import scoring


@dataclass(frozen=True)
class RunPaths:
    """Where one stream keeps its output, dead letters and progress."""

    root: str

    @property
    def out(self) -> str:
        return f"{self.root}/out"

    @property
    def dead(self) -> str:
        return f"{self.root}/dead_letters"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


JOBS = {
    "stream_logistic": (scoring.logistic_job, lambda s, d: clinical.logistic_model(s, d)),
    "stream_mlp": (scoring.mlp_job, lambda s, d: clinical.mlp_model(s, d)),
    "stream_gbt": (scoring.gbt_job, lambda s, d: energy.gbt_model(s, d)),
    "stream_kmeans": (scoring.kmeans_job, lambda s, d: trips.kmeans_model(s, d, trips.STREAM_K)),
}


def build_job(spark: SparkSession, data_dir: str, name: str) -> scoring.ScoringJob:
    make, model = JOBS[name]
    return make(model(spark, data_dir))


def start_topic_stream(
    spark: SparkSession,
    job: scoring.ScoringJob,
    source: topics.TopicSource,
    paths: RunPaths,
    starting: str = "earliest",
    on_invalid: str = "dead_letter",
    available_now: bool = True,
    clock=None,
    sink: topics.TopicSink | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start ``job`` on a topic, publishing JSON values to ``sink`` (default: a folder log under ``paths``).

    ``query_name`` must be unique among the session's active queries.
    """
    records = topics.read_records_stream(spark, source, starting, paths.checkpoint)
    target = sink or topics.TopicSink(topic=f"{job.name}-out", kind="files", path=paths.out)
    return scoring.start_scoring_stream(
        spark, job, records, scoring.PublishSink(target), paths.checkpoint, paths.dead, on_invalid,
        available_now=available_now, clock=clock, query_name=query_name,
    )


def published(spark: SparkSession, job: scoring.ScoringJob, paths: RunPaths) -> DataFrame:
    """What a stream published so far, as typed columns."""
    if not storage.exists(spark, paths.out):
        return spark.createDataFrame([], job.schema)
    return scoring.decode_published(spark.read.parquet(paths.out).select("value"), job.schema)


def dead_letters(spark: SparkSession, paths: RunPaths) -> DataFrame | None:
    if not storage.exists(spark, paths.dead):
        return None
    return spark.read.parquet(paths.dead)


def _drain(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    job = build_job(spark, data_dir, name)
    paths = RunPaths(storage.fresh_dir(spark, name.replace("_", "-")))
    start_topic_stream(spark, job, log_source(data_dir, job.spec.topic), paths).awaitTermination()
    return published(spark, job, paths)


def stream_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the clinical topic with the saved logistic model; returns the published rows."""
    return _drain(spark, data_dir, "stream_logistic")


def stream_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the second clinical topic with the saved network; returns the published rows."""
    return _drain(spark, data_dir, "stream_mlp")


def stream_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict consumption for the live energy topic; returns the published rows."""
    return _drain(spark, data_dir, "stream_gbt")


def stream_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every trip request with its cluster from the saved four-cluster model."""
    return _drain(spark, data_dir, "stream_kmeans")


def run_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the four scoring streams together, wait for all (failing fast), and count their output."""
    runs = []
    for name in JOBS:
        job = build_job(spark, data_dir, name)
        paths = RunPaths(storage.fresh_dir(spark, name.replace("_", "-")))
        runs.append((name, job, paths, start_topic_stream(spark, job, log_source(data_dir, job.spec.topic), paths)))
    scoring.run_streams(spark, [q for *_, q in runs])
    tallies = []
    for name, job, paths, _ in runs:
        out = published(spark, job, paths).select(F.lit(name).alias("name"), F.lit(1).alias("o"), F.lit(0).alias("d"))
        tallies.append(out)
        dead = dead_letters(spark, paths)
        if dead is not None:
            tallies.append(dead.select(F.lit(name).alias("name"), F.lit(0).alias("o"), F.lit(1).alias("d")))
    names = spark.createDataFrame([(name,) for name, *_ in runs], "name string")
    rows = tallies[0]
    for t in tallies[1:]:
        rows = rows.unionByName(t)
    counts = rows.groupBy("name").agg(F.sum("o").cast("bigint").alias("n_out"), F.sum("d").cast("bigint").alias("n_dead"))
    # One row per stream, zeros included, even for a stream that published nothing.
    return names.join(counts, "name", "left").select(
        "name", F.coalesce("n_out", F.lit(0)).cast("bigint").alias("n_out"), F.coalesce("n_dead", F.lit(0)).cast("bigint").alias("n_dead")
    )


def predict_topics(spark: SparkSession, data_dir: str, model_paths: dict[str, str]) -> DataFrame:
    """Score each model's topic from the earliest record with the model saved at its path, with or without its feature list.

    ``model_paths`` has any of the keys logistic, mlp, gbt and kmeans.  One row per model and valid record: model, partition,
    offset, prediction (for kmeans the cluster number).
    """
    runs = []
    for name, path in model_paths.items():
        job = JOBS[f"stream_{name}"][0](models.load_model(spark, path))
        paths = RunPaths(storage.fresh_dir(spark, f"predict-{name}"))
        records = topics.read_records_stream(spark, log_source(data_dir, job.spec.topic), "earliest", paths.checkpoint)
        sink = scoring.PredictionSink(paths.out)
        runs.append((name, paths, scoring.start_scoring_stream(spark, job, records, sink, paths.checkpoint, paths.dead, available_now=True)))
    scoring.run_streams(spark, [query for *_, query in runs])
    schema = "partition int, offset long, prediction double"
    out = spark.createDataFrame([], f"model string, {schema}")
    for name, paths, _ in runs:
        if storage.exists(spark, paths.out):
            rows = spark.read.schema(schema).parquet(paths.out)
            out = out.unionByName(rows.select(F.lit(name).alias("model"), "partition", "offset", "prediction"))
    return out


def stream_fail_on_invalid(spark: SparkSession, data_dir: str, attempts: int = 2) -> DataFrame:
    """Run the clinical stream with invalid handling 'error' and restart it once.

    The first unscorable message fails the query, and the restart fails again
    on the same uncommitted batch.  One row per attempt: whether it failed and
    the error's first line.
    """
    job = build_job(spark, data_dir, "stream_logistic")
    paths = RunPaths(storage.fresh_dir(spark, "stream-fail-on-invalid"))
    source = log_source(data_dir, job.spec.topic)
    results = []
    for attempt in range(1, attempts + 1):
        query = start_topic_stream(spark, job, source, paths, on_invalid="error")
        try:
            query.awaitTermination()
            results.append((attempt, False, None))
        except Exception as e:
            lines = [ln for ln in str(e).splitlines() if "unscorable message" in ln] or str(e).splitlines()[:1]
            results.append((attempt, True, lines[0][:500] if lines else type(e).__name__))
    return spark.createDataFrame(results, "attempt int, failed boolean, error string")


# ---- reviews into a keyed table ---------------------------------------------------


def start_review_table_stream(
    spark: SparkSession, model, source: topics.TopicSource, table_dir: str, paths: RunPaths, available_now: bool = True
) -> StreamingQuery:
    """Score a review topic, from a stored log or a live broker, into a table keyed by id; the latest record wins."""
    records = topics.read_records_stream(spark, source, "earliest", paths.checkpoint)
    return scoring.start_scoring_stream(
        spark, scoring.review_job(model), records, scoring.KeyedSink(table_dir), paths.checkpoint, paths.dead, available_now=available_now
    )


def read_review_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per review id: its latest version with the prediction."""
    if not storage.exists(spark, table_dir):
        return spark.createDataFrame([], scoring.review_job(None).schema)
    return keyed.read_table(spark, table_dir, "_id", reviews.COLUMNS)


# One catch-up at a time: two queries may not run on the same checkpoint.
_REVIEW_TABLE_LOCK = threading.Lock()


def _review_log(data_dir: str) -> topics.TopicSource:
    return log_source(data_dir, scoring.review_job(None).spec.topic)


def review_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review table the review stream maintains for this dataset, brought up to date first.

    Its checkpoint is stable, so a call after the first only scores records
    that arrived since.  Calls from several threads catch up one at a time.
    """
    log = hashlib.sha1(table_path(data_dir, "broker_records").encode()).hexdigest()[:16]
    root = storage.workspace(spark, "tables", log, "scored-reviews")
    with _REVIEW_TABLE_LOCK:
        model = reviews.review_model(spark, data_dir)
        start_review_table_stream(spark, model, _review_log(data_dir), f"{root}/data", RunPaths(f"{root}/stream")).awaitTermination()
    return read_review_table(spark, f"{root}/data")


def stream_reviews_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the review topic into a table keyed by review id, in a new run folder."""
    root, model = storage.fresh_dir(spark, "review-table"), reviews.review_model(spark, data_dir)
    start_review_table_stream(spark, model, _review_log(data_dir), f"{root}/data", RunPaths(f"{root}/stream")).awaitTermination()
    return read_review_table(spark, f"{root}/data")


def serve_reviews(spark: SparkSession, model, portions: Iterable[DataFrame], sink: topics.TopicSink, source: topics.TopicSource, root: str) -> DataFrame:
    """Publish each portion of reviews to ``sink``, then score what is new on ``source`` into the table under ``root``.

    ``sink`` and ``source`` are the two ends of one topic.  Returns the table after the last portion.  A review that is published
    again, in this call or a later one with the same ``root``, replaces itself.
    """
    for portion in portions:
        topics.publish_table(portion, sink)
        start_review_table_stream(spark, model, source, f"{root}/data", RunPaths(f"{root}/stream")).awaitTermination()
    return read_review_table(spark, f"{root}/data")


def publish_and_score_reviews(spark: SparkSession, data_dir: str, portions: int = 2) -> DataFrame:
    """The whole review service over the review table: publish in portions, score the topic, keep the keyed table."""
    root, rows = storage.fresh_dir(spark, "review-service"), reviews.reviews(spark, data_dir)
    part = F.pmod(F.xxhash64("_id"), F.lit(portions))
    topic = scoring.review_job(None).spec.topic
    sink, source = topics.TopicSink(topic, path=f"{root}/topic"), topics.TopicSource(topic, path=f"{root}/topic")
    return serve_reviews(spark, reviews.review_model(spark, data_dir), [rows.where(part == i) for i in range(portions)], sink, source, root)


def find_reviews_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five scored reviews in id order."""
    return reviews.find_sample(review_table(spark, data_dir))


def find_reviews_by_rating_and_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-star reviews of product P7Q0XK21MA: id, prediction and summary."""
    return reviews.find_by_rating_and_id(review_table(spark, data_dir), 5.0, "P7Q0XK21MA")


def find_reviews_true_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews labelled and predicted negative: id, summary and text."""
    return reviews.find_true_negatives(review_table(spark, data_dir))


class ProgressReports(StreamingQueryListener):
    """Keeps a report of every micro-batch as it ends; Spark itself keeps only the latest ones."""

    def __init__(self):
        self._rows: dict[str, list[tuple]] = {}
        self._ended: dict[str, threading.Event] = {}

    def onQueryStarted(self, event) -> None:
        self._ended.setdefault(str(event.runId), threading.Event())

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        self._rows.setdefault(str(p.runId), []).append((
            int(p.batchId), int(p.numInputRows), float(p.inputRowsPerSecond or 0.0), float(p.processedRowsPerSecond or 0.0),
            int(p.durationMs.get("triggerExecution", 0)), int(p.durationMs.get("addBatch", 0)),
        ))

    def onQueryTerminated(self, event) -> None:
        self._ended.setdefault(str(event.runId), threading.Event()).set()

    def wait_for(self, run: str, seconds: float = 60.0) -> None:
        """Reports arrive after the fact; the last one comes before the query's end is told."""
        if not self._ended.setdefault(run, threading.Event()).wait(seconds):
            raise TimeoutError(f"no end was reported for the streaming query run {run}")

    def of(self, run: str) -> list[tuple]:
        return self._rows.get(run, [])


def progress_table(spark: SparkSession, reports: list[tuple]) -> DataFrame:
    """One row per micro-batch that read records."""
    schema = "batch_id bigint, n_input bigint, input_rows_per_second double, processed_rows_per_second double, trigger_ms bigint, add_batch_ms bigint"
    return spark.createDataFrame(reports, schema).filter("n_input > 0")


#: Micro-batches in which a report drains a folder log of many files.
REPORTED_BATCHES = 40


def files_per_report(spark: SparkSession, source: topics.TopicSource, batches: int = REPORTED_BATCHES) -> int:
    """How many files a micro-batch takes so that about ``batches`` drain the log: one, unless there are more files.

    Each micro-batch has a fixed cost, and one file keeps few cores busy.
    """
    names = [name for name, _ in storage.list_dir(spark, source.path)]
    return max(1, -(-sum(not name.startswith(("_", ".")) for name in names) // batches))


def stream_throughput(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Drain the clinical topic through its scoring stream and report each micro-batch's size and speed.

    ``n_input`` is what the source read: on a log shared by several topics it
    counts every record of the files read, before the topic filter.
    """
    job = build_job(spark, data_dir, "stream_logistic")
    paths = RunPaths(storage.fresh_dir(spark, "stream-throughput"))
    source = log_source(data_dir, job.spec.topic)
    source = replace(source, max_files_per_trigger=files_per_batch or files_per_report(spark, source))
    reports = ProgressReports()
    spark.streams.addListener(reports)
    try:
        query = start_topic_stream(spark, job, source, paths)
        query.awaitTermination()
        reports.wait_for(str(query.runId))
    finally:
        spark.streams.removeListener(reports)
    return progress_table(spark, reports.of(str(query.runId)))


def evaluate_stream_latency(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Per micro-batch of the clinical scoring stream, the seconds from a message's broker time to its processing time.

    The figures come from the scored records inside each micro-batch, so every batch with a valid record has its row.
    """
    job = build_job(spark, data_dir, "stream_logistic")
    paths = RunPaths(storage.fresh_dir(spark, "stream-latency"))
    source = log_source(data_dir, job.spec.topic)
    source = replace(source, max_files_per_trigger=files_per_batch or files_per_report(spark, source))
    records = topics.read_records_stream(spark, source, "earliest", paths.checkpoint)
    scoring.start_scoring_stream(spark, job, records, scoring.LatencySink(paths.out), paths.checkpoint, paths.dead, available_now=True).awaitTermination()
    figures = "batch_id long, agent_timestamp string, n_messages long, oldest timestamp, newest timestamp, min_latency double, mean_latency double, max_latency double"
    return spark.read.schema(figures).parquet(paths.out).select("batch_id", "agent_timestamp", "n_messages", "oldest", "newest", "min_latency", "mean_latency", "max_latency")


def archive_topic_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the message log divided by topic in a lasting place, and report each topic partition's records and offsets."""
    log = hashlib.sha1(table_path(data_dir, "broker_records").encode()).hexdigest()[:16]
    root = storage.workspace(spark, "tables", log, "log-by-topic")
    topics.archive_log(spark, log_source(data_dir, ""), f"{root}/data", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/data").groupBy("topic", "partition").agg(
        F.count("*").alias("n_records"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")
    )
