"""Scoring streams: decode, parse, validate, score, enrich, publish.

One builder serves every use case.  The streaming plan parses each record
once and stamps it with the micro-batch's processing time; each micro-batch
is then split into scorable records, which are scored and published, and
unscorable ones, which go to a dead-letter sink with their raw bytes.  Sinks
are written per batch id and replaced when a batch is redone, so folder sinks
are exactly once across restarts; Kafka sinks are at least once.

Invalid handling: 'dead_letter' (default) quarantines unscorable records,
'skip' drops them, 'error' fails the query on the first one -- and again on
every restart, since the failed batch is never committed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from scorelane.schemas import _struct
from scorelane.functions.messages import ENCODE_OPTIONS, agent_timestamp, location, vector_json
from scorelane.models.estimators import with_features
from scorelane.operators import messages as msg
from scorelane.operators.cleaning import select_features
from scorelane.sources import topics
from scorelane.sources.keyed import append_rows

ON_INVALID = ("dead_letter", "skip", "error")
VECTOR_JSON = T.StructType([T.StructField("type", T.ByteType()), T.StructField("values", T.ArrayType(T.DoubleType()))])
RECORD_META = ["topic", "partition", "offset", "key", "value", "timestamp"]


@dataclass
class ScoringJob:
    """A use case: which topic, which model, and what each scored record publishes.

    ``columns`` builds the published columns from a transformed row;
    ``schema`` is their type (vectors as ``array<double>``).
    """

    name: str
    spec: msg.TopicSpec
    model: object
    columns: Callable[[], list[Column]]
    schema: T.StructType
    stamped: bool = True

    def score(self, rows: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        model = self.model
        if not isinstance(model, PipelineModel):
            # A model saved alone has no feature list; the topic's required fields are its features, in order.
            model = with_features(model, select_features(rows, self.spec.required))
        return model.transform(rows).select(*carry, *self.columns())


def _classifier_job(name: str, spec: msg.TopicSpec, model) -> ScoringJob:
    def cols():
        return [
            *[F.col(c) for c in spec.fields],
            vector_to_array("rawPrediction").alias("rawPrediction"),
            vector_to_array("probability").alias("probability"),
            F.col("prediction"),
            F.col("_agent_timestamp").alias("agent_timestamp"),
            F.col("_location").alias("location"),
        ]

    schema = T.StructType(
        list(spec.schema.fields)
        + [
            T.StructField("rawPrediction", T.ArrayType(T.DoubleType())),
            T.StructField("probability", T.ArrayType(T.DoubleType())),
            T.StructField("prediction", T.DoubleType()),
            T.StructField("agent_timestamp", T.StringType()),
            T.StructField("location", T.StringType()),
        ]
    )
    return ScoringJob(name, spec, model, cols, schema)


def logistic_job(model) -> ScoringJob:
    """Clinical topic, logistic model: 15 fields, scores, processing time, location."""
    return _classifier_job("stream_logistic", msg.CLINICAL, model)


def mlp_job(model) -> ScoringJob:
    """Second clinical topic, network model: 16 fields, scores, processing time, location."""
    return _classifier_job("stream_mlp", msg.SCREENING, model)


def gbt_job(model) -> ScoringJob:
    """Energy topic, boosted trees: date, remaining energy, prediction, time, location."""

    def cols():
        return [
            F.col("Date"), F.col("Energy_restante"), F.col("prediction"),
            F.col("_agent_timestamp").alias("agent_timestamp"), F.col("_location").alias("location"),
        ]

    schema = _struct("Date string, Energy_restante double, prediction double, agent_timestamp string, location string")
    return ScoringJob("stream_gbt", msg.ENERGY, model, cols, schema)


def kmeans_job(model) -> ScoringJob:
    """Trip topic, k-means: the trip fields, the feature vector and the cluster number."""

    def cols():
        return [
            F.col("dt"), F.col("lat"), F.col("lon"), F.col("base"),
            vector_to_array("features").alias("features"), F.col("prediction"),
        ]

    schema = _struct("dt timestamp, lat double, lon double, base string, features array<double>, prediction int")
    return ScoringJob("stream_kmeans", msg.TRIPS, model, cols, schema, stamped=False)


def review_job(model) -> ScoringJob:
    """Review topic, text classifier: the review fields and the 0/1 prediction."""

    def cols():
        return [*[F.col(c) for c in msg.REVIEWS.fields], F.col("prediction")]

    schema = T.StructType(list(msg.REVIEWS.schema.fields) + [T.StructField("prediction", T.DoubleType())])
    return ScoringJob("stream_reviews_to_table", msg.REVIEWS, model, cols, schema, stamped=False)


# ---- sinks ------------------------------------------------------------------


VECTOR_FORMATS = ("object", "array")


def encode_published(df: DataFrame, vectors: str = "object") -> DataFrame:
    """Published rows as one JSON ``value`` each, null fields omitted.

    ``vectors='object'`` writes vectors as ``{"type":1,"values":[...]}`` (the
    shape Spark ML vectors take in JSON); ``'array'`` writes plain arrays.
    """
    if vectors not in VECTOR_FORMATS:
        raise ValueError(f"vectors must be one of {VECTOR_FORMATS}")
    fields = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.ArrayType) and vectors == "object":
            fields.append(vector_json(F.col(f.name)).alias(f.name))
        else:
            fields.append(F.col(f.name))
    return df.select(F.to_json(F.struct(*fields), ENCODE_OPTIONS).alias("value"))


def decode_published(values: DataFrame, schema: T.StructType) -> DataFrame:
    """Published JSON values back to typed columns (vectors as arrays)."""
    wire = T.StructType(
        [T.StructField(f.name, VECTOR_JSON if isinstance(f.dataType, T.ArrayType) else f.dataType) for f in schema.fields]
    )
    opts = {"timestampFormat": ENCODE_OPTIONS["timestampFormat"], "timeZone": "UTC"}
    parsed = values.select(F.from_json(F.col("value").cast("string"), wire, opts).alias("_v"))
    return parsed.select(
        *[
            (F.col(f"_v.{f.name}.values") if isinstance(f.dataType, T.ArrayType) else F.col(f"_v.{f.name}")).alias(f.name)
            for f in schema.fields
        ]
    )


@dataclass
class PublishSink:
    """Publish scored rows as JSON values to a topic (Kafka or folder log)."""

    topic: topics.TopicSink
    carry: tuple[str, ...] = ()
    vectors: str = "object"

    def write(self, scored: DataFrame, batch_id: int, run: str) -> None:
        topics.write_records(encode_published(scored, self.vectors), self.topic, batch_id, run)


@dataclass
class KeyedSink:
    """Append scored rows to a keyed table, where the latest record of a key wins."""

    path: str
    order: tuple[str, ...] = ("timestamp", "partition", "offset")

    @property
    def carry(self) -> tuple[str, ...]:
        return self.order

    def write(self, scored: DataFrame, batch_id: int, run: str) -> None:
        append_rows(scored, self.path, F.struct(*self.order), batch_id, run)


@dataclass
class PredictionSink:
    """Write each scored record's place in the topic and its prediction as a table."""

    path: str
    carry: tuple[str, ...] = ("partition", "offset")

    def write(self, scored: DataFrame, batch_id: int, run: str) -> None:
        rows = scored.select(*self.carry, F.col("prediction").cast("double").alias("prediction"))
        topics.write_table_batch(rows, self.path, batch_id, run)


@dataclass
class LatencySink:
    """Write one row of figures per micro-batch: how long its valid records waited between broker and scoring."""

    path: str
    carry: tuple[str, ...] = ("timestamp",)

    def write(self, scored: DataFrame, batch_id: int, run: str) -> None:
        waited = (F.unix_micros(F.to_timestamp("agent_timestamp")) - F.unix_micros("timestamp")) / 1e6
        figures = scored.groupBy("agent_timestamp").agg(
            F.count("*").alias("n_messages"), F.min("timestamp").alias("oldest"), F.max("timestamp").alias("newest"),
            F.min(waited).alias("min_latency"), F.avg(waited).alias("mean_latency"), F.max(waited).alias("max_latency"),
        )
        topics.write_table_batch(figures.select(F.lit(batch_id).cast("long").alias("batch_id"), "*"), self.path, batch_id, run)


# ---- the stream ---------------------------------------------------------------


def prepare(records: DataFrame, job: ScoringJob, clock: datetime | Column | None = None) -> DataFrame:
    """Parse, validate and stamp a stream (or batch) of records for ``job``."""
    meta = [c for c in RECORD_META if c in records.columns] + [c for c in ("source_file",) if c in records.columns]
    parsed = msg.with_validity(msg.parse_topic(records, job.spec, keep=meta), job.spec)
    if job.stamped:
        parsed = parsed.withColumn("_agent_timestamp", agent_timestamp(clock)).withColumn(
            "_location", location("lat", "lon")
        )
    return parsed


def _dead_rows(batch: DataFrame) -> DataFrame:
    ids = [c for c in ("topic", "partition", "offset", "source_file", "key", "value") if c in batch.columns]
    return batch.filter(~F.col("_valid")).select(*ids, F.col("_reason").alias("reason"))


def batch_writer(job: ScoringJob, sink, dead_letter_path: str | None, on_invalid: str, run_id: str):
    """The per-micro-batch function: score and publish the valid rows, quarantine the rest.

    ``run_id`` tells this query's batches from those of others with the same numbers.
    """
    if on_invalid not in ON_INVALID:
        raise ValueError(f"on_invalid must be one of {ON_INVALID}")

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if on_invalid == "error":
                ids = [c for c in ("topic", "partition", "offset", "source_file") if c in batch.columns]
                where = F.concat_ws(" ", *[F.coalesce(F.col(c).cast("string"), F.lit("?")) for c in ids])
                rows = batch.filter(
                    F.assert_true(F.col("_valid"), F.concat(F.lit(f"{job.name}: unscorable message "), where)).isNull()
                )
            else:
                rows = batch.filter(F.col("_valid"))
            sink.write(job.score(rows, carry=getattr(sink, "carry", ())), batch_id, run_id)
            if on_invalid == "dead_letter" and dead_letter_path:
                topics.write_table_batch(_dead_rows(batch), dead_letter_path, batch_id, run_id)
        finally:
            batch.unpersist()

    return run


def start_scoring_stream(
    spark: SparkSession,
    job: ScoringJob,
    records: DataFrame,
    sink,
    checkpoint: str,
    dead_letter_path: str | None = None,
    on_invalid: str = "dead_letter",
    available_now: bool = False,
    processing_time: str | None = None,
    clock: datetime | Column | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start scoring a stream of records; returns the running query.

    With ``available_now`` the query drains what is present at start and
    stops; otherwise it runs micro-batches back to back (or every
    ``processing_time``).  Progress is kept in ``checkpoint``: a restart
    resumes from the logged offsets and redoes an uncommitted batch.
    """
    prepared = prepare(records, job, clock)
    writer = prepared.writeStream.foreachBatch(
        batch_writer(job, sink, dead_letter_path, on_invalid, topics.run_id(spark, checkpoint))
    )
    writer = writer.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_lines_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """A folder of JSON-lines files as a stream of payloads; new files are picked up as they land.

    Each line is one message; the file it came from is kept for dead letters.
    The checkpoint records which files were read, so none is read twice, and
    a micro-batch takes at most ``max_files_per_trigger`` new files.
    """
    lines = (
        spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).option("maxFileAge", topics.MAX_FILE_AGE).text(folder)
    )
    return lines.select(F.col("value"), F.col("_metadata.file_path").alias("source_file"))


def run_streams(
    spark: SparkSession, queries: Sequence[StreamingQuery], until: str = "all", poll_seconds: float = 0.5
) -> None:
    """Block on the given queries; as soon as one fails, stop the others and raise its error.

    ``until='all'`` waits for every query to stop (drains that end by
    themselves); ``until='any'`` returns when the first one stops, after
    stopping the rest (long-running services).  Only the given queries are
    watched, so failures of unrelated queries in the session play no part.
    """
    if until not in ("all", "any"):
        raise ValueError("until must be 'all' or 'any'")

    def stop_all():
        for other in queries:
            if other.isActive:
                other.stop()

    pending = list(queries)
    while pending:
        for q in list(pending):
            try:
                finished = q.awaitTermination(poll_seconds)
            except Exception:
                stop_all()
                raise
            if finished:
                pending.remove(q)
                if until == "any":
                    stop_all()
                    return
