"""Message topics: a Kafka cluster, or a folder-backed log with the same record shape.

Both back ends yield the broker's record columns (key, value, topic,
partition, offset, timestamp, timestampType), so every job downstream of the
source is the same.  The folder back end holds Parquet files of such records;
it stands in for a broker where none is reachable and is exactly-once on the
sink side.

Start positions follow Kafka: 'earliest' reads the whole log; 'latest' reads
only records appended after the query's first start.  For a folder log,
'latest' is recorded as the highest offset per partition at first start, kept
next to the query's checkpoint, so restarts never revisit older records.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelane import schemas, storage

START_FILE = "scorelane-start-offsets.json"
RUN_FILE = "scorelane-run.json"
#: Names the sub-folders of a log that is divided by topic.
LOG_FOLDER = "log_of"
#: File streams skip files older than this, against the newest one seen; a backfill keeps its old dates.
MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class TopicSource:
    """Where one topic's records come from.

    ``kind='kafka'``: ``options`` carry ``kafka.bootstrap.servers`` and any
    consumer settings; use ``kafka.group.id`` for a consumer group (a bare
    ``group.id`` never reaches the consumer).  ``kind='files'``: ``path`` is a
    folder of Parquet record files or one such file, ``glob`` an optional
    file-name filter for a folder, and
    ``max_files_per_trigger`` bounds a micro-batch, so a long backlog is
    drained in bounded steps rather than one batch.  ``by_topic`` says that the
    folder was written by ``archive_log``: only this topic's files are then opened.
    """

    topic: str
    kind: str = "files"
    path: str | None = None
    glob: str | None = None
    options: dict = field(default_factory=dict)
    max_files_per_trigger: int | None = 1000
    by_topic: bool = False


@dataclass(frozen=True)
class TopicSink:
    """Where published values go: a Kafka topic, or a folder log of Parquet files."""

    topic: str
    kind: str = "files"
    path: str | None = None
    options: dict = field(default_factory=dict)


def kafka_source(
    servers: str,
    topic: str,
    group_id: str | None = None,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
    **extra: str,
) -> TopicSource:
    """A Kafka topic source with its consumer options spelled the way the connector reads them.

    The consumer group goes in ``kafka.group.id``: a bare ``group.id`` is not
    passed to the consumer.  ``max_offsets_per_trigger`` caps a micro-batch;
    ``min_partitions`` splits large topic partitions over more tasks.
    """
    options = {"kafka.bootstrap.servers": servers, **extra}
    if group_id:
        options["kafka.group.id"] = group_id
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    if min_partitions:
        options["minPartitions"] = str(int(min_partitions))
    return TopicSource(topic=topic, kind="kafka", options=options)


def kafka_sink(servers: str, topic: str, **extra: str) -> TopicSink:
    """A Kafka topic sink (at least once)."""
    return TopicSink(topic=topic, kind="kafka", options={"kafka.bootstrap.servers": servers, **extra})


def _files(spark: SparkSession, reader, source: TopicSource) -> DataFrame:
    """The source's record files; a single file is read through its folder, as file streams need one."""
    path, glob = source.path.rstrip("/"), source.glob
    if glob is None and not storage.is_dir(spark, path):
        path, _, glob = path.rpartition("/")
    reader = reader.schema(schemas.BROKER_RECORD)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if source.by_topic:
        # The folder names only choose files; the records keep their topic as it was.
        own = reader.schema(T.StructType([*schemas.BROKER_RECORD.fields, T.StructField(LOG_FOLDER, T.StringType())])).parquet(path)
        return own.filter(F.col(LOG_FOLDER) == source.topic).drop(LOG_FOLDER)
    return reader.parquet(path)


def run_id(spark: SparkSession, checkpoint: str) -> str:
    """A name for the query that keeps its progress in ``checkpoint``; restarts keep it, a new checkpoint gets another."""
    marker = f"{checkpoint.rstrip('/')}/{RUN_FILE}"
    saved = storage.read_json(spark, marker)
    if saved is None:
        saved = {"run": uuid.uuid4().hex}
        storage.write_json(spark, marker, saved)
    return saved["run"]


def read_records(spark: SparkSession, source: TopicSource) -> DataFrame:
    """All records of the topic, from the earliest offset of every partition (batch)."""
    if source.kind == "kafka":
        return (
            spark.read.format("kafka").options(**source.options)
            .option("subscribe", source.topic).option("startingOffsets", "earliest").load()
        )
    return _files(spark, spark.read, source).filter(F.col("topic") == source.topic)


def _start_offsets(spark: SparkSession, source: TopicSource, checkpoint: str) -> dict[int, int] | None:
    """Per-partition offsets to start after, fixed at the query's first start."""
    marker = f"{checkpoint.rstrip('/')}/{START_FILE}"
    saved = storage.read_json(spark, marker)
    if saved is not None:
        return {int(k): int(v) for k, v in saved.items()}
    if storage.exists(spark, f"{checkpoint.rstrip('/')}/offsets"):
        return None
    # Bounded by the topic's partition count.
    rows = read_records(spark, source).groupBy("partition").agg(F.max("offset").alias("o")).collect()
    offsets = {int(r["partition"]): int(r["o"]) for r in rows}
    storage.write_json(spark, marker, {str(k): v for k, v in offsets.items()})
    return offsets


def read_records_stream(
    spark: SparkSession, source: TopicSource, starting: str = "earliest", checkpoint: str | None = None
) -> DataFrame:
    """The topic as a stream of records, from 'earliest' or 'latest'."""
    if starting not in ("earliest", "latest"):
        raise ValueError("starting must be 'earliest' or 'latest'")
    if source.kind == "kafka":
        reader = spark.readStream.format("kafka").options(**source.options).option("subscribe", source.topic)
        return reader.option("startingOffsets", starting).load()
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    if source.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", source.max_files_per_trigger)
    df = _files(spark, reader, source).filter(F.col("topic") == source.topic)
    if starting == "latest":
        if checkpoint is None:
            raise ValueError("a folder log read from 'latest' needs the query's checkpoint location")
        offsets = _start_offsets(spark, source, checkpoint)
        if offsets:
            after = F.create_map(*[x for p, o in sorted(offsets.items()) for x in (F.lit(p), F.lit(o))])
            df = df.filter(F.col("offset") > F.coalesce(F.element_at(after, F.col("partition")), F.lit(-1)))
    return df


def archive_log(spark: SparkSession, source: TopicSource, path: str, checkpoint: str) -> None:
    """Store every record that is new in a folder log of all topics, each topic's records apart, exactly once.

    Read one topic of it with ``TopicSource(topic, path=path, by_topic=True)``.  ``source.topic`` plays no part.
    """
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    if source.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", source.max_files_per_trigger)
    records = _files(spark, reader, source).withColumn(LOG_FOLDER, F.col("topic"))
    writer = records.writeStream.format("parquet").partitionBy(LOG_FOLDER).option("path", path).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def write_records(df: DataFrame, sink: TopicSink, batch_id: int = 0, run: str | None = None) -> None:
    """Publish a micro-batch (or a batch run) of ``value`` rows, with optional ``key``.

    Folder sinks write one sub-folder per run and batch id, once: a batch
    that the same run redoes after a failure finds its folder complete and
    adds nothing, so replays add no duplicates.  Without ``run`` every call is
    a run of its own and always adds its rows.  Folder records carry the time of writing, as a broker's do.  Kafka sinks are at least once.
    """
    cols = [F.col("key").cast("binary") if "key" in df.columns else F.lit(None).cast("binary").alias("key"),
            F.col("value").cast("binary").alias("value")]
    out = df.select(*cols, F.lit(sink.topic).alias("topic"))
    if sink.kind == "kafka":
        out.write.format("kafka").options(**sink.options).option("topic", sink.topic).save()
        return
    write_table_batch(out.withColumn("timestamp", F.current_timestamp()), sink.path, batch_id, run)


def publish_table(df: DataFrame, sink: TopicSink, batch_id: int = 0, run: str | None = None) -> None:
    """Publish every row of ``df`` as one JSON message (fields in column order, nulls omitted), no key."""
    from scorelane.functions.messages import encode_json

    write_records(df.select(encode_json(*df.columns).alias("value")), sink, batch_id, run)


def read_published(spark: SparkSession, sink: TopicSink) -> DataFrame:
    """Values published to a folder sink, as text."""
    return spark.read.parquet(sink.path).select(F.col("value").cast("string").alias("value"), "batch")


def write_table_batch(df: DataFrame, path: str, batch_id: int, run: str | None = None) -> None:
    """Write one batch of rows to a folder table, once per run and batch id."""
    storage.write_once(df.sparkSession, df, f"{path.rstrip('/')}/run={run or uuid.uuid4().hex}/batch={int(batch_id)}")
