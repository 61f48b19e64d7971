"""Jobs over the message log: reading topics, parsing, quarantine and de-duplication.

``data_dir``'s ``broker_records`` table is the log of every input topic, in
the broker's record shape; ``log_source`` reads one topic of it the way a
Kafka subscription would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelane import storage
from scorelane.functions.messages import decode_payload, location as location_text
from scorelane.operators import messages as msg
from scorelane.sources import topics
from scorelane.sources.tables import load_table, table_path

LOG_TABLE = "broker_records"


def log_source(data_dir: str, topic: str) -> topics.TopicSource:
    """One topic of the data folder's record log."""
    return topics.TopicSource(topic=topic, kind="files", path=table_path(data_dir, LOG_TABLE))


def all_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, LOG_TABLE)


READ_TOPIC_SQL = """
SELECT key, value, topic, partition, "offset", timezone('UTC', "timestamp") AS "timestamp", timestampType
FROM broker_records WHERE topic = 'trip_requests'
"""


def read_topic(spark: SparkSession, data_dir: str, topic: str = "trip_requests") -> DataFrame:
    """Every record of one topic from the earliest offset, as delivered."""
    return topics.read_records(spark, log_source(data_dir, topic))


def decode_payload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's payload as UTF-8 text."""
    return all_records(spark, data_dir).select("topic", "partition", "offset", decode_payload("value").alias("json"))


def _parse(spark: SparkSession, data_dir: str, spec: msg.TopicSpec) -> DataFrame:
    return msg.parse_topic(read_topic(spark, data_dir, spec.topic), spec, keep=["partition", "offset"])


def parse_json_clinical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clinical screening messages as their 15 fixed fields."""
    return _parse(spark, data_dir, msg.CLINICAL)


def parse_json_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second clinical topic's messages as their 16 fixed fields."""
    return _parse(spark, data_dir, msg.SCREENING)


def parse_json_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live energy readings as the five energy fields."""
    return _parse(spark, data_dir, msg.ENERGY)


def parse_json_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip requests as time (UTC), position and base."""
    return _parse(spark, data_dir, msg.TRIPS)


def parse_json_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review messages as the five review fields."""
    return _parse(spark, data_dir, msg.REVIEWS)


def location(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location text of every clinical message."""
    return parse_json_clinical(spark, data_dir).select("partition", "offset", location_text("lat", "lon").alias("location"))


def dead_letter_messages_to(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write every record no scoring job can score, with its raw bytes and why, as the new folder ``out_path``."""
    storage.write_new(spark, msg.dead_letters(all_records(spark, data_dir)), out_path)
    return spark.read.parquet(out_path)


def dead_letter_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the log's unscorable records into a new dead-letter folder and return them."""
    return dead_letter_messages_to(spark, data_dir, storage.fresh_dir(spark, "dead-letters"))


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: records, valid ones, and quarantined ones by reason."""
    return msg.validation_counts(all_records(spark, data_dir))


DEDUPE_REDELIVERED_MESSAGES_SQL = """
SELECT r.key, r.value, r.topic, r.partition, r."offset", timezone('UTC', r."timestamp") AS "timestamp", r.timestampType
FROM broker_records r
WHERE NOT EXISTS (
  SELECT 1 FROM broker_records p
  WHERE p.topic = r.topic AND p.partition = r.partition AND p.offset = r.offset - 1
    AND p.key IS NOT DISTINCT FROM r.key AND p.value IS NOT DISTINCT FROM r.value)
"""


def dedupe_redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log without records that repeat the previous record of their partition."""
    return msg.drop_redeliveries(all_records(spark, data_dir))


def topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per topic (for stream bookkeeping)."""
    return all_records(spark, data_dir).groupBy("topic").agg(F.count(F.lit(1)).alias("n_records"))
