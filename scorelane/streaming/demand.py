"""Trip demand: live requests per pickup cluster and hour, next to the usual number.

The stream counts each micro-batch on its own and appends the counts, so a request adds to the hour
it asks for however late it arrives, and no count is ever closed.  A redelivered record equals the one before it in its
topic partition, which may lie in another micro-batch or arrive after it.  Each batch
therefore also keeps the records at the ends of its runs of offsets; where two ends
meet and are equal, reading takes the redelivered one off again.  What is kept are a few counts and
ends per batch, never the requests.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorelane import storage
from scorelane.models import inspect
from scorelane.operators import cleaning, scoring
from scorelane.operators import messages as msg
from scorelane.plans import trips
from scorelane.plans.messages import log_source
from scorelane.sources import topics

WHEN_WHERE = ["hour", "cluster"]
ENDS = "partition int, offset long, own struct<content:string,hour:timestamp,cluster:int>, before string"


def utc_hour(time: Column) -> Column:
    """The start of a time's UTC hour; the session's time zone plays no part."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / 3600) * 3600)


def _content() -> Column:
    """Key and value of a record; null differs from empty."""
    return F.concat_ws(":", *[F.coalesce(F.md5(c), F.lit("-")) for c in ("key", "value")])


def placed_requests(records: DataFrame, centres: list) -> DataFrame:
    """Every record's partition, offset and content, with the hour and cluster of its request if it is valid."""
    rows = msg.parse_topic(records.withColumn("content", _content()), msg.TRIPS, keep=["partition", "offset", "content"])
    valid = F.col("dt").isNotNull() & cleaning.valid_numbers(trips.FEATURES)
    rows = scoring.assign_clusters(rows, trips.FEATURES, centres, "cluster")
    return rows.select("partition", "offset", F.struct(
        "content", F.when(valid, utc_hour(F.col("dt"))).alias("hour"), F.when(valid, F.col("cluster")).cast("int").alias("cluster")
    ).alias("own"))


def with_predecessors(rows: DataFrame) -> DataFrame:
    """(partition, offset, own, before): each record beside the content of the one before it; either side may be missing."""
    own = F.struct("offset", "own", F.lit(None).cast("string").alias("before"))
    following = F.struct((F.col("offset") + 1).alias("offset"), F.lit(None).cast(rows.schema["own"].dataType).alias("own"), F.col("own.content").alias("before"))
    return meet(rows.select("partition", F.inline(F.array(own, following))))


def meet(ends: DataFrame) -> DataFrame:
    return ends.groupBy("partition", "offset").agg(F.first("own", ignorenulls=True).alias("own"), F.first("before", ignorenulls=True).alias("before"))


def write_counts(rows: DataFrame, path: str, batch_id: int, run: str) -> None:
    """Append one micro-batch: its counts, and the ends of its runs of offsets."""
    rows = with_predecessors(rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        first = F.col("before").isNull() | (F.col("before") != F.col("own.content"))
        counts = rows.where(F.col("own.hour").isNotNull() & first).groupBy("own.hour", "own.cluster").agg(F.count("*").alias("n"))
        topics.write_table_batch(counts, f"{path}/counts", batch_id, run)
        topics.write_table_batch(rows.where(F.col("own").isNull() | F.col("before").isNull()), f"{path}/ends", batch_id, run)
    finally:
        rows.unpersist()


def start_demand_stream(spark: SparkSession, source: topics.TopicSource, centres: list, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Count the requests of a trip topic into the folder ``path``; a restart goes on from ``checkpoint``."""
    records = topics.read_records_stream(spark, source, "earliest", checkpoint)
    run = topics.run_id(spark, checkpoint)
    writer = placed_requests(records, centres).writeStream.foreachBatch(lambda batch, i: write_counts(batch, path, i, run))
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """hour, cluster, n_requests: everything counted so far, redelivered records once."""
    counts = spark.read.schema("hour timestamp, cluster int, n long").parquet(f"{path}/counts").select(*WHEN_WHERE, "n")
    met = meet(spark.read.schema(ENDS).parquet(f"{path}/ends"))
    again = met.where((F.col("own.content") == F.col("before")) & F.col("own.hour").isNotNull())
    counts = counts.unionByName(again.select("own.hour", "own.cluster", F.lit(-1).cast("long").alias("n")))
    return counts.groupBy(*WHEN_WHERE).agg(F.sum("n").alias("n_requests")).where("n_requests > 0")


def usual_demand(pickups: DataFrame, centres: list) -> DataFrame:
    """cluster, hour_of_day (UTC), usual: past pickups per day."""
    rows = pickups.where(F.col("dt").isNotNull() & cleaning.valid_numbers(trips.FEATURES))
    hours = F.floor(F.unix_seconds("dt") / 3600)
    rows = scoring.assign_clusters(rows, trips.FEATURES, centres, "cluster").withColumn("hours", hours)
    rows = rows.groupBy("cluster", "hours").agg(F.count("*").alias("n"))
    days = rows.select(F.floor(F.col("hours") / 24).alias("day")).distinct().agg(F.count("*").alias("days"))
    sums = rows.groupBy("cluster", F.pmod("hours", F.lit(24)).cast("int").alias("hour_of_day")).agg(F.sum("n").alias("n"))
    return sums.crossJoin(F.broadcast(days)).select("cluster", "hour_of_day", (F.col("n") / F.col("days")).alias("usual"))


def demand(spark: SparkSession, path: str, pickups: DataFrame, centres: list) -> DataFrame:
    """hour, cluster, lat, lon, n_requests, usual: live requests beside the usual pickups at that hour of the day."""
    places = spark.createDataFrame([(j, float(a), float(b)) for j, (a, b) in enumerate(centres)], "cluster int, lat double, lon double")
    hour_of_day = F.pmod(F.floor(F.unix_seconds("hour") / 3600), F.lit(24)).cast("int")
    rows = read_requests(spark, path).withColumn("hour_of_day", hour_of_day)
    rows = rows.join(F.broadcast(places), "cluster").join(usual_demand(pickups, centres), ["cluster", "hour_of_day"], "left")
    return rows.select("hour", "cluster", "lat", "lon", "n_requests", F.coalesce("usual", F.lit(0.0)).alias("usual"))


def stream_trip_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the trip topic into hourly counts per pickup cluster, and compare them with the trip history."""
    centres = inspect.kmeans_centres(trips.kmeans_model(spark, data_dir, trips.STREAM_K))
    root = storage.fresh_dir(spark, "trip-demand")
    start_demand_stream(spark, log_source(data_dir, msg.TRIPS.topic), centres, f"{root}/demand", f"{root}/checkpoint").awaitTermination()
    return demand(spark, f"{root}/demand", trips.conform(spark, data_dir), centres)
