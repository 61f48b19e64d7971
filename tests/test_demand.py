"""Trip demand against plain counts over the whole log, however its records arrive."""

from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from scorelane import schemas
from scorelane.models import inspect
from scorelane.operators import messages as msg
from scorelane.plans import messages as plans
from scorelane.plans import trips
from scorelane.sources import topics
from scorelane.streaming import demand

CENTRES = [[40.0, -74.0], [41.0, -73.0]]


def message(hour, lat=40.0, lon=-74.0, minute=5):
    return f'{{"dt":"2024-03-01T{hour:02d}:{minute:02d}:00Z","lat":{lat},"lon":{lon}}}'


def counts(rows):
    return {(r["hour"].astimezone(timezone.utc).hour, r["cluster"]): r["n_requests"] for r in rows.collect()}


def test_late_and_redelivered_requests(spark, scratch):
    # Made-up requests; offsets 2, 5, 6 and 9 repeat the record before them, and offset 7 says the same again later.
    values = [message(8), message(9), message(9), message(9, 41.2, -73), message(3), message(3), message(3), message(9), "{}", "{}", message(8, lat="NaN"), None]
    rows = [(None, None if v is None else v.encode(), "trip_requests", 0, i, datetime(2024, 3, 1), 0) for i, v in enumerate(values)]
    wanted = {(8, 0): 1, (9, 0): 2, (9, 1): 1, (3, 0): 1}
    log, out, checkpoint = f"{scratch}/log", f"{scratch}/out", f"{scratch}/checkpoint"
    # Redelivered records arrive in other files than what they repeat, before or after it, with a restart between.
    for part in ([2, 6, 9], [0, 1, 5, 8, 11], [], [3, 4, 7, 10]):
        spark.createDataFrame([rows[i] for i in part], schemas.BROKER_RECORD).coalesce(1).write.mode("append").parquet(log)
        demand.start_demand_stream(spark, topics.TopicSource("trip_requests", path=log), CENTRES, out, checkpoint).awaitTermination()
    assert counts(demand.read_requests(spark, out)) == wanted


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])
def test_demand_equals_counts_over_the_log(spark, small, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = demand.stream_trip_demand(spark, small)
        rows = found.withColumn("second", F.unix_seconds("hour")).collect()
        requests = msg.parse_topic(msg.drop_redeliveries(plans.read_topic(spark, small)), msg.TRIPS).select(F.unix_seconds("dt").alias("s"), "lat", "lon").collect()
        past = spark.read.parquet(f"{small}/trip_points.parquet").select(F.unix_seconds("dt").alias("s"), "lat", "lon").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    places = [(j, *c) for j, c in enumerate(inspect.kmeans_centres(trips.kmeans_model(spark, small, trips.STREAM_K)))]
    assert {(r["cluster"], r["lat"], r["lon"]) for r in rows} <= set(places)
    nearest = lambda r: min(places, key=lambda p: ((r["lat"] - p[1]) ** 2 + (r["lon"] - p[2]) ** 2, p[0]))[0]
    usable = lambda rows: [r for r in rows if None not in tuple(r) and r["lat"] == r["lat"] and r["lon"] == r["lon"]]
    wanted = Counter((r["s"] // 3600 * 3600, nearest(r)) for r in usable(requests))
    assert {(r["second"], r["cluster"]): r["n_requests"] for r in rows} == wanted
    usual, days = Counter((r["s"] // 3600 % 24, nearest(r)) for r in usable(past)), len({r["s"] // 86400 for r in usable(past)})
    assert [r["usual"] for r in rows] == pytest.approx([usual[r["second"] // 3600 % 24, r["cluster"]] / days for r in rows])
