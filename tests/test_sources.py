"""Readers, typed views, encoding round trips and publishing."""

import json
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelane import schemas, storage
from scorelane.plans import clinical, energy, reviews, trips
from scorelane.sources import files, topics


def test_conform_names_the_bad_field(spark):
    df = spark.createDataFrame([(1, 2.0)], "lat int, lon double")
    with pytest.raises(ValueError, match="'dt'"):
        files.conform(df, schemas.TRIP)
    bad = spark.createDataFrame([("x", 1.0, 2.0, "b")], "dt string, lat double, lon double, base string")
    with pytest.raises(ValueError, match="'dt'"):
        files.conform(bad, schemas.TRIP)
    wide = spark.createDataFrame([("b", 1, 2.0, None, 9)], "base string, lat int, lon double, dt timestamp, extra int")
    out = files.conform(wide, schemas.TRIP)
    assert out.columns == ["dt", "lat", "lon", "base"] and out.schema["lat"].dataType == T.DoubleType()


def test_conform_keeps_every_trip_row(spark, small):
    assert trips.conform(spark, small).count() == pq.read_metadata(f"{small}/trip_points.parquet").num_rows


def test_typed_csv_laws(spark, scratch):
    # Made-up rows: a bad number, a short row and a long row.
    storage.write_text(spark, f"{scratch}/e.csv", "01-02-24,10.5,-20.25,8.0,3.25\nx,abc,1,2,3\n02-02-24,1.5\n03-02-24,1,2,3,4,5,6\n")
    rows = files.read_csv_typed(spark, f"{scratch}/e.csv", schemas.ENERGY).collect()
    assert len(rows) == 4
    assert tuple(rows[0]) == ("01-02-24", 10.5, -20.25, 8.0, 3.25)
    assert rows[1]["lat"] is None and rows[1]["lon"] == 1.0
    assert rows[2]["lon"] is None and rows[2]["Energy_consomme"] is None
    assert tuple(rows[3]) == ("03-02-24", 1.0, 2.0, 3.0, 4.0)


def test_json_reader_laws(spark, scratch):
    # Made-up reviews: an unknown key, a mistyped rating, Unicode and odd spaces.
    lines = [
        json.dumps({"_id": "A_1", "overall": 5.0, "summary": "ok", "reviewText": " café 中 \U0001f600​", "label": 1.0, "notes": "x"}),
        json.dumps({"_id": "A_2", "overall": "five", "reviewText": ""}),
    ]
    storage.write_text(spark, f"{scratch}/r.json", "\n".join(lines) + "\n")
    rows = {r["_id"]: r for r in files.read_json(spark, f"{scratch}/r.json", schemas.REVIEW).collect()}
    assert rows["A_1"]["reviewText"] == " café 中 \U0001f600​"
    assert rows["A_2"]["overall"] is None and rows["A_2"]["reviewText"] == "" and rows["A_2"]["summary"] is None


def test_encode_json_round_trips_trips(spark, small):
    values = trips.encode_json_rows(spark, small).collect()
    src = pq.read_table(f"{small}/trip_points.parquet").to_pylist()
    assert len(values) == len(src)
    parsed = sorted((json.dumps(json.loads(v["value"]), sort_keys=True) for v in values))
    want = []
    for r in src:
        o = {}
        if r["dt"] is not None:
            o["dt"] = r["dt"].strftime("%Y-%m-%dT%H:%M:%S.") + f"{r['dt'].microsecond // 1000:03d}Z"
        for k in ("lat", "lon", "base"):
            if r[k] is not None:
                o[k] = r[k]
        want.append(json.dumps(o, sort_keys=True))
    assert parsed == sorted(want)


def test_publish_reviews_reads_back_as_the_table(spark, small, scratch):
    sink = topics.TopicSink(topic="review_feed", kind="files", path=scratch)
    values = reviews.publish_reviews_to(spark, small, sink).collect()
    src = pq.read_table(f"{small}/product_reviews.parquet").to_pylist()
    assert len(values) == len(src)
    back = [json.loads(v["value"]) for v in values]
    norm = lambda d: tuple((k, d.get(k)) for k in ("_id", "overall", "summary", "reviewText", "label"))
    assert sorted(map(repr, map(norm, back))) == sorted(map(repr, map(norm, src)))
    assert all(None not in b.values() for b in back)


def test_random_split_share(spark, small):
    r = clinical.random_split(spark, small).collect()[0]
    assert r["n_train"] + r["n_test"] == r["n_rows"] == clinical.clean_clinical_records(spark, small).count()
    assert abs(r["train_share"] - 0.7) <= 4 * math.sqrt(0.21 / r["n_rows"])


def test_preview_is_first_rows_in_order(spark, odd):
    got = [tuple(r) for r in energy.preview(spark, odd).collect()]
    src = pq.read_table(f"{odd}/energy_readings.parquet").to_pylist()
    key = lambda r: tuple((v is not None, v if v is not None else 0) for v in r)
    want = sorted((tuple(r.values()) for r in src), key=key)[:5]
    assert [key(g) for g in got] == [key(w) for w in want]


def test_keyed_table_keeps_the_latest_row(spark, scratch):
    from scorelane.sources import keyed

    # Made-up versions: key b is rewritten later, and an old version of key a arrives last.
    add = lambda rows, batch: keyed.append_rows(spark.createDataFrame(rows, "k string, v int, o int"), scratch, F.struct("o"), batch, "run")
    add([("a", 1, 1), ("b", 1, 1), ("b", 2, 0), (None, 5, 0)], 0)
    add([("b", None, 5)], 1)
    add([("b", 9, 9)], 1)  # a redone batch adds nothing
    add([("c", 7, 0), ("a", 2, 0)], 2)
    assert {tuple(r) for r in keyed.read_table(spark, scratch, "k", ["k", "v"]).collect()} == {("a", 1), ("b", None), ("c", 7), (None, 5)}


def test_kafka_options_reach_the_consumer():
    src = topics.kafka_source("broker:9092", "tumour_screening", group_id="scorers", max_offsets_per_trigger=10000, min_partitions=64)
    assert src.kind == "kafka" and src.topic == "tumour_screening"
    assert src.options == {
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.group.id": "scorers",
        "maxOffsetsPerTrigger": "10000",
        "minPartitions": "64",
    }
    assert "group.id" not in src.options
    assert topics.kafka_sink("broker:9092", "scored").options == {"kafka.bootstrap.servers": "broker:9092"}


def test_projection_helpers(spark):
    from scorelane.operators import cleaning

    # Made-up rows for the helpers.
    df = spark.createDataFrame([("1", "x", 3, (1.0, "a"))], "a string, b string, c int, s struct<p: double, q: string>")
    out = cleaning.cast_all(df.drop("s"), "double", keep=["b"])
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["double", "string", "double"]
    assert tuple(out.collect()[0]) == (1.0, "x", 3.0)
    assert cleaning.select_features(df, include=["c", "a"]) == ["c", "a"]
    assert cleaning.select_features(df, exclude=["b", "s"]) == ["a", "c"]
    with pytest.raises(ValueError):
        cleaning.select_features(df, include=["zz"])
    assert cleaning.flatten(df, "s", keep=["a"]).columns == ["a", "p", "q"]
    assert cleaning.drop_columns(df, ["b", "s"]).columns == ["a", "c"]
    raw = spark.createDataFrame([(1, "3"), (2, None), (3, "?"), (4, " ?")], "id int, bnuc string")
    assert [r[0] for r in cleaning.drop_sentinel(raw).collect()] == [1, 4]
    numeric = spark.createDataFrame([(1, 3), (2, None)], "id int, bnuc int")
    assert [r[0] for r in cleaning.drop_sentinel(numeric).collect()] == [1]
    coded = spark.createDataFrame([(2,), (4,), (3,), (None,)], "class int")
    assert [r[0] for r in cleaning.binarize_label(coded).collect()] == [0, 1, 1, 1]


def test_widening_rules():
    from scorelane.sources.files import _widens

    assert _widens(T.IntegerType(), T.LongType()) and _widens(T.IntegerType(), T.DoubleType())
    assert not _widens(T.LongType(), T.DoubleType()) and not _widens(T.DoubleType(), T.FloatType())
    assert _widens(T.LongType(), T.DecimalType(20, 0)) and not _widens(T.LongType(), T.DecimalType(19, 0))
    assert _widens(T.DecimalType(10, 2), T.DecimalType(12, 2)) and not _widens(T.DecimalType(10, 2), T.DecimalType(10, 3))
    assert not _widens(T.StringType(), T.TimestampType()) and _widens(T.DateType(), T.TimestampType())


def test_review_batch_reruns_keep_the_table(spark, small, scratch):
    runs = [sorted(map(repr, reviews.batch_score_reviews_to(spark, small, scratch).collect())) for _ in range(2)]
    assert runs[0] == runs[1] and runs[0]
