"""Message parsing, quarantine and redelivery rules against a brute-force restatement."""

import math
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from scorelane.operators import messages as msg
from scorelane.plans import messages as plans
from tests.brute_force_messages import SPECS, parse_value, status


def _records(data_dir):
    return pq.read_table(f"{data_dir}/broker_records.parquet").to_pylist()


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    if isinstance(a, datetime) and isinstance(b, datetime):
        return a.astimezone(timezone.utc) == b.astimezone(timezone.utc)
    return a == b


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize(
    "query, topic",
    [("parse_json_clinical", "tumour_screening"), ("parse_json_screening", "tumour_screening_mlp"),
     ("parse_json_energy", "energy_live"), ("parse_json_trips", "trip_requests"), ("parse_json_reviews", "review_feed")],
)
def test_parse_json_matches_brute_force(spark, request, which, query, topic):
    data_dir = request.getfixturevalue(which)
    spec = SPECS[topic]
    got = {(r["partition"], r["offset"]): r.asDict() for r in getattr(plans, query)(spark, data_dir).collect()}
    recs = [r for r in _records(data_dir) if r["topic"] == topic]
    assert len(got) == len(recs)
    for r in recs:
        want = parse_value(r["value"], spec)
        row = got[(r["partition"], r["offset"])]
        for f, v in want.items():
            assert _same(row[f], v), (r["offset"], f, row[f], v, r["value"])


@pytest.mark.parametrize("which", ["small", "odd"])
def test_dead_letters_and_counts_match_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    expected = {}
    for r in _records(data_dir):
        spec = SPECS.get(r["topic"])
        ok, reason = status(parse_value(r["value"], spec), spec)
        if not ok:
            expected[(r["topic"], r["partition"], r["offset"])] = reason
    dead = plans.dead_letter_messages(spark, data_dir).collect()
    assert {(d["topic"], d["partition"], d["offset"]): d["reason"] for d in dead} == expected
    counts = {r["topic"]: r.asDict() for r in plans.validate_messages(spark, data_dir).collect()}
    total = 0
    for topic, c in counts.items():
        assert c["n_valid"] + c["n_no_fields"] + c["n_bad_field"] == c["n_records"]
        assert c["n_no_fields"] == sum(1 for k, v in expected.items() if k[0] == topic and v == "no_fields")
        total += c["n_records"]
    assert total == len(_records(data_dir))


def _brute_dedupe(rows):
    index = {(r["topic"], r["partition"], r["offset"]): r for r in rows}
    keep = []
    for r in rows:
        p = index.get((r["topic"], r["partition"], r["offset"] - 1))
        if p is not None and p["key"] == r["key"] and p["value"] == r["value"]:
            continue
        keep.append((r["topic"], r["partition"], r["offset"]))
    return sorted(keep)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_dedupe_matches_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = sorted(tuple(r) for r in plans.dedupe_redelivered_messages(spark, data_dir).select("topic", "partition", "offset").collect())
    assert got == _brute_dedupe(_records(data_dir))


def test_dedupe_across_block_boundaries(spark):
    # Made-up records: equal neighbours straddle block edges of a 4-offset block.
    rows = []
    for off in range(0, 14):
        payload = b"x" if off in (3, 4, 5, 8) else bytes([off])
        key = None if off % 2 else b"k"
        if off in (3, 4, 5):
            key = b"k"
        rows.append((key, payload, "t", 0, off, datetime(2024, 1, 1), 0))
    rows.append((None, b"x", "t", 1, 7, datetime(2024, 1, 1), 0))
    rows.append((None, b"x", "t", 1, 8, datetime(2024, 1, 1), 0))
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")
    got = sorted(tuple(r) for r in msg.drop_redeliveries(df, block=4).select("topic", "partition", "offset").collect())
    want = _brute_dedupe([dict(zip(["key", "value", "topic", "partition", "offset"], r[:5])) for r in rows])
    assert got == want
    assert ("t", 0, 4) not in got and ("t", 0, 5) not in got and ("t", 1, 8) not in got


def test_json_parsed_once_per_record(spark, small):
    counts = plans.validate_messages(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert counts.count("from_json") == len(msg.ALL_TOPICS)
    dead = msg.dead_letters(plans.all_records(spark, small))._jdf.queryExecution().executedPlan().toString()
    assert dead.count("from_json") == len(msg.ALL_TOPICS)


def test_read_topic_and_decode(spark, small):
    trips = plans.read_topic(spark, small).collect()
    assert trips and all(r["topic"] == "trip_requests" for r in trips)
    decoded = {(r["topic"], r["partition"], r["offset"]): r["json"] for r in plans.decode_payload_rows(spark, small).collect()}
    for r in _records(small):
        text = decoded[(r["topic"], r["partition"], r["offset"])]
        if r["value"] is None:
            assert text is None
        else:
            try:
                assert text == r["value"].decode("utf-8")
            except UnicodeDecodeError:
                assert text is not None


def test_location_of_clinical_messages(spark, small):
    parsed = {(r["partition"], r["offset"]): r for r in plans.parse_json_clinical(spark, small).collect()}
    for r in plans.location(spark, small).collect():
        p = parsed[(r["partition"], r["offset"])]
        want = None if p["lat"] is None or p["lon"] is None else f"{p['lat']},{p['lon']}"
        assert r["location"] == want


def test_records_of_unknown_topics_are_counted(spark):
    # Made-up records of topics that no scoring job reads.
    rows = [(b'{"a": 1}', "other", 0, 0), (None, "other", 0, 1), (b"{}", None, 0, 0)]
    df = spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint")
    got = {tuple(r) for r in msg.validation_counts(df).collect()}
    assert got == {("other", 2, 0, 2, 0), (None, 1, 0, 1, 0)}
