"""Column functions: decimal parsing, JSON parsing and encoding, UTC stamps, location."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelane.functions.messages import agent_timestamp, encode_json, location, parse_json, utc_iso_millis
from scorelane.functions.text import parse_decimal
from scorelane.operators.messages import utc_time_text


def test_parse_decimal_accepts_numerals_only(spark):
    cases = [(" 5", 5.0), ("5 ", 5.0), ("05", 5.0), ("5.0", 5.0), ("-3", -3.0), ("?", None), ("5,0", None),
             ("x", None), ("n/a", None), ("", None), (None, None), (" ? ", None), ("1e3", None), (".5", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(parse_decimal(F.col("s"))).collect()]
    assert got == [e for _, e in cases]


SCHEMA = T.StructType([T.StructField("a", T.DoubleType()), T.StructField("s", T.StringType()), T.StructField("b", T.DoubleType())])


# Messages made up for the test, some deliberately broken.
@pytest.mark.parametrize(
    "text, expected",
    [
        ('{"a": 5, "s": "x", "b": 1.5}', (5.0, "x", 1.5)),
        ('{"a": "5.0", "s": 13.5, "b": 2}', (None, "13.5", 2.0)),  # quoted number: null; number in text: its text
        ('{"A": 1.0, "s": "y"}', (None, "y", None)),  # keys are case-sensitive
        ('{"a": 1.0, "notes": "long", "s": "z"}', (1.0, "z", None)),  # unknown keys ignored
        ('{"a": 1.0, "s": "t", "b": 3', (None, None, None)),  # truncated
        ("[]", (None, None, None)),
        ("{}", (None, None, None)),
        ("not json", (None, None, None)),
        (None, (None, None, None)),
        ('{"a": 1.0} trailing', (None, None, None)),
        ('{"a": 1.0}{"a": 2.0}', (None, None, None)),
        ('{"a": 1.0},{"a": 2.0}', (None, None, None)),
        ('{"a": 1.0}] x', (None, None, None)),
        ("{'a': 1.0}", (None, None, None)),
        ('{"a": 1.0, "s": true}', (1.0, None, None)),  # other JSON types in a text field
        ('{"a": 1.0, "s": {"k": 1}}', (1.0, None, None)),
        ('{"a": 1.0, "s": [1]}', (1.0, None, None)),
        ('{"a": "NaN", "s": "true", "b": 1}', (None, "true", 1.0)),
        ('{"s": 13.50, "a": 1e-4}', (1e-4, "13.50", None)),
        (' {"s": "-5 [x]", "a": 2}\n', (2.0, "-5 [x]", None)),
        # A nested object under an unknown key has the same keys.
        ('{"notes": {"s": 1}, "s": "48.5"}', (None, "48.5", None)),
        ('{"notes": {"s": true}, "s": "7 rue"}', (None, "7 rue", None)),
        ('{"notes": {"s": "x", "a": 9}, "s": 1.50, "a": 2}', (2.0, "1.50", None)),
        ('{"notes": {"s": "x"}, "s": false}', (None, None, None)),
        ('{"notes": {"a": 1}, "a": "Infinity", "b": 1}', (None, None, 1.0)),
        ('{"notes": {"a": "NaN"}, "a": Infinity}', (float("inf"), None, None)),
        ('{"s": null, "a": 1}', (1.0, None, None)),
        ('{"s": "a \\"s\\": 5, NaN,", "a": 1}', (1.0, 'a "s": 5, NaN,', None)),
        ('{"\\u0073": 1.0, "a": 1}', (1.0, "1.0", None)),
    ],
)
def test_parse_json_field_rules(spark, text, expected):
    df = spark.createDataFrame([(text,)], "v string")
    row = df.select(parse_json(F.col("v"), SCHEMA).alias("p")).select("p.*").collect()[0]
    assert tuple(row) == expected


def test_parse_json_bare_nan_and_invalid_utf8(spark):
    # Made-up payloads: a bare NaN, and bytes that are deliberately not valid UTF-8.
    df = spark.createDataFrame(
        [(bytearray(b'{"a": NaN, "s": "q"}'),), (bytearray(b'{"a": 1.0, "s": "\xff\xfe"}'),)], "v binary"
    )
    rows = df.select(parse_json(F.col("v").cast("string"), SCHEMA).alias("p")).select("p.*").collect()
    assert rows[0]["a"] != rows[0]["a"] and rows[0]["s"] == "q"
    assert tuple(rows[1]) == (None, None, None)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_utc_iso_millis_ignores_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        clock = datetime(2024, 1, 5, 0, 0, 0, 123987, tzinfo=timezone.utc)
        row = spark.range(1).select(agent_timestamp(clock).alias("t")).collect()[0]
        assert row["t"] == "2024-01-05T00:00:00.123Z"
        old = datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=timezone.utc)
        row = spark.range(1).select(agent_timestamp(old).alias("t")).collect()[0]
        assert row["t"] == "1969-12-31T23:59:59.999Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_current_time_stamp_is_constant_per_query(spark):
    rows = spark.range(0, 2000, 1, 8).select(agent_timestamp().alias("t")).distinct().collect()
    assert len(rows) == 1 and rows[0]["t"].endswith("Z") and len(rows[0]["t"]) == 24


def test_location_is_null_when_either_side_is(spark):
    df = spark.createDataFrame([("13.5", "-16.25"), (None, "1"), ("1", None)], "lat string, lon string")
    assert [r[0] for r in df.select(location("lat", "lon")).collect()] == ["13.5,-16.25", None, None]
    d = spark.createDataFrame([(10.5, -20.25)], "lat double, lon double")
    assert d.select(location("lat", "lon")).collect()[0][0] == "10.5,-20.25"


def test_encode_json_omits_nulls_and_keeps_text(spark):
    # A made-up row with quotes, accents, CJK, an emoji and a zero-width space.
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [
            (datetime(2024, 3, 5, 12, 0, 1, 987654, tzinfo=timezone.utc), 1e-4, None, 'a "q"  é 中 😀​'),
            (None, None, None, None),
        ]
        df = spark.createDataFrame(rows, "dt timestamp, lat double, lon double, base string")
        out = [json.loads(r[0]) for r in df.select(encode_json("dt", "lat", "lon", "base")).collect()]
        assert out[0] == {"dt": "2024-03-05T12:00:01.987Z", "lat": 1e-4, "base": rows[0][3]}
        assert out[1] == {}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("zone", ["UTC", "Europe/Paris"])
def test_trip_time_text_reads_utc(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(
            [("2024-01-04T00:31:25Z",), ("2024-01-02 17:52:52",), ("2024-02-30 00:00:00",), ("2024-01-02T17:52:52",),
             ("05-01-24",), (None,)],
            "t string",
        )
        got = [r[0] for r in df.select(F.unix_seconds(utc_time_text(F.col("t")))).collect()]
        assert got[0] == int(datetime(2024, 1, 4, 0, 31, 25, tzinfo=timezone.utc).timestamp())
        assert got[1] == int(datetime(2024, 1, 2, 17, 52, 52, tzinfo=timezone.utc).timestamp())
        assert got[2:] == [None, None, None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_utc_iso_millis_matches_python_on_many_instants(spark):
    import random

    rnd = random.Random(7)
    micros = [rnd.randrange(-10**15, 4 * 10**15) for _ in range(500)]
    df = spark.createDataFrame([(m,) for m in micros], "m long")
    got = [r[0] for r in df.select(utc_iso_millis(F.timestamp_micros("m"))).collect()]
    for m, text in zip(micros, got):
        dt = datetime(1970, 1, 1, tzinfo=timezone.utc) + __import__("datetime").timedelta(microseconds=m)
        assert text == dt.strftime("%Y-%m-%dT%H:%M:%S.") + f"{dt.microsecond // 1000:03d}Z"
