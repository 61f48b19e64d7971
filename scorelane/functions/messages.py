"""Message decoding, parsing, enrichment and encoding.

These are the per-row steps of every scoring job: bytes to text, text to a
fixed set of fields, then the published JSON.  All are built-in Spark
expressions, so they run inside generated code on batch and streaming plans.
"""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# JSON options shared by parsing and encoding.  Non-numeric numbers (bare NaN)
# are accepted when parsing, as the message producers emit them.
PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}
_END = "_end_of_message"
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
ENCODE_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'", "timeZone": "UTC", "ignoreNullFields": "true"}


def decode_payload(c: Column | str = "value") -> Column:
    """Message bytes as UTF-8 text; null stays null, nothing is trimmed."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("string")


def parse_json(text: Column, schema: T.StructType) -> Column:
    """Parse one JSON object per row against a fixed schema.

    Keys match exactly; unknown keys are ignored; a missing key or a value of
    the wrong JSON type makes only that field null (a quoted "5.0" or "NaN" for a
    double, true or an object for a text).  A number in a text field keeps its
    text as written.  Null text, text that is not valid UTF-8, broken JSON, JSON
    that is not one object, and anything after the object give null.

    The text is parsed once, as the first of two objects in an array; it is
    whole only if exactly the second one follows it.  Spark's reader turns any
    value into text and quoted "NaN" into a number, so a message in which that
    may have happened is read a second time, for the types of its own keys.
    """
    message = F.concat(F.lit("["), F.when(F.is_valid_utf8(text), text), F.lit(f',{{"{_END}":1}}]'))
    wanted = T.ArrayType(T.StructType([*schema.fields, T.StructField(_END, T.IntegerType())]))

    def whole(found: Column) -> Column:
        return F.when((F.size(found) == 2) & (found[1][_END] == 1) & found[0][_END].isNull(), found[0].dropFields(_END))

    def checked(row: Column) -> Column:
        right = F.transform(F.array(_types(text, schema)), lambda types: F.when(types.isNotNull(), _corrected(text, schema, row, types)))
        return F.when(row.isNotNull(), F.coalesce(right[0], row))

    # Each step reads the one before through a lambda, so none is computed twice.
    parsed = F.transform(F.array(F.from_json(message, wanted, PARSE_OPTIONS)), whole)
    return F.transform(parsed, checked)[0]


def _types(text: Column, schema: T.StructType) -> Column:
    """The JSON type of each key, if a text field may hold another type or a number may be quoted; else null.

    Variants know no bare NaN or Infinity; a 0 in its place has the same type.
    """
    texts = "|".join(re.escape(f.name) for f in schema.fields if isinstance(f.dataType, T.StringType))
    unquoted = rf'"(?:{texts})"\s*+:\s*+[^"]|' if texts else ""
    doubtful = text.rlike(unquoted + r"\\u00[2-7]|NaN|INF|Infinity")
    plain = F.regexp_replace(text, r"([:,\[]\s*+)[+-]?(?:NaN|INF|Infinity)(?=\s*+[,}\]])", "$10")
    values = F.try_parse_json(plain).try_cast("map<string,variant>")
    return F.when(doubtful, F.transform_values(values, lambda _, value: F.schema_of_variant(value)))


def _corrected(text: Column, schema: T.StructType, row: Column, types: Column) -> Column:
    """A parsed message, put right where Spark's reader converted values of another JSON type."""

    def as_text(value: Column, name: Column) -> Column:
        # The reader rewrites numbers (13.50 as 13.5), so the text of the equal one under this key is taken.
        number = F.concat(F.lit(r'"\Q'), name, F.lit(r'\E"\s*:\s*(-?[0-9][0-9.eE+-]*)'))
        written = F.filter(F.regexp_extract_all(text, number, 1), lambda n: n.try_cast("double") == value.try_cast("double"))
        return F.when(types[name] == "STRING", value).when(
            types[name].rlike("^(?:BIGINT|DECIMAL|DOUBLE)"), F.coalesce(F.get(written, F.lit(0)), value)
        )

    def as_number(value: Column, name: Column) -> Column:
        return F.when(types[name] != "STRING", value)

    fields = {}
    for kind, correct in ((T.StringType, as_text), (T.DoubleType, as_number)):
        names = [f.name for f in schema.fields if isinstance(f.dataType, kind)]
        if names:
            listed = F.array(*[F.lit(n) for n in names])
            values = F.transform(F.array(*[row[n] for n in names]), lambda v, i: correct(v, F.get(listed, i)))
            fields |= {n: values[i] for i, n in enumerate(names)}
    return F.struct(*[(fields[n] if n in fields else row[n]).alias(n) for n in schema.fieldNames()])


def utc_iso_millis(ts: Column) -> Column:
    """An instant as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC, whatever the session zone.

    Sub-millisecond digits are dropped, not rounded.  Built from the epoch
    microseconds so that no time-zone rule can shift the text.
    """
    micros = F.unix_micros(ts)
    millis = (micros - F.pmod(micros, F.lit(1000))) / 1000
    millis = millis.cast("long")
    day = F.floor(millis / F.lit(86_400_000)).cast("int")
    ms_of_day = F.pmod(millis, F.lit(86_400_000))
    return F.concat(
        F.date_from_unix_date(day).cast("string"),
        F.lit("T"),
        F.format_string(
            "%02d:%02d:%02d.%03d",
            (ms_of_day / 3_600_000).cast("int"),
            (F.pmod(ms_of_day, F.lit(3_600_000)) / 60_000).cast("int"),
            (F.pmod(ms_of_day, F.lit(60_000)) / 1000).cast("int"),
            F.pmod(ms_of_day, F.lit(1000)).cast("int"),
        ),
        F.lit("Z"),
    )


def agent_timestamp(clock: datetime | Column | None = None) -> Column:
    """The processing time as UTC ISO-8601 text with milliseconds.

    Without a clock it is ``current_timestamp()``, which a streaming query
    fixes per micro-batch, so every row of one batch carries the same stamp.
    A datetime (timezone-aware, or naive meaning UTC) or a column may be
    injected instead, for reproducible output.
    """
    if clock is None:
        ts = F.current_timestamp()
    elif isinstance(clock, Column):
        ts = clock
    else:
        if clock.tzinfo is None:
            clock = clock.replace(tzinfo=timezone.utc)
        epoch_us = (clock - _EPOCH) // timedelta(microseconds=1)
        ts = F.timestamp_micros(F.lit(epoch_us))
    return utc_iso_millis(ts)


def location(lat: Column | str = "lat", lon: Column | str = "lon") -> Column:
    """The text ``lat,lon``; null when either side is null.

    Text coordinates are joined as they are; doubles are first written as
    Spark's shortest round-trip decimal text.
    """
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    return F.concat(lat.cast("string"), F.lit(","), lon.cast("string"))


def vector_json(c: Column | str) -> Column:
    """A vector (or array) as the dense JSON shape ``{"type":1,"values":[...]}``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.struct(F.lit(1).cast("tinyint").alias("type"), c.alias("values"))


def encode_json(*cols: Column | str) -> Column:
    """The given columns (default: all) as one JSON object, null fields omitted.

    Timestamps are written in UTC with milliseconds and a ``Z``; doubles as
    numbers that read back to the same value; text escaped as JSON requires.
    """
    fields = [F.col(c) if isinstance(c, str) else c for c in cols] or [F.col("*")]
    return F.to_json(F.struct(*fields), ENCODE_OPTIONS)
