"""Message topics: parsing, validity, dead letters and redelivery de-duplication.

Every topic carries flat JSON objects of one fixed shape.  A ``TopicSpec``
names the topic, its schema and the fields a scoring job needs.  Parsing is
one ``from_json`` per record; validity and the dead-letter reason are read
from the parsed struct, so the JSON behind a record is parsed once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelane import schemas
from scorelane.functions.messages import decode_payload, parse_json

NO_FIELDS = "no_fields"
BAD_FIELD = "bad_field"
DEAD_LETTER_COLUMNS = ["topic", "partition", "offset", "key", "value", "reason"]


@dataclass(frozen=True)
class TopicSpec:
    topic: str
    schema: T.StructType
    required: tuple[str, ...]

    @property
    def fields(self) -> list[str]:
        return self.schema.fieldNames()


CLINICAL = TopicSpec("tumour_screening", schemas.CLINICAL_MESSAGE, tuple(schemas.CLINICAL_FEATURES))
SCREENING = TopicSpec("tumour_screening_mlp", schemas.SCREENING_MESSAGE, tuple(schemas.CLINICAL_FEATURES))
ENERGY = TopicSpec("energy_live", schemas.ENERGY, tuple(schemas.ENERGY_FEATURES))
TRIPS = TopicSpec("trip_requests", schemas.TRIP_MESSAGE, tuple(schemas.TRIP_FEATURES))
REVIEWS = TopicSpec("review_feed", schemas.REVIEW, ("_id",))
ALL_TOPICS = (CLINICAL, SCREENING, ENERGY, TRIPS, REVIEWS)

# Trip times arrive as 'yyyy-MM-ddTHH:mm:ssZ' or as 'yyyy-MM-dd HH:mm:ss' with no zone;
# both mean UTC.
_ISO_UTC = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
_PLAIN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def utc_time_text(c: Column) -> Column:
    """Trip time text to a timestamp read as UTC, whatever the session zone.

    The zone offset is written into the text before parsing, so the session
    zone plays no part.  Any other text, or an impossible date, gives null.
    """
    wall = (
        F.when(c.rlike(_ISO_UTC), F.concat(F.substring(c, 1, 10), F.lit(" "), F.substring(c, 12, 8)))
        .when(c.rlike(_PLAIN), c)
    )
    return F.try_to_timestamp(F.concat(wall, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss xx"))


def _typed_fields(spec: TopicSpec, parsed: Column) -> list[Column]:
    """The output columns of a topic's parsed struct, in schema order."""
    out = []
    for f in spec.schema.fields:
        c = parsed.getField(f.name)
        if spec is TRIPS and f.name == "dt":
            c = utc_time_text(c)
        out.append(c.alias(f.name))
    return out


def _is_valid(spec: TopicSpec, fields: dict[str, Column]) -> Column:
    cond = F.lit(True)
    for name in spec.required:
        c = fields[name]
        cond = cond & c.isNotNull()
        if isinstance(spec.schema[name].dataType, (T.DoubleType, T.FloatType)):
            cond = cond & ~F.isnan(c)
    return cond


def _all_null(fields: dict[str, Column]) -> Column:
    cond = F.lit(True)
    for c in fields.values():
        cond = cond & c.isNull()
    return cond


def parse_topic(records: DataFrame, spec: TopicSpec, keep: list[str] | None = None, value_col: str = "value") -> DataFrame:
    """Decode and parse one topic's payloads into the topic's fixed columns.

    ``keep`` columns of the record (e.g. partition, offset) come first.  Rows
    are not filtered; see ``with_validity`` for the scoring check.
    """
    keep = list(keep or [])
    parsed = records.select(*keep, parse_json(decode_payload(value_col), spec.schema).alias("_m"))
    return parsed.select(*keep, *_typed_fields(spec, F.col("_m")))


def _validity(spec: TopicSpec, fields: dict[str, Column]) -> tuple[Column, Column]:
    """(valid, reason) for one message's fields."""
    valid = _is_valid(spec, fields)
    reason = F.when(valid, F.lit(None).cast("string")).when(_all_null(fields), F.lit(NO_FIELDS)).otherwise(F.lit(BAD_FIELD))
    return valid, reason


def with_validity(parsed: DataFrame, spec: TopicSpec, valid_col: str = "_valid", reason_col: str = "_reason") -> DataFrame:
    """Add whether a parsed message can be scored and, if not, why.

    Invalid when a required field is null or NaN.  The reason is 'no_fields'
    when every parsed field is null (null payload, broken JSON, not an object,
    invalid UTF-8, ``{}``), else 'bad_field'.
    """
    valid, reason = _validity(spec, {name: F.col(name) for name in spec.fields})
    return parsed.withColumn(valid_col, valid).withColumn(reason_col, reason)


def _status(spec: TopicSpec, parsed: Column) -> Column:
    """struct(valid, reason) of one parsed message, evaluated once per record.

    The checks read the parsed struct through a lambda, so however many
    fields they test, the JSON behind it is parsed a single time.
    """

    def check(p: Column) -> Column:
        fields = {
            name: utc_time_text(p.getField(name)) if (spec is TRIPS and name == "dt") else p.getField(name)
            for name in spec.fields
        }
        valid, reason = _validity(spec, fields)
        return F.struct(valid.alias("valid"), reason.alias("reason"))

    return F.transform(F.array(parsed), check).getItem(0)


def classify_records(records: DataFrame, specs=ALL_TOPICS) -> DataFrame:
    """Every record with ``_valid`` and ``_reason``.

    Each record is parsed only against its own topic's schema: the per-topic
    parses sit in CASE branches, so one JSON parse runs per record.  Records
    of topics outside ``specs`` have no known field: invalid, 'no_fields'.
    """
    topic = F.col("topic")
    text = decode_payload("value")
    unknown = F.struct(F.lit(False).alias("valid"), F.lit(NO_FIELDS).alias("reason"))
    status = F.coalesce(*[F.when(topic == s.topic, _status(s, parse_json(text, s.schema))) for s in specs], unknown)
    # A one-element inline makes the status generated columns: a later filter on them
    # (such as the quarantine filter) cannot be pushed below and re-run the parse.
    staged = records.select(*records.columns, F.inline(F.array(status)))
    return staged.withColumnRenamed("valid", "_valid").withColumnRenamed("reason", "_reason")


def dead_letters(records: DataFrame, specs=ALL_TOPICS) -> DataFrame:
    """The records that no scoring job can score, with their raw bytes and a reason."""
    dead = classify_records(records, specs).filter(~F.col("_valid")).withColumnRenamed("_reason", "reason")
    return dead.select(*DEAD_LETTER_COLUMNS)


def validation_counts(records: DataFrame, specs=ALL_TOPICS) -> DataFrame:
    """Per topic: all records, valid ones, and quarantined ones by reason."""
    c = classify_records(records, specs)
    return c.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("_valid"), 1)).alias("n_valid"),
        F.count(F.when(F.col("_reason") == NO_FIELDS, 1)).alias("n_no_fields"),
        F.count(F.when(F.col("_reason") == BAD_FIELD, 1)).alias("n_bad_field"),
    )


# Offsets per block for redelivery checks: each block is sorted in one task.
REDELIVERY_BLOCK = 1 << 16


def drop_redeliveries(records: DataFrame, block: int = REDELIVERY_BLOCK) -> DataFrame:
    """Drop records equal (key and value, null equal to null) to the record at offset - 1.

    A run of equal adjacent records keeps its first; equal records that are
    not adjacent are all kept.

    The log is cut into blocks of ``block`` consecutive offsets per topic
    partition, so a partition holding most of the data still spreads over
    many tasks.  The last record of each block is copied into the next block,
    so the first record of a block also sees its predecessor.  One scan, one shuffle.
    """
    cols = records.columns
    # Integer division: exact for any 64-bit offset (offsets are never negative).
    blk = F.expr(f"`offset` div {int(block)}")
    last = F.pmod(F.col("offset"), F.lit(block)) == block - 1
    copies = F.when(last, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    staged = records.withColumn("_copy", F.explode(copies)).withColumn("_blk", blk + F.col("_copy").cast("int"))
    w = Window.partitionBy("topic", "partition", "_blk").orderBy("offset")
    prev_offset = F.lag("offset").over(w)
    prev_key = F.lag("key").over(w)
    prev_value = F.lag("value").over(w)
    redelivered = (
        (prev_offset == F.col("offset") - 1)
        & F.col("key").eqNullSafe(prev_key)
        & F.col("value").eqNullSafe(prev_value)
    )
    flagged = staged.withColumn("_redelivered", F.coalesce(redelivered, F.lit(False)))
    return flagged.filter(~F.col("_copy") & ~F.col("_redelivered")).select(*cols)
