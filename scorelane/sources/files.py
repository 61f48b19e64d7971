"""CSV and JSON readers, typed views, previews and caching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelane.functions.messages import parse_json


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header line; column types inferred from the whole file.

    Inference costs an extra pass over the data; prefer ``read_csv_typed``
    where the schema is known.  A column holding any non-numeric text (such
    as '?') is inferred as a string.
    """
    return spark.read.csv(path, header=True, inferSchema=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, header: bool = False) -> DataFrame:
    """CSV bound by position to a declared schema: no inference pass.

    A cell that does not parse as its type is null, missing trailing cells are
    null and extra cells are dropped; no row is lost.
    """
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON lines read against a fixed schema by the rules of ``parse_json``: unknown keys ignored, mistyped values null.

    Blank lines are skipped; a line that is not one JSON object gives a row of nulls.
    """
    lines = spark.read.text(path).filter(F.trim("value") != "")
    return lines.select(parse_json(F.col("value"), schema).alias("_row")).select("_row.*")


_WIDENING = {
    T.ByteType: (T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType),
    T.ShortType: (T.IntegerType, T.LongType, T.FloatType, T.DoubleType),
    T.IntegerType: (T.LongType, T.DoubleType),
    T.LongType: (),
    T.FloatType: (T.DoubleType,),
    T.DateType: (T.TimestampType, T.TimestampNTZType),
    T.TimestampNTZType: (T.TimestampType,),
    T.TimestampType: (),
    T.NullType: (T.DataType,),
}


# Decimal digits needed to hold every value of an integer type.
_INTEGER_DIGITS = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 20}


def _widens(src: T.DataType, dst: T.DataType) -> bool:
    if src == dst:
        return True
    if isinstance(dst, T.DecimalType):
        if isinstance(src, T.DecimalType):
            return dst.scale >= src.scale and dst.precision - dst.scale >= src.precision - src.scale
        digits = _INTEGER_DIGITS.get(type(src))
        return digits is not None and dst.precision - dst.scale >= digits
    return any(isinstance(dst, t) for t in _WIDENING.get(type(src), ()))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """A typed view: the schema's fields in its order, failing early on a mismatch.

    Each field must exist (matched by name) and have its type or one that
    widens to it without loss; otherwise ``ValueError`` names the field.  No
    row is filtered and no value changes; a timestamp stays a timestamp.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    for f in schema.fields:
        if f.name not in present:
            raise ValueError(f"field '{f.name}' is missing; input has {sorted(present)}")
        if not _widens(present[f.name], f.dataType):
            raise ValueError(
                f"field '{f.name}' has type {present[f.name].simpleString()}, "
                f"which does not widen to {f.dataType.simpleString()}"
            )
    return df.select(
        *[
            F.col(f.name) if present[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a fixed order (ascending, nulls first).

    Planned as a top-k (TakeOrderedAndProject): no full sort of the input.
    """
    cols = list(order_by) if order_by is not None else df.columns
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)


def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Keep a DataFrame for repeated passes (e.g. an iterative fit); call unpersist() after."""
    return df.persist(level)
