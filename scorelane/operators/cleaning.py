"""Cleaning and recoding of raw records.

Each step is one projection or filter, so Catalyst collapses a chain of them
into a single stage and pushes the filters towards the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelane import schemas
from scorelane.functions.text import parse_decimal


def drop_sentinel(df: DataFrame, cols: Iterable[str] = ("bnuc",), token: str = "?") -> DataFrame:
    """Drop rows whose column is null or whose text equals the missing-value token.

    The comparison is on text, so it also works when a reader inferred the
    column as a number (then no row holds the token and only nulls go).
    """
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & (F.col(c).cast("string") != F.lit(token))
    return df.filter(cond)


def cast_column(df: DataFrame, col: str, dtype: str = "double") -> DataFrame:
    """Cast one column in place; unparsable text becomes null, never an error.

    Text going to a number is read as a decimal numeral after stripping white
    space; other casts use ``try_cast``.
    """
    target = T._parse_datatype_string(dtype)
    source = df.schema[col].dataType
    if isinstance(source, T.StringType) and isinstance(target, T.NumericType):
        expr = parse_decimal(F.col(col)).try_cast(target)
    else:
        expr = F.col(col).try_cast(target)
    return df.withColumn(col, expr)


def binarize_label(df: DataFrame, col: str = "class", negative: int = 2) -> DataFrame:
    """0 for the negative code, 1 for anything else (null and unknown codes too)."""
    return df.withColumn(col, F.when(F.col(col) == F.lit(negative), F.lit(0)).otherwise(F.lit(1)))


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.drop(*cols)


def cast_all(df: DataFrame, dtype: str = "double", keep: Iterable[str] = ()) -> DataFrame:
    """Cast every column (except ``keep``) in one projection, names and order kept."""
    keep = set(keep)
    return df.select(*[F.col(c) if c in keep else F.col(c).try_cast(dtype).alias(c) for c in df.columns])


def select_features(df: DataFrame, include: Iterable[str] | None = None, exclude: Iterable[str] = ()) -> list[str]:
    """Ordered feature names: the ``include`` list, or every column not excluded."""
    if include is not None:
        names = list(include)
        missing = [c for c in names if c not in df.columns]
        if missing:
            raise ValueError(f"feature columns missing from input: {missing}")
        return names
    ex = set(exclude)
    return [c for c in df.columns if c not in ex]


def flatten(df: DataFrame, col: str, keep: Iterable[str] = ()) -> DataFrame:
    """Lift a struct's fields to top-level columns, keeping only ``keep`` beside them."""
    return df.select(*keep, f"{col}.*")


def clean_clinical(df: DataFrame) -> DataFrame:
    """Training form of clinical records.

    Drops rows whose nucleus score is null or ``?``, reads it as a decimal
    numeral, recodes the diagnosis (0.0 for code 2, 1.0 otherwise) and makes
    the nine scores and the label doubles.  ``id`` is kept as a bigint.
    """
    df = drop_sentinel(df, ["bnuc"], "?")
    cols = [F.col("id").cast("bigint").alias("id")]
    for c in schemas.CLINICAL_FEATURES:
        if c == "bnuc":
            cols.append(parse_decimal(F.col(c)).alias(c))
        else:
            cols.append(F.col(c).try_cast("double").alias(c))
    cols.append(F.when(F.col("class") == 2, F.lit(0.0)).otherwise(F.lit(1.0)).alias("class"))
    return df.select(*cols)


def valid_numbers(cols: Iterable[str]):
    """True when every column is non-null and not NaN."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return cond


def usable_clinical(raw: DataFrame) -> DataFrame:
    """Cleaned clinical rows fit for training and scoring.

    Rows whose raw diagnosis is null, or with a null or NaN score, are left
    out; repeats are kept.
    """
    labelled = raw.filter(F.col("class").isNotNull())
    return clean_clinical(labelled).filter(valid_numbers(schemas.CLINICAL_FEATURES))
