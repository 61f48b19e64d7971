"""Feature packing and label indexing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INVALID_HANDLING = ("error", "skip", "keep")


def assembler(cols: Sequence[str], output: str = "features", on_invalid: str = "error") -> VectorAssembler:
    """A VectorAssembler over ``cols`` in list order, unscaled.

    ``on_invalid``: 'error' fails on a null or NaN value, 'skip' leaves the
    row out, 'keep' passes NaN through.
    """
    if on_invalid not in INVALID_HANDLING:
        raise ValueError(f"on_invalid must be one of {INVALID_HANDLING}")
    return VectorAssembler(inputCols=list(cols), outputCol=output, handleInvalid=on_invalid)


def assemble(df: DataFrame, cols: Sequence[str], output: str = "features", on_invalid: str = "error") -> DataFrame:
    """Pack ``cols`` into one vector column."""
    return assembler(cols, output, on_invalid).transform(df)


def index_label(df: DataFrame, col: str, output: str = "label") -> DataFrame:
    """Per distinct value: its count and its frequency index.

    Index 0.0 goes to the most frequent value, ties broken by the value's text
    in ascending order (Spark's StringIndexer order).  Note that when the
    positives are the majority, 1.0 maps to index 0.0 -- which is why the
    trainers use the recoded label directly.
    """
    indexer = StringIndexer(inputCol=col, outputCol=output, stringOrderType="frequencyDesc").fit(df)
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return indexer.transform(counts).select(col, "n", output)
