"""Tables keyed by one column: writers append plain Parquet, readers take each key's latest row.

A write adds its rows with an ordering value, such as the record's broker time, partition
and offset.  Reading is one aggregation that keeps, per key, the row with the greatest value, so rows
may arrive in any order and repeat without changing the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelane.sources.topics import write_table_batch

ORDER = "_order"


def append_rows(rows: DataFrame, path: str, order: Column, batch_id: int = 0, run: str | None = None) -> None:
    """Add ``rows`` to the table at ``path``; a batch that the same run repeats is written once."""
    write_table_batch(rows.withColumn(ORDER, order), path, batch_id, run)


def latest_rows(rows: DataFrame, key: str, columns: Sequence[str], order: str = ORDER) -> DataFrame:
    """One row per key: the ``columns`` of the row with the greatest ``order``; map-side aggregation keeps hot keys cheap."""
    return rows.groupBy(key).agg(F.max_by(F.struct(*[c for c in columns if c != key]), order).alias("_row")).select(
        *[F.col(c) if c == key else F.col(f"_row.{c}").alias(c) for c in columns]
    )


def read_table(spark: SparkSession, path: str, key: str, columns: Sequence[str]) -> DataFrame:
    return latest_rows(spark.read.parquet(path), key, columns)
