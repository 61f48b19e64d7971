"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelane.llm.tables import saved

#: Rows of one group that a task numbers, about; a larger group is numbered in parts.
ROWS_AT_ONCE = 100_000


def numbered(df: DataFrame, group: str, ids: list[str], name: str) -> DataFrame:
    """Add ``name``: numbers 0, 1, 2, ... within each value of ``group``.

    ``ids`` identify a row; their hash cuts every group into parts, which are numbered on their own and
    follow each other by their counts.  ``df`` is read twice, so it should be a stored table.
    """
    parts = max(64, df.count() // ROWS_AT_ONCE)
    df = df.withColumn("_part", F.pmod(F.xxhash64(*ids), F.lit(parts)))
    counts = df.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_of")).agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("_group", "_of", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*ids))
    df = df.withColumn("_own", own).join(counts, (F.col(group) == F.col("_group")) & (F.col("_part") == F.col("_of")))
    return df.withColumn(name, F.col("_before") + F.col("_own") - 1).drop("_part", "_own", "_group", "_of", "_before")


def in_order(df: DataFrame, order: list, name: str) -> DataFrame:
    """Add ``name``: the row's place in the whole table's ``order``, from 0, as a stored table.

    One range-partitioned sort; a value with very many rows is cut into parts if further columns of ``order`` tell
    its rows apart.  Each part then adds the number of rows in earlier parts.
    """
    placed = saved(df.sparkSession, df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("_id", 33)
    counts = placed.groupBy(part.alias("_of")).agg(F.count("*").alias("_n"))
    earlier = Window.orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("_of", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))  # a row per part of the sort
    place = F.col("_before") + F.col("_id").bitwiseAND((1 << 33) - 1)
    return placed.join(F.broadcast(counts), part == F.col("_of")).withColumn(name, place).drop("_id", "_of", "_before")
