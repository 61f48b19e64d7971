"""Train/hold-out splits.

``keyed_split`` and ``row_hash_split`` decide a row's side from its own
content and a seed, so the result is the same for any partitioning, ordering
or recomputation, and repeated keys always land on the same side.  They add a
projection only -- no shuffle.  ``random_split`` is Spark's seeded sampler,
offered for parity with jobs that use it; its sides can change with
partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keyed_side(key: Column, seed: int, train_pct: int) -> Column:
    """'train' or 'test' from the first 8 hex digits of md5('<seed>:<key>') modulo 100."""
    h = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string"))), 1, 8)
    bucket = F.pmod(F.conv(h, 16, 10).cast("bigint"), F.lit(100))
    return F.when(bucket < train_pct, F.lit("train")).otherwise(F.lit("test"))


def keyed_split(df: DataFrame, key: str, seed: int = 5043, train_pct: int = 70, side_col: str = "side") -> DataFrame:
    """Tag each row with its side by a seeded hash of ``key``."""
    return df.withColumn(side_col, keyed_side(F.col(key), seed, train_pct))


def row_hash_split(
    df: DataFrame, cols: Sequence[str], seed: int, train_pct: int, side_col: str = "side"
) -> DataFrame:
    """Tag each row with its side by a seeded 64-bit hash of the given columns.

    For keyless tables: equal rows share a side, and the split needs no key.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(100))
    return df.withColumn(side_col, F.when(bucket < train_pct, F.lit("train")).otherwise(F.lit("test")))


def random_side(seed: int, train_share: float) -> Column:
    """'train' or 'test' drawn for each row, in the same scan that reads it."""
    return F.when(F.rand(seed) < train_share, F.lit("train")).otherwise(F.lit("test"))


def random_split(df: DataFrame, weights: Sequence[float] = (0.7, 0.3), seed: int = 5043) -> list[DataFrame]:
    """Spark's seeded, unstratified split into len(weights) parts."""
    return df.randomSplit(list(weights), seed)
