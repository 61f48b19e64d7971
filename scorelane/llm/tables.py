"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorelane import storage


def saved(spark: SparkSession, df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` as a new table in the cluster's shared folder and read it back.

    The written table survives lost executors and ends the lineage, so later
    steps never recompute what leads to it.
    """
    path = storage.fresh_dir(spark, kind)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
