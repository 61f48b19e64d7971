"""Product, site and drift reports on rows made up for the tests."""

import datetime
import math

from pyspark.sql import functions as F

from scorelane.plans import drift, energy, reviews


class Constant:
    """Stands in for a trained model: predicts 2.5 everywhere."""

    def transform(self, rows):
        return rows.withColumn("prediction", F.lit(2.5))


def test_products(spark):
    rows = [("A_1", 5.0, 1.0, 1.0), ("A_1", 5.0, 1.0, 1.0), ("A_2_x", math.nan, 0.0, 1.0), ("A_3", 2.0, None, 0.0), ("B", None, None, 0.0)]
    got = reviews.summarise_products(spark.createDataFrame(rows, "_id string, overall double, label double, prediction double")).collect()
    assert sorted(map(tuple, got)) == [("A", 3, 3.5, 2 / 3, 2, 1), ("B", 1, None, 0.0, 0, 0)]


def test_site_months(spark, scratch):
    rows = [
        ("01-02-24", 1.0, 2.0, 3.0, 4.0), ("01-02-24", 1.0, 2.0, 3.0, 4.0), ("29/02/24", 1.0, 2.0, 3.0, None), ("03-02-24", 1.0, 2.0, math.nan, math.nan),
        ("03-02-24", 1.0, 2.0, None, 1.0), ("01-03-24", 1.0, 2.0, 1.0, None),
        ("31-02-24", 1.0, 2.0, 3.0, 4.0), ("01-02/24", 1.0, 2.0, 3.0, 4.0), (None, 1.0, 2.0, 3.0, 4.0), ("01-02-24", math.nan, 2.0, 3.0, 4.0),
    ]
    table = spark.createDataFrame(rows, "Date string, lat double, lon double, Energy_restante double, Energy_consomme double")
    got = sorted(map(tuple, energy.site_months(spark, table, Constant(), scratch).collect()))
    assert got == [(1.0, 2.0, datetime.date(2024, 2, 1), 4, 1, 1, 5.0, 2.5), (1.0, 2.0, datetime.date(2024, 3, 1), 1, 1, 0, 0.0, 2.5)]
    assert spark.read.parquet(f"{scratch}/set_aside").count() == 4


def test_drift(spark):
    train = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (4.0, 5.0)], "a double, b double")
    live = spark.createDataFrame([("x", 1.0, 6.0), ("x", 2.5, 7.0), ("y", 4.0, 5.0)], "topic string, a double, b double")
    got = {(r["topic"], r["feature"]): tuple(r)[2:] for r in drift.score_drift(train, live, ["a", "b"]).collect()}
    assert got == {
        ("x", "a"): (4, 2, 2.5, 1.75, 0.5), ("x", "b"): (4, 2, 5.0, 6.5, 1.0),
        ("y", "a"): (4, 1, 2.5, 4.0, 0.75), ("y", "b"): (4, 1, 5.0, 5.0, 0.0),
    }
    assert drift.score_drift(train, live.limit(0), ["a", "b"]).count() == 0
