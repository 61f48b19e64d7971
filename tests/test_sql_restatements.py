"""Queries with a SQL restatement give the same rows as DuckDB over the same tables."""

import glob
import math
import os

import duckdb
import pytest

from scorelane.plans import clinical, energy, messages, trips


@pytest.fixture(scope="module")
def duck(small):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in glob.glob(f"{small}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


CASES = [
    (clinical.drop_sentinel, clinical.DROP_SENTINEL_SQL),
    (clinical.cast_column, clinical.CAST_COLUMN_SQL),
    (clinical.binarize_label, clinical.BINARIZE_LABEL_SQL),
    (clinical.clean_clinical_records, clinical.CLEAN_CLINICAL_RECORDS_SQL),
    (clinical.keyed_split, clinical.KEYED_SPLIT_SQL),
    (clinical.assemble, clinical.ASSEMBLE_SQL),
    (clinical.index_label, clinical.INDEX_LABEL_SQL),
    (energy.preview, energy.PREVIEW_SQL),
    (trips.conform, trips.CONFORM_SQL),
    (messages.read_topic, messages.READ_TOPIC_SQL),
    (messages.dedupe_redelivered_messages, messages.DEDUPE_REDELIVERED_MESSAGES_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, small, duck, query, sql):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = sorted((tuple(_norm(x) for x in r) for r in query(spark, small).collect()), key=repr)
    want = sorted((tuple(_norm(x) for x in r) for r in duck.execute(sql).fetchall()), key=repr)
    assert len(got) == len(want)
    assert got == want


def test_scans_read_only_needed_columns(spark, small):
    plan = messages.validate_messages(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:binary,topic:string>" in plan
    plan = clinical.drop_sentinel(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(bnuc), Not(EqualTo(bnuc,?))]" in plan
