"""Near-duplicate classes against all-pairs comparison of shingle sets."""

import itertools
import re

import pytest

from scorelane.llm.components import connected_components
from scorelane.llm.near_duplicates import near_duplicates


def brute_force(rows, k, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j : j + k]) for j in range(len(words) - k + 1)} or ({tuple(words)} if words else set())
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
            x, y = sorted((root(a), root(b)))
            label[y] = x
    return {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}


def found(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in df.collect()}


def made_up_rows():
    # Invented texts: a chain of edits, small sets, copies, blanks, case and unusual white space.
    base = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(base[: 300 - 12 * i])) for i in range(12)]
    rows += [(100 + i, " ".join("x" if j == 40 * i else w for j, w in enumerate(base))) for i in range(7)]
    rows += [(200 + i, " ".join(f"s{j}" for j in range(i))) for i in range(16)]
    rows += [(300, None), (301, ""), (302, " \t\n"), (303, "One two"), (304, "one TWO"), (305, "one two"), (306, "É a b c"), (307, "é a b c")]
    rows += [(400 + i, "same text again and again and again") for i in range(5)]
    rows += [(500, " ".join(f"long{i}" for i in range(60_000))), (501, " ".join(f"long{i}" for i in range(58_000)))]
    return rows


@pytest.mark.parametrize(("k", "percent"), [(3, 85), (5, 80)])
def test_small_rows(spark, k, percent):
    rows = made_up_rows()
    df = spark.createDataFrame([(i, t, "extra", i) for i, t in rows], "doc_id long, text string, component_id string, n int")
    assert found(near_duplicates(df, k, percent)) == brute_force(rows, k, percent)


def test_table(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    assert found(near_duplicates(docs, 3, 85)) == brute_force(rows, 3, 85)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_long_path_is_one_component(spark):
    edges = spark.range(1, 500).selectExpr("id as a", "id + 1 as b")
    got = connected_components(spark, edges.union(spark.createDataFrame([(900, 901), (901, 900), (7, 7)], "a long, b long")))
    assert {tuple(r) for r in got.collect()} == {(i, 1) for i in range(1, 501)} | {(900, 900), (901, 900)}
