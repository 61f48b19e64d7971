"""Ranked search against a plain scorer of every document for every item."""

import math
import re

import pytest

from scorelane.llm import lexical_search
from scorelane.llm.lexical_search import search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(docs, items, top):
    docs = [(i, words(t)) for i, t in docs]
    n_docs, length = sum(bool(w) for _, w in docs), sum(len(w) for _, w in docs)
    df = {}
    for _, w in docs:
        for t in set(w):
            df[t] = df.get(t, 0) + 1
    out = []
    for item, own in items.items():
        scored = []
        for i, w in docs:
            if w:
                m = 50 + 50 * len(w) * n_docs // length
                weigh = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                score = sum(weigh(t) * (10**9 * w.count(t) // (1000 * w.count(t) + 20 * m)) for t in own & set(w))
                scored.append((-score, i is None, i or 0, i, score))
        out += [(item, rank, i, score) for rank, (*_, i, score) in enumerate(sorted(s for s in scored if s[-1] > 0)[:top], 1)]
    return out


@pytest.fixture(scope="module")
def docs(spark, small):
    rows = [tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").selectExpr("doc_id + 1000", "text").limit(250).collect()]
    rows += [(i, "copied words of the") for i in range(400, 100, -1)]
    rows += [(1, None), (2, ""), (3, "?!"), (None, "the the of copied"), (4, "the İstanbul-Straße STRASSE straße"), (4, "the the"), (4, "the the"), (5, "the " * 40000)]
    return spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, score int, class int")


ITEMS = [(1, "The copied, the COPIED"), (2, None), (3, "zzzz"), (4, "Straße of it"), (5, "of in and"), (5, "copied"), (None, "words"), (6, "the")]


def test_ranks_equal_a_plain_search(spark, docs, monkeypatch):
    items = spark.createDataFrame([(i, t, "x") for i, t in ITEMS], "item_id long, text string, doc_id string")
    wanted = {}
    for i, t in ITEMS:
        wanted[i] = wanted.get(i, set()) | set(words(t))
    wanted = plain_search([(r["doc_id"], r["text"]) for r in docs.collect()], wanted, 20)
    for small_blocks in (False, True):
        if small_blocks:
            for name, value in {"BLOCK_WORDS": 3, "QUERIES_AT_ONCE": 2, "WORDS_AT_ONCE": 2, "CLASSES_AT_ONCE": 7}.items():
                monkeypatch.setattr(lexical_search, name, value)
        got = [tuple(r) for r in search(docs, items, 20).collect()]
        assert sorted(map(str, got)) == sorted(map(str, wanted))


def test_empty_tables(spark, docs):
    items = spark.createDataFrame([(1, "the")], "item_id long, text string")
    assert search(docs.limit(0), items).count() == 0 and search(docs, items.limit(0)).count() == 0
    assert search(docs.where("doc_id in (1, 2, 3)"), items).count() == 0
