"""Rank all documents for a set of queries by the words that they share.

Only words of the queries matter, so a document is reduced to a bag: how often it holds each of them, and a
factor for its length.  Documents with the same bag and factor form a class, which is scored once and
stands in for all its members; copies and short texts fall together in large numbers.

Queries are taken in blocks.  A block's words are few enough for every task to hold, and
each task scores its classes against the whole block as a matrix product of whole numbers.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelane.llm.tables import saved
from scorelane.llm.tokens import in_slices
from scorelane.sources.tables import load_table

#: Words of queries that make a block, about; a query with more is a block of its own.
BLOCK_WORDS = 1 << 18
#: Queries, words and classes that meet in one matrix product.
QUERIES_AT_ONCE, WORDS_AT_ONCE, CLASSES_AT_ONCE = 256, 8192, 512

# Letters and digits of ASCII make words, A-Z as a-z; so does every character beyond ASCII.
_FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text."""
    return text.translate(_FOLD).split()


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [sorted(set(terms((t or "").encode()))) for t in batch.column("text").to_pylist()]
        ids = batch.column("item_id").take(pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found])))
        yield pa.RecordBatch.from_arrays([ids, pa.array(chain.from_iterable(found), pa.binary())], ["item_id", "term"])


def _bags(batches: Iterator[pa.RecordBatch], vocabulary) -> Iterator[pa.RecordBatch]:
    """Each document's number of words, and its words that queries hold as (word, times) pairs of unsigned 32-bit integers."""
    known = vocabulary.value
    for some in (part for batch in batches for part in in_slices(batch)):
        n, found = [], []
        for text in some.column("text").to_pylist():
            words = terms(text or b"")
            n.append(len(words))
            found.append([i for i in map(known.get, words) if i is not None])
        doc = np.repeat(np.arange(len(found)), [len(f) for f in found]) << 32
        held, times = np.unique(doc + np.fromiter(chain.from_iterable(found), np.int64, len(doc)), return_counts=True)
        pairs = np.stack([held & 0xFFFFFFFF, times], axis=1).astype("<u4")
        cuts = np.searchsorted(held, np.arange(len(found) + 1) << 32).tolist()
        bags = [pairs[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
        yield pa.RecordBatch.from_arrays([some.column("doc_id"), pa.array(n, pa.int64()), pa.array(bags, pa.binary())], ["doc_id", "n", "bag"])


def _pairs(bags: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, word and times of each entry of the bags."""
    pairs = np.frombuffer(b"".join(bags), "<u4").reshape(-1, 2).astype(np.int64)
    return np.repeat(np.arange(len(bags)), [len(b) // 8 for b in bags]), pairs[:, 0], pairs[:, 1]


def _holders(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """In how many documents of this task each word stands."""
    holders = np.zeros(words, np.int64)
    for batch in batches:
        row, word, _ = _pairs(batch.column("bag").to_pylist())
        np.add.at(holders, word, batch.column("members").to_numpy()[row])
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(words)), pa.array(holders)], ["word", "df"])


def _scores(row: np.ndarray, word: np.ndarray, value: np.ndarray, n: int, queries: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """Score of ``n`` classes for each query.

    Values stay below 2^20 and weights below 2^16, so sums over one product's words are exact in doubles.
    """
    total = np.zeros((n, len(queries)), np.int64)
    own, of = np.concatenate(queries), np.repeat(np.arange(len(queries)), [len(q) for q in queries])
    used = np.unique(own)
    for start in range(0, len(used), WORDS_AT_ONCE):
        some = used[start : start + WORDS_AT_ONCE]
        column = np.full(len(weights), -1)
        column[some] = np.arange(len(some))
        left, right = np.zeros((n, len(some))), np.zeros((len(some), len(queries)))
        here = column[word] >= 0
        left[row[here], column[word[here]]] = value[here]
        here = column[own] >= 0
        right[column[own[here]], of[here]] = weights[own[here]]
        total += (left @ right).astype(np.int64)
    return total


def _best(batches: Iterator[pa.RecordBatch], block, top: int) -> Iterator[pa.RecordBatch]:
    """The ``top`` best classes of this task for each query of the block: by score, then by smallest document."""
    ids, words_of, weights = block.value
    best = {name: np.empty(0, np.int64) for name in ("query", "score", "first", "class")}
    least = np.ones(len(ids), np.int64)  # scores below are out
    for part in (batch.slice(i, CLASSES_AT_ONCE) for batch in batches for i in range(0, batch.num_rows, CLASSES_AT_ONCE)):
        row, word, times = _pairs(part.column("bag").to_pylist())
        value = 1_000_000_000 * times // (1000 * times + 20 * part.column("m").to_numpy()[row])
        first, number = part.column("first").fill_null(np.iinfo(np.int64).max).to_numpy(), part.column("class").to_numpy()
        for start in range(0, len(ids), QUERIES_AT_ONCE):
            score = _scores(row, word, value, part.num_rows, words_of[start : start + QUERIES_AT_ONCE], weights)
            r, q = np.nonzero(score >= least[start : start + QUERIES_AT_ONCE])
            new = {"query": q + start, "score": score[r, q], "first": first[r], "class": number[r]}
            best = {name: np.concatenate([best[name], new[name]]) for name in best}
        order = np.lexsort([best["first"], -best["score"], best["query"]])
        best = {name: column[order] for name, column in best.items()}
        place = np.arange(len(order)) - np.searchsorted(best["query"], best["query"])
        last = place == top - 1
        least[best["query"][last]] = best["score"][last]
        best = {name: column[place < top] for name, column in best.items()}
    yield pa.RecordBatch.from_arrays([ids.take(pa.array(best["query"])), *(pa.array(best[n]) for n in ("score", "first", "class"))], ["item_id", "score", "first", "class"])


def _first(df: DataFrame, group: str, top: int, *order) -> DataFrame:
    """The ``top`` first rows of each group, with their place from 1 as ``rank``; Spark cuts groups down before it moves them."""
    return df.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order))).where(F.col("rank") <= top)


def _search_block(texts: DataFrame, queries: pa.Table, top: int) -> DataFrame | None:
    """The result for the queries whose (item_id, term) rows are given; null if no document has a word."""
    spark = texts.sparkSession
    vocabulary, ids = pc.unique(queries["term"]), pc.unique(queries["item_id"])
    known = spark.sparkContext.broadcast({t: i for i, t in enumerate(vocabulary.to_pylist())})
    bags = saved(spark, texts.mapInArrow(lambda b: _bags(b, known), "doc_id long, n long, bag binary"), "bags")
    n_docs, n_words = bags.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    if not n_docs:
        return None
    m = F.expr(f"50 + (50 * n * {n_docs}L) div {n_words}L")
    bags = bags.where(F.length("bag") > 0).select("doc_id", "bag", m.alias("m")).withColumn("key", F.xxhash64("bag", "m"))

    # The hash deals the rows out; equal bags and factors make a class.
    classes = bags.groupBy("key", "m", "bag").agg(F.min("doc_id").alias("first"), F.count("*").alias("members"))
    classes = saved(spark, classes.withColumn("class", F.monotonically_increasing_id()), "classes")
    words = len(vocabulary)
    holders = classes.select("bag", "members").mapInArrow(lambda b: _holders(b, words), "word long, df long").groupBy("word").agg(F.sum("df").alias("df"))
    df = dict(holders.collect())
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df.get(i, 0) + 1))) for i in range(words)])

    query = pc.index_in(queries["item_id"], value_set=ids).to_numpy()
    word = pc.index_in(queries["term"], value_set=vocabulary).to_numpy()[np.argsort(query, kind="stable")]
    block = spark.sparkContext.broadcast((ids, np.split(word, np.cumsum(np.bincount(query))[:-1]), weights))
    found = classes.select("class", "m", "bag", "first").mapInArrow(lambda b: _best(b, block, top), "item_id long, score long, first long, class long")
    found = saved(spark, _first(found, "item_id", top, F.desc("score"), "first").drop("rank", "first"), "best-classes")

    # Only a class's smallest documents can be among the best.
    chosen = classes.join(found.select("class").distinct(), "class").select("class", "key", "m", "bag")
    members = _first(bags.join(chosen, ["key", "m", "bag"]).select("class", "doc_id"), "class", top, F.asc_nulls_last("doc_id")).drop("rank")
    ranked = _first(found.join(members, "class"), "item_id", top, F.desc("score"), F.asc_nulls_last("doc_id"))
    return ranked.select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` best documents for each item: item_id, rank (from 1), doc_id, score.

    Words are runs of ASCII letters and digits and of all other characters beyond ASCII; only A-Z are folded.  A word weighs
    more the fewer documents hold it, and counts less in longer documents.  All scores are whole numbers; equal ones are ranked by ascending
    doc_id, null last, and documents that share no weighty word with an item are left out.

    ``docs`` needs doc_id and text, ``items`` item_id and text.  Null texts have no words.  Repeated documents are ranked each;
    item rows with one item_id are one item with all their words.  No documents or no items give an empty result.
    """
    spark = docs.sparkSession
    queries = items.select(F.col("item_id").cast("long"), "text").mapInArrow(_query_terms, "item_id long, term binary").distinct()
    queries = saved(spark, queries, "query-words")
    blocks = max(1, -(-queries.count() // BLOCK_WORDS))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    parts = (queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i).toArrow() for i in range(blocks))
    found = [_search_block(texts, part, top) for part in parts if part.num_rows]
    nothing = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return functools.reduce(DataFrame.unionByName, [f for f in found if f is not None] or [nothing])


def search_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 best of all documents for every benchmark item."""
    return search(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))
