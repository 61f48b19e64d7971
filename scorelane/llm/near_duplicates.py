"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles; the k smallest hashes of a document are
its sketch.  Documents meet in inverted lists of retained values, the union of two
sketches estimates their similarity, and the full shingle sets decide.

A list is keyed by three retained values that follow each other in hash order.
Sets that share 80% of their union always have such a run in common while the
sketch holds the whole set, and miss it with a chance below one in a million beyond.
A passage that many documents share rarely yields a whole run, since each document's
own shingles fall in between.

No list is expanded into all its pairs.  First each document is compared with the
best-connected member of its lists, which joins groups of near copies whatever their
size; only lists that then still hold several groups are searched for further links,
between members of different groups.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelane.llm.components import connected_components
from scorelane.llm.tables import saved
from scorelane.llm.words import mixed, runs, word_hashes
from scorelane.sources.tables import load_table

RETAINED = 512
KEYS = 32
RUN = 3
#: Sets this small are also listed by shorter runs, since one difference may break every longer one.
SMALL_SET = 8
PARITY_WORDS = 16
#: The same for whole sets that a sketch holds only in part, or that may be linked with such a set.
WIDE_WORDS = 64
WIDE_FROM = RETAINED * 8 // 10


def shingle_set(text: str | None, shingle_words: int) -> np.ndarray:
    """Sorted distinct shingle hashes of a text; A-Z count as lower case.

    A text with fewer words than a shingle gives its whole word sequence as one; no words give an empty set.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(runs(word_hashes(words), min(shingle_words, len(words))))


def list_keys(sketch: np.ndarray, n_shingles: int) -> np.ndarray:
    """Keys of the inverted lists that a document is entered in."""
    if n_shingles <= 2:
        return runs(sketch, n_shingles)
    keys = runs(sketch, RUN)
    if n_shingles <= SMALL_SET:
        return np.concatenate([keys, runs(sketch, 2), runs(sketch, 1)])
    return np.unique(keys)[:KEYS]


def parity_bits(values: np.ndarray, words: int = PARITY_WORDS) -> np.ndarray:
    """64 bits for each of ``words``; two sets differ in at least as many values as bits."""
    bits = np.bincount((values >> np.uint64(7)).astype(np.int64) & (64 * words - 1), minlength=64 * words) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _sketched(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n, digest, keys, parity, wide = [], [], [], [], []
        for text in batch.column(1):
            s = shingle_set(text.as_py(), shingle_words)
            n.append(len(s))
            digest.append(xxhash.xxh3_128_digest(s.tobytes()))
            keys.append(list_keys(s[:RETAINED], len(s)).view(np.int64) if len(s) else [])
            parity.append(parity_bits(s[:RETAINED]))
            wide.append(parity_bits(s, WIDE_WORDS) if len(s) >= WIDE_FROM else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n, pa.int64()), pa.array(digest, pa.binary()), pa.array(keys, pa.list_(pa.int64())),
             pa.array(wide, pa.list_(pa.int64())), *(pa.array([p[i] for p in parity], pa.int64()) for i in range(PARITY_WORDS))],
            ["id", "n", "digest", "keys", "wide", *(f"p{i}" for i in range(PARITY_WORDS))],
        )


def _sets(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, 256):
            part = batch.slice(i, 256)
            sets = [shingle_set(t.as_py(), shingle_words).tobytes() for t in part.column(1)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.binary())], ["id", "shingles"])


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` % of their union."""
    if min(len(a), len(b)) > RETAINED:
        union = np.union1d(a[:RETAINED], b[:RETAINED])[:RETAINED]
        both = np.isin(union, a[:RETAINED], assume_unique=True) & np.isin(union, b[:RETAINED], assume_unique=True)
        p = percent / 100
        if both.mean() < p - 5.5 * (p * (1 - p) / RETAINED) ** 0.5:
            return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _confirmed(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = batch.column("left"), batch.column("right")
        keep = [similar(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), percent)
                for x, y in zip(left, right, strict=True)]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _may_link(percent: int) -> Column:
    """Condition on the rows x and y of two documents that every similar pair meets."""
    t = percent / 100
    bits = functools.reduce(lambda p, q: p + q, (F.bit_count(F.col(f"x.p{i}").bitwiseXOR(F.col(f"y.p{i}"))) for i in range(PARITY_WORDS)))
    low, high = F.least("x.n", "y.n"), F.greatest("x.n", "y.n")
    whole = (1 - t) / (1 + t) * (low + high) + 1e-6
    beyond = 2 * RETAINED * (1 - t + 5.5 * (t * (1 - t) / RETAINED) ** 0.5)
    return (100 * low >= percent * high) & (bits <= F.when(high <= RETAINED, whole).otherwise(F.lit(beyond)))


def _whole_sets_may_link(percent: int) -> Column:
    """A closer condition for large sets, whose sketches alone let pairs well below ``percent`` pass; it loses no similar pair."""
    bits = F.aggregate(F.zip_with("x.wide", "y.wide", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda p, q: p + q)
    return F.coalesce((100 + percent) * bits <= (100 - percent) * (F.col("x.n") + F.col("y.n")), F.lit(True))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked when their sets of distinct ``shingle_words``-word shingles share at least ``percent`` %
    (80 to 100) of their union.  ``component_id`` is the smallest doc_id reachable over links and ``kept`` marks
    that document.  A null or blank text has no shingles and is linked with nothing.  A document without a doc_id is kept
    unless its text equals that of one with a doc_id.  ``docs`` needs doc_id (a unique integer) and text; other columns are ignored.  An empty table gives an empty result.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must lie between 80 and 100")
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    schema = "id long, n long, digest binary, keys array<long>, wide array<long>, " + ", ".join(f"p{i} long" for i in range(PARITY_WORDS))
    sketched = saved(spark, texts.mapInArrow(lambda b: _sketched(b, shingle_words), schema), "sketches")

    # Equal sets are one class: only its smallest document takes part below.
    classes = sketched.where("n > 0").groupBy("digest").agg(F.min("id").alias("first"))
    firsts = saved(spark, sketched.drop("digest").join(classes.select(F.col("first").alias("id")), "id", "left_semi"), "classes")
    features = firsts.drop("keys", "wide")

    entries = firsts.select("id", F.explode("keys").alias("key"))
    shared = entries.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    entries = saved(spark, entries.join(shared, "key"), "lists")

    # The member that shares most with others is close to all copies made from one text.
    degree = entries.groupBy("id").agg(F.sum("size").alias("degree"))
    hubs = entries.join(degree, "id").groupBy("key").agg(F.max(F.struct("degree", "id")).getField("id").alias("hub"))
    pairs = entries.join(hubs, "key").where("id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    near = pairs.join(features.alias("x"), F.col("a") == F.col("x.id")).join(features.alias("y"), F.col("b") == F.col("y.id"))
    bits = functools.reduce(lambda p, q: p + q, (F.bit_count(F.col(f"x.p{i}").bitwiseXOR(F.col(f"y.p{i}"))) for i in range(PARITY_WORDS)))
    best = near.where(_may_link(percent)).groupBy("a").agg(F.min(F.struct(bits.alias("bits"), F.col("b"))).getField("b").alias("b"))
    links = _confirm(spark, texts, best, shingle_words, percent)

    groups = connected_components(spark, links)
    labelled = entries.join(groups.withColumnRenamed("node", "id"), "id", "left").select("key", "id", F.coalesce("component", "id").alias("group"))
    per_group = labelled.groupBy("key", "group").agg(F.count("*").alias("size"))
    mixed_lists = per_group.groupBy("key").agg(F.max(F.struct("size", "group")).getField("group").alias("main"), F.count("*").alias("groups")).where("groups > 1")
    members = saved(spark, labelled.join(mixed_lists.drop("groups"), "key").join(firsts.drop("keys"), "id"), "mixed-lists")
    across = (F.col("x.key") == F.col("y.key")) & (F.col("x.group") != F.col("y.group"))
    once = (F.col("y.group") == F.col("y.main")) | (F.col("x.id") < F.col("y.id"))
    more = members.where("group <> main").alias("x").join(members.alias("y"), across & once & _may_link(percent) & _whole_sets_may_link(percent))
    more = more.select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b")).distinct()
    links = links.unionByName(_confirm(spark, texts, more, shingle_words, percent))

    groups = connected_components(spark, links)
    labels = classes.join(groups, F.col("first") == F.col("node"), "left").select("digest", F.coalesce("component", "first").alias("component"))
    return sketched.join(labels, (F.col("n") > 0) & (sketched["digest"] == labels["digest"]), "left").select(
        F.col("id").alias("doc_id"),
        F.col("n").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce("component", "id").eqNullSafe(F.col("id")).alias("kept"),
    )


def _confirm(spark: SparkSession, texts: DataFrame, pairs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    pairs = saved(spark, pairs, "candidates")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = saved(spark, texts.join(ids, "id", "left_semi").mapInArrow(lambda b: _sets(b, shingle_words), "id long, shingles binary"), "shingles")
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
    both = both.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
    return saved(spark, both.mapInArrow(lambda b: _confirmed(b, percent), "a long, b long"), "links")


def mark_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents: three-word shingles, at least 85% of the union shared."""
    return near_duplicates(load_table(spark, data_dir, "documents"), shingle_words=3, percent=85)
