"""Mix sources to target weights by systematic sampling.

Each source gets a target share of the words that the mix takes.  A document's expected
copies are its source's target over the source's size.  Their running sum within the source
starts at a random offset, and a document is taken once for each whole number that the sum
passes at it.  Documents are summed in order of size, so that every length is taken at the same rate
and a source misses its target by no more than about its longest document.

The order comes from one range-partitioned sort over source and size, which also cuts a
source that holds most rows into many parts.  Copies are counted in whole billionths, so the
result is exact for any number of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelane.llm.numbering import in_order
from scorelane.llm.tables import saved
from scorelane.sources.tables import load_table

WORD = r"[^\x20\x09-\x0D]+"
#: Parts that one copy is counted in.
UNIT = 1_000_000_000


def fill_level(sources: DataFrame, total: float, most: float) -> float | None:
    """The level L at which sum(least(most * size, L * weight)) over ``sources`` is ``total``; null if all are at their most.

    What a source may not take is shared out again by weight until no source exceeds its most.
    """
    level = 0.0
    while True:
        full = F.col("source_size") * most <= F.lit(level) * F.col("weight")
        left, weight = sources.agg(F.lit(total) - F.coalesce(F.sum(F.when(full, F.col("source_size"))), F.lit(0)) * most, F.sum(F.when(~full, F.col("weight")))).first()
        if not weight or left / weight <= level:
            return level if weight else None
        level = left / weight


def sampled_copies(docs: DataFrame, carried: list[str], weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """One row per document: row (a struct of the ``carried`` columns), source, size, source_size, target, copies.

    ``size`` is the number of words.  The mix takes ``share`` times all words.  Sources in order of their code points,
    null last, weigh ``weights`` over and over; none is asked for more than ``most`` times its own words.
    ``copies`` says how often the mix holds the document: its source's target over the source's size, rounded up or down.
    The same documents and ``seed`` always give the same copies.  ``docs`` needs doc_id, text and source, each of
    which may be null or repeat; a null text has no words, and a source without words takes no copies.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.struct(*carried).alias("row"),
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", "text", F.lit(seed)).alias("tie"),
    )
    rows = in_order(saved(spark, rows, "sizes"), [F.asc_nulls_last("source"), "size", "tie"], "position")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("position").alias("first"))
    sources = in_order(sources, [F.asc_nulls_last("source")], "number")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight)
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    level = fill_level(sources, share * words, most)
    most_words = F.col("source_size") * F.lit(most)
    target = most_words if level is None else F.least(most_words, F.lit(level) * F.col("weight"))
    rate = F.when(F.col("source_size") > 0, F.floor(target / F.col("source_size") * UNIT)).otherwise(0)
    sources = sources.select(
        F.col("source").alias("of"), "source_size", "first", target.cast("double").alias("target"), rate.alias("rate"),
        F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(UNIT)).alias("offset"),
    )
    joined = rows.join(sources, F.col("source").eqNullSafe(F.col("of")))
    return joined.select("row", "source", "size", "source_size", "target", passed(F.col("position") - F.col("first"), F.col("rate"), F.col("offset")).alias("copies"))


def passed(before: Column, rate: Column, offset: Column) -> Column:
    """Whole numbers that the running sum of ``rate`` billionths passes at the document with ``before`` others ahead.

    Only the sum's fraction matters, which stays below 2^63 however many documents came before.
    """
    ahead = ((before % UNIT) * (rate % UNIT) + offset) % UNIT + rate
    return F.floor(ahead / UNIT)


def mixture(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as ``sampled_copies`` says, with the same columns."""
    taken = sampled_copies(docs, docs.columns, **options)
    return taken.select(F.explode(F.array_repeat("row", F.col("copies").cast("int"))).alias("row")).select("row.*")


def mix_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of 1.5 times the corpus takes, with sources weighing 3, 1 and 2 in turn."""
    taken = sampled_copies(load_table(spark, data_dir, "documents"), ["doc_id"])
    return taken.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
