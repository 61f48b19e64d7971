"""Cut a corpus into shards of nearly equal bytes, with equal texts kept together.

Documents are ordered by a hash of their text, and ranges of that hash are the atomic
groups: equal texts always fall into one.  Their number is fixed, so the search for the
best cuts costs the same at every corpus size: the smallest capacity with which a greedy
sweep needs no more shards than allowed is found by bisection, and the sweep with that
capacity gives the cuts.  A group beyond an even share, such as a text with very many
copies, gets a shard to itself, so that it does not set the capacity of the others.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelane.llm.numbering import numbered
from scorelane.llm.tables import saved
from scorelane.sources.tables import load_table

#: Ranges of the text hash; a shard's size is off the ideal by about its largest range.
GROUPS = 1 << 16


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Positions after which the next shard begins, so that the largest of ``shards`` contiguous parts is smallest."""
    ends = list(accumulate(sizes))
    if not ends:
        return []

    def sweep(capacity: int) -> list[int]:
        cuts, start = [], 0
        while start < ends[-1] and len(cuts) <= shards:
            at = bisect_right(ends, start + capacity)
            cuts.append(at)
            start = ends[at - 1]
        return cuts

    low, high = max(*sizes, -(-ends[-1] // shards)) if len(sizes) > 1 else ends[-1], ends[-1]
    while low < high:
        middle = (low + high) // 2
        if len(sweep(middle)) <= shards:
            high = middle
        else:
            low = middle + 1
    return sweep(low)


def oversized_groups(sizes: dict[int, int], shards: int) -> list[int]:
    """Groups that exceed an even share of what is left when larger ones have their own shards."""
    alone, total = [], sum(sizes.values())
    for group in sorted(sizes, key=lambda g: (-sizes[g], g)):
        if len(alone) == shards - 1 or sizes[group] * (shards - len(alone)) <= total:
            break
        alone.append(group)
        total -= sizes[group]
    return alone


def shard_documents(docs: DataFrame, shards: int = 40, overhead: int = 16) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    ``size`` is the text's UTF-8 bytes plus ``overhead``; shards are 0 to ``shards`` - 1 and their sizes nearly
    equal (``law`` is 'bytes').  ``slot`` numbers a shard's documents from 0.  Equal texts share a shard; a null
    text counts as empty.  ``grown_shard`` is null: more shards mean new cuts.  With fewer texts than shards,
    some shards stay empty.  ``docs`` needs a unique doc_id and text.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(GROUPS)).cast("int").alias("range"),
    )
    rows = saved(spark, rows, "sizes")
    sizes = {r["range"]: r["size"] for r in rows.groupBy("range").agg(F.sum("size").alias("size")).collect()}
    alone = oversized_groups(sizes, shards)
    ordered = sorted(sizes.keys() - set(alone))
    cuts = minimax_cuts([sizes[r] for r in ordered], shards - len(alone))
    starts = [ordered[at] for at in cuts if at < len(ordered)]
    shard = F.size(F.filter(F.array(*map(F.lit, starts)).cast("array<int>"), lambda first: first <= F.col("range")))
    own = F.array_position(F.array(*map(F.lit, alone)).cast("array<int>"), F.col("range"))
    shard = F.when(own > 0, F.lit(shards) - own).otherwise(shard)
    return numbered(rows.withColumn("shard", shard.cast("int")), "shard", ["doc_id"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def shard_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    return shard_documents(load_table(spark, data_dir, "documents"))
