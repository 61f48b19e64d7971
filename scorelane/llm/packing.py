"""Pack tokenised documents into as few fixed-length sequences as possible.

The pieces' lengths form a histogram of at most ``capacity`` entries, whatever the
corpus holds.  A configuration is a set of lengths that fit one sequence.  A knapsack
dynamic program prices every room in a sequence by the lengths still to be packed, those
packed least so far being worth most.  By these prices a configuration is built around
each length in turn, and copies of those that leave no room are taken until nearly all
tokens have their place, so that the mixture of lengths lasts.  The small rest is packed
largest first.  Spark then numbers the pieces of each length and looks up their places in
that plan.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelane.llm.numbering import numbered
from scorelane.llm.tables import saved
from scorelane.llm.tokens import encoded, in_slices
from scorelane.sources.tables import load_table

#: Times that the lengths are priced anew while all tokens are packed; more come closer to the optimum.
PRICINGS = 40
#: Share of the tokens that is left for packing largest first.
REST = 0.1


def room_values(lengths: np.ndarray, worth: np.ndarray, capacity: int) -> np.ndarray:
    """The greatest total worth of ``lengths`` (ascending, each as often as wanted) that fit each room from 0 to ``capacity``."""
    best = np.zeros(capacity + 1)
    fits = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(int(lengths[0]), capacity + 1):
        best[room] = max(best[room - 1], (worth[: fits[room]] + best[room - lengths[: fits[room]]]).max())
    return best


def configuration(first: int, lengths: np.ndarray, left: np.ndarray, worth: np.ndarray, best: np.ndarray) -> dict[int, int]:
    """Counts by index into ``lengths``: the length ``first`` and, of the pieces ``left``, those worth most beside it."""
    left, room, i = left.copy(), len(best) - 1, first
    counts: dict[int, int] = {}
    while True:
        counts[i] = counts.get(i, 0) + 1
        left[i] -= 1
        room -= int(lengths[i])
        fits = int(np.searchsorted(lengths, room, side="right"))
        if not left[:fits].any():
            return counts
        i = int(np.where(left[:fits] > 0, worth[:fits] + best[room - lengths[:fits]], -1).argmax())


def full_sequences(lengths: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """Configurations as full as any can be, and copies of each, for all but about ``REST`` of the tokens."""
    left, total = demand.copy(), int(lengths @ demand)
    chosen: dict[tuple[tuple[int, int], ...], int] = {}
    waiting = total
    while waiting > REST * total:
        open_ = np.flatnonzero(left)
        sizes, share, before = lengths[open_], left[open_] / demand[open_], waiting
        # The extra worth of a whole sequence is below that of one token, so it decides between equally full ones only.
        worth = sizes * (1 + (share + 0.1 * sizes / capacity) / (4 * capacity))
        best = room_values(sizes, worth, capacity)
        for first in np.argsort(-share * sizes, kind="stable"):
            if not left[open_[first]]:
                continue
            counts = configuration(int(first), sizes, left[open_], worth, best)
            if sum(int(sizes[i]) * n for i, n in counts.items()) < int(best[capacity]):
                continue
            copies = -(-min(int(left[open_[i]]) // n for i, n in counts.items()) // 4)
            for i, n in counts.items():
                left[open_[i]] -= n * copies
                waiting -= int(sizes[i]) * n * copies
            key = tuple(sorted((int(open_[i]), n) for i, n in counts.items()))
            chosen[key] = chosen.get(key, 0) + copies
            if waiting <= before - total / PRICINGS:
                break
        if waiting == before:
            break
    return [(dict(key), copies) for key, copies in chosen.items()]


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """(lengths in one sequence, number of such sequences) that hold exactly the pieces of ``histogram``."""
    lengths = np.array(sorted(histogram), dtype=np.int64)
    if not len(lengths):
        return []
    left = np.array([histogram[int(x)] for x in lengths], dtype=np.int64)
    plan = []

    def take(counts: dict[int, int], copies: int) -> None:
        for i, n in counts.items():
            left[i] -= n * copies
        plan.append(([int(lengths[i]) for i, n in counts.items() for _ in range(n)], copies))

    for counts, copies in full_sequences(lengths, left, capacity):
        take(counts, copies)
    while (open_ := np.flatnonzero(left)).size:
        counts, room, top = {}, capacity, len(open_)
        while (top := min(top, int(np.searchsorted(lengths[open_], room, side="right")))) > 0:
            i = int(open_[top - 1])
            n = int(min(left[i], room // lengths[i]))
            counts[i] = n
            room -= n * int(lengths[i])
            top -= 1
        take(counts, min(int(left[i]) // n for i, n in counts.items()))
    return plan


def places(plan: list[tuple[list[int], int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For runs of equally long pieces: (length << 44 | first number), sequence of the first, offset in the sequence."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for lengths, copies in plan:
        offset = 0
        for n in lengths:
            first = used.get(n, 0)
            used[n] = first + copies
            rows.append((n << 44 | first, sequence, offset))
            offset += n
        sequence += copies
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 3)
    return table[:, 0].copy(), table[:, 1].copy(), table[:, 2].copy()


def _cut(batches: Iterator[pa.RecordBatch], path: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    end = end_id.to_bytes(4, "little")
    for batch in batches:
        for some in in_slices(batch):
            rows = []
            for doc, tokens in zip(some.column("doc_id").to_pylist(), encoded(some.column("text"), path), strict=True):
                tokens += end
                for i, at in enumerate(range(0, len(tokens), 4 * capacity)):
                    part = tokens[at : at + 4 * capacity]
                    rows.append((doc, i, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "piece", "start", "length", "ids_crc32"])


def _placed(batches: Iterator[pa.RecordBatch], plan) -> Iterator[pa.RecordBatch]:
    keys, sequences, offsets = plan.value
    for batch in batches:
        key = (batch.column("length").to_numpy() << 44) | batch.column("number").to_numpy()
        at = np.searchsorted(keys, key, side="right") - 1
        kept = batch.select(["doc_id", "piece", "start", "length", "ids_crc32"])
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sequences[at] + key - keys[at]), pa.array(offsets[at])], [*kept.schema.names, "sequence_id", "offset"])


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """One row per piece of a document: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    A document's tokens end with ``end_id``.  Only a document longer than ``capacity`` is cut, into pieces of
    that length and a last one that may be shorter.  ``offset`` is the piece's place in its sequence.  A null
    text counts as empty and gives a piece of one token.  ``docs`` needs a unique doc_id and text.
    """
    spark = docs.sparkSession
    schema = "doc_id long, piece long, start long, length long, ids_crc32 long"
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    pieces = saved(spark, texts.mapInArrow(lambda b: _cut(b, tokenizer_path, capacity, end_id), schema), "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.sparkContext.broadcast(places(plan_sequences(histogram, capacity)))
    return numbered(pieces, "length", ["doc_id", "piece"], "number").mapInArrow(lambda b: _placed(b, plan), schema + ", sequence_id long, offset long")


def pack_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of at most 4096 tokens of the word tokenizer in the folder that TOKENIZER_DIR names."""
    return pack_documents(load_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
