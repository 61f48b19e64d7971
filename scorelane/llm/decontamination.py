"""Find benchmark passages in documents, also when some characters were changed.

A passage of m characters with at most e edits still shares m + 1 - q - q*e of its
q-grams with the item, on diagonals (document position minus item position) that lie
within e of each other.  So shared q-grams are counted in overlapping bands of
diagonals, bands that reach the bound are kept, and an alignment confined to the band
decides.  The benchmark is searched in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelane.sources.tables import load_table

#: Bytes in a q-gram: one machine word.
Q = 8
#: Bytes of benchmark text that are searched at once; more text takes more passes over the documents.
BLOCK_BYTES = 4 << 20
#: Bytes of a document that are searched at once.
SPAN = 1 << 20
_BITS, _MIX = 22, np.uint64(0x9E3779B97F4A7C15)


def plain(text: str | None) -> bytes:
    """Lower-case text with single spaces, in UTF-8."""
    return " ".join((text or "").lower().split()).encode("utf-8", "surrogatepass")


class PassageIndex:
    """Q-grams of some benchmark items, with the edits that each item allows."""

    def __init__(self, items: Iterable[tuple[int, bytes]], edit_rate: float):
        self.items = [(i, text, max(0, min(int(edit_rate * len(text)), (len(text) - Q) // (Q + 1)))) for i, text in items if len(text) >= Q]
        grams = [np.lib.stride_tricks.sliding_window_view(np.frombuffer(t, np.uint8), Q).copy().view("<u8").ravel() for _, t, _ in self.items]
        sizes = [len(g) for g in grams]
        every = np.concatenate([*grams, np.empty(0, "<u8")])
        order = np.argsort(every, kind="stable")
        self.item = np.repeat(np.arange(len(grams)), sizes)[order]
        self.at = np.concatenate([*(np.arange(n) for n in sizes), np.empty(0, np.int64)])[order]
        self.grams, self.first, self.count = np.unique(every[order], return_index=True, return_counts=True)
        self.seen = np.zeros(1 << _BITS, bool)
        self.seen[self._slot(self.grams)] = True
        self.edits = np.array([e for _, _, e in self.items], np.int64)
        self.least = np.array([len(t) + 1 - Q - Q * e for _, t, e in self.items], np.int64)
        self.longest = max((len(t) + e for _, t, e in self.items), default=0)

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams * _MIX) >> np.uint64(64 - _BITS)

    def shared(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Item and diagonal of every q-gram that ``text`` shares with an item."""
        grams, places = [], []
        for k in range(min(Q, len(text) - Q + 1)):
            w = np.frombuffer(text, "<u8", (len(text) - k) // Q, k)
            hit = np.flatnonzero(self.seen[self._slot(w)])
            grams.append(w[hit])
            places.append(hit * Q + k)
        w, place = np.concatenate(grams), np.concatenate(places)
        found = np.minimum(np.searchsorted(self.grams, w), len(self.grams) - 1)
        same = self.grams[found] == w
        found, place = found[same], place[same]
        count = self.count[found]
        entry = np.repeat(self.first[found] - np.cumsum(count) + count, count) + np.arange(count.sum())
        return self.item[entry], np.repeat(place, count) - self.at[entry]

    def search(self, text: bytes) -> dict[int, tuple[int, int]]:
        """Fewest edits, and the byte position of that passage, for each item (by index) found in ``text``."""
        best: dict[int, tuple[int, int]] = {}
        if len(text) < Q or not self.items:
            return best
        item, diagonal = self.shared(text)
        enough = np.bincount(item, minlength=len(self.items)) >= self.least
        item, diagonal = item[enough[item]], diagonal[enough[item]]
        if not item.size:
            return best
        step = self.edits[item] + 1
        part = (diagonal + self.longest) // step
        keys, counts = np.unique(item * (1 << 40) + part, return_counts=True)
        after = np.minimum(np.searchsorted(keys, keys + 1), len(keys) - 1)
        before = np.maximum(np.searchsorted(keys, keys - 1), 0)
        # Each band is two neighbouring parts; it is met from its first part, or from its second if the first is empty.
        with_next = counts + np.where(keys[after] == keys + 1, counts[after], 0)
        alone = np.where(keys[before] == keys - 1, 0, counts)
        for bands, shift in ((with_next, 0), (alone, -1)):
            for key in keys[bands >= self.least[keys >> 40]]:
                i, edits = int(key >> 40), int(self.edits[key >> 40])
                low = (int(key & ((1 << 40) - 1)) + shift) * (edits + 1) - self.longest
                distance, at = align(self.items[i][1], text, low - edits, low + 2 * (edits + 1) + edits, edits)
                if distance <= edits:
                    best[i] = min(best.get(i, (distance, at)), (distance, at))
        return best


def align(item: bytes, text: bytes, low: int, high: int, most: int) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into a passage of ``text`` on diagonals ``low`` to ``high``, and its position.

    The alignment stops as soon as it needs more than ``most`` edits, and then gives some number above ``most``.
    """
    exact = text.find(item, max(0, low), max(0, high + len(item)))
    if exact >= 0:
        return 0, exact
    width, m = high - low, len(item)
    padded = np.full(width + m, 256, np.int16)
    start, stop = max(0, low), min(len(text), low + width + m)
    if start < stop:
        padded[start - low : stop - low] = np.frombuffer(text, np.uint8, stop - start, start)
    unequal = np.lib.stride_tricks.sliding_window_view(padded, width)[:m] != np.frombuffer(item, np.uint8)[:, None]
    ramp, cost = np.arange(width), np.zeros(width, np.int64)
    for at, row in enumerate(unequal):
        new = cost + row
        np.minimum(new[:-1], cost[1:] + 1, out=new[:-1])
        cost = np.minimum.accumulate(new - ramp) + ramp
        if at % 8 == 7 and cost.min() > most:
            break
    end = int(cost.argmin())
    return int(cost[end]), max(0, low + end)


def _found(batches: Iterator[pa.RecordBatch], held) -> Iterator[pa.RecordBatch]:
    index: PassageIndex = held.value
    for batch in batches:
        rows = []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            text = plain(text.as_py())
            best: dict[int, tuple[int, int]] = {}
            for start in range(0, max(1, len(text)), SPAN):
                for i, (edits, at) in index.search(text[start : start + SPAN + 2 * index.longest]).items():
                    best[i] = min(best.get(i, (edits, start + at)), (edits, start + at))
            rows += [(doc, index.items[i][0], edits, text.count(b" ", 0, at)) for i, (edits, at) in best.items()]
        columns = list(zip(*rows, strict=True)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "edits", "first_word"])


def _blocks(benchmark: DataFrame, size: int) -> Iterator[list[tuple[int, bytes]]]:
    block, held = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null").toLocalIterator():
        text = plain(row["text"])
        if block and held + len(text) > size:
            yield block
            block, held = [], 0
        block.append((row["item_id"], text))
        held += len(text)
    yield block


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.1, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, edits, first_word.

    An item is found where a passage differs from its whole text by at most ``edit_rate`` edits per character
    (fewer for items under about 80 characters, so that the q-gram bound stays above zero); case and white space
    do not count.  ``edits`` is the fewest, in UTF-8 bytes, and ``first_word`` the passage's word number from 0.
    Null texts count as empty, and items shorter than eight bytes are never found.  ``docs`` needs a unique doc_id
    and text, ``benchmark`` item_id and text; repeated items repeat their rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    held = [spark.sparkContext.broadcast(PassageIndex(block, edit_rate)) for block in _blocks(benchmark, block_bytes)]
    schema = "doc_id long, item_id long, edits long, first_word long"
    return reduce(DataFrame.unionByName, [texts.mapInArrow(lambda b, h=h: _found(b, h), schema) for h in held])


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return benchmark_passages(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))
