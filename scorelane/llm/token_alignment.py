"""Align the tokens of two tokenizers over the same texts, and count linked token pairs in the corpus.

The two token streams of a slice of texts are flat Arrow arrays.  Running sums of the tokens' bytes
say where each token ends; a full outer join on (document, end) finds the ends that both streams share,
which cut the tokens into groups, and each joined row is one link: the only stretch of bytes that an
A token and a B token have in common.

Each slice counts in how many of its documents every linked pair of ids occurs.  Spark adds these counts up
and hands every slice the totals of its own pairs, so no task ever holds the pairs of the whole corpus.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelane.llm.tables import saved
from scorelane.llm.tokens import in_slices, tokenizer
from scorelane.sources.tables import load_table

#: Bytes of text aligned together, unless one text is longer.
SLICE = 2 << 20

#: How byte-level tokenizers of this kind split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The fast encoder cannot split such runs.
_LONG_SPACE = re.compile(r"\s{9999}")
_PIECE_BYTE = re.compile(r"<0x([0-9A-F]{2})>")


class ByteTokens:
    """A byte-level BPE tokenizer: token ids of texts, and each id's bytes."""

    def __init__(self, path: str) -> None:
        import tiktoken

        self.own = tokenizer(path)
        self.own.encode_special_tokens = True
        with open(path, encoding="utf-8") as f:
            vocabulary = json.load(f)["model"]["vocab"]
        printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(printed)))}
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in vocabulary.items()}
        self.bytes = _by_id({i: token for token, i in ranks.items()})
        self.fast = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def ids(self, texts: list[str]) -> list[list[int]]:
        return [self.own.encode(t, add_special_tokens=False).ids if len(t) > 9999 and _LONG_SPACE.search(t) else self.fast.encode_ordinary(t) for t in texts]


class PieceTokens:
    """A sentencepiece tokenizer that puts a space before each text."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        self.own = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = {i: self.own.id_to_piece(i) for i in range(self.own.get_piece_size())}
        self.bytes = _by_id({i: bytes.fromhex(_PIECE_BYTE.fullmatch(p)[1]) if self.own.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces.items()})

    def ids(self, texts: list[str]) -> list[list[int]]:
        return self.own.encode(texts, num_threads=1)


def _by_id(tokens: dict[int, bytes]) -> pa.Array:
    return pa.array([tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.binary())


@functools.lru_cache(maxsize=2)
def _tokenizers(byte_path: str, piece_path: str) -> tuple[ByteTokens, PieceTokens]:
    return ByteTokens(byte_path), PieceTokens(piece_path)


def token_lists(texts: pa.StringArray, byte_path: str, piece_path: str) -> tuple[pa.ListArray, pa.ListArray]:
    """A and B token ids of each text with a space before it; none where the text is empty or the tokens' bytes are not the text's."""
    a, b = _tokenizers(byte_path, piece_path)
    plain = pc.fill_null(texts, "").to_pylist()
    spaced = [" " + t for t in plain]
    bytes_wanted = pa.array([t.encode() for t in spaced], pa.large_binary())
    lists = [_lists(a.ids(spaced)), _lists(b.ids(plain))]
    whole = pc.greater(pc.binary_length(bytes_wanted), 1)
    for ids, own in zip(lists, (a, b), strict=True):
        token_bytes = pa.LargeListArray.from_arrays(ids.offsets.cast(pa.int64()), own.bytes.take(ids.values).cast(pa.large_binary()))
        whole = pc.and_(whole, pc.equal(pc.binary_join(token_bytes, pa.scalar(b"", pa.large_binary())), bytes_wanted))
    keep = whole.to_numpy(zero_copy_only=False)
    return tuple(_emptied(ids, keep) for ids in lists)


def _lists(ids: list[list[int]]) -> pa.ListArray:
    bounds = np.cumsum([0, *map(len, ids)])
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.fromiter(chain.from_iterable(ids), np.int32, bounds[-1])))


def _emptied(lists: pa.ListArray, keep: np.ndarray) -> pa.ListArray:
    """The same lists, but empty ones where ``keep`` is false."""
    sizes = np.diff(lists.offsets.to_numpy())
    values = lists.values.filter(pa.array(np.repeat(keep, sizes)))
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *np.where(keep, sizes, 0)]), pa.int32()), values)


def links(a: pa.ListArray, b: pa.ListArray, a_bytes: pa.Array, b_bytes: pa.Array) -> pa.Table:
    """One row per link, in text order: doc (position in the lists), a, b (token ids), shared (whether both tokens end here)."""
    ends = []
    for lists, token_bytes, name in ((a, a_bytes, "a"), (b, b_bytes, "b")):
        ids = pc.list_flatten(lists)
        doc = pc.list_parent_indices(lists).cast(pa.int64())
        total = pc.cumulative_sum(pc.binary_length(token_bytes).cast(pa.int64()).take(ids)).to_numpy()
        last = lists.offsets.to_numpy()[1:]  # what earlier documents add to the running sum is taken off again
        before = np.concatenate([[0], np.concatenate([[0], total])[last]])[:-1]
        ends.append(pa.table({"doc": doc, "end": total - before[doc.to_numpy()], name: ids}))
    joined = ends[0].join(ends[1], ["doc", "end"], join_type="full outer").sort_by([("doc", "ascending"), ("end", "ascending")])
    shared = pc.and_(pc.is_valid(joined["a"]), pc.is_valid(joined["b"]))
    # A token covers all ends before its own; a document's last end is shared, so no token reaches into the one before.
    return pa.table({"doc": joined["doc"], "a": pc.fill_null_backward(joined["a"]), "b": pc.fill_null_backward(joined["b"]), "shared": shared,
                     "a_ends": pc.is_valid(joined["a"]), "b_ends": pc.is_valid(joined["b"])}).combine_chunks()


def group_texts(linked: pa.Table, n_docs: int) -> pa.Array:
    """Each document's groups as text: ids of A, a bar, ids of B; groups apart by semicolons."""
    closed = np.concatenate([[0], np.cumsum(linked["shared"].to_numpy())])
    sides = []
    for side in ("a", "b"):
        own = linked[f"{side}_ends"].to_numpy()
        in_group = np.bincount(closed[:-1][own], minlength=closed[-1])
        ids = linked[side].combine_chunks().filter(pa.array(own)).cast(pa.string())
        sides.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(np.cumsum([0, *in_group]), pa.int32()), ids), ","))
    groups = pc.binary_join_element_wise(*sides, "|")
    per_doc = np.bincount(linked["doc"].to_numpy()[linked["shared"].to_numpy()], minlength=n_docs)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.cumsum([0, *per_doc]), pa.int32()), groups), ";")


def _grouped(batches: Iterator[pa.RecordBatch], byte_path: str, piece_path: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for some in in_slices(batch, at_once=SLICE):
            a, b = token_lists(some.column("text"), byte_path, piece_path)
            own = _tokenizers(byte_path, piece_path)
            yield pa.RecordBatch.from_arrays([some.column("doc_id"), group_texts(links(a, b, own[0].bytes, own[1].bytes), some.num_rows)], ["doc_id", "groups"])


def aligned_groups(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """(doc_id, groups) for every document: the aligned token ids, like ``5,6|7;8|9,10``; empty without tokens."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda b: _grouped(b, byte_path, piece_path), "doc_id long, groups string")


# A slice gives one row per document and one per linked pair; each kind leaves the other's columns null.
_PARTS = ("slice long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, at binary, times binary, "
          "slot int, pair long, holders long")


def _aligned(batches: Iterator[pa.RecordBatch], byte_path: str, piece_path: str) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    own = _tokenizers(byte_path, piece_path)
    for some in (part for batch in batches for part in in_slices(batch, at_once=SLICE)):
        a, b = token_lists(some.column("text"), byte_path, piece_path)
        linked, n = links(a, b, own[0].bytes, own[1].bytes), some.num_rows
        doc, shared = linked["doc"].to_numpy(), linked["shared"].to_numpy()
        pair = pc.add(pc.shift_left(linked["a"].cast(pa.int64()), 32), linked["b"].cast(pa.int64()))
        held = pa.table({"doc": linked["doc"], "pair": pair}).group_by(["doc", "pair"]).aggregate([([], "count_all")]).sort_by("doc")
        found = held.group_by("pair").aggregate([([], "count_all")])
        at = pc.index_in(held["pair"], value_set=found["pair"]).to_numpy().astype("<u4")
        cuts = np.searchsorted(held["doc"].to_numpy(), np.arange(n + 1)).tolist()
        times = held["count_all"].to_numpy().astype("<u4")
        digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in group_texts(linked, n).to_pylist()]
        sizes = [np.diff(x.offsets.to_numpy()).astype(np.int64) for x in (a, b)]
        yield _rows(n, slice=np.full(n, number), doc_id=some.column("doc_id"), n_a=sizes[0], n_b=sizes[1], n_groups=np.bincount(doc[shared], minlength=n),
                    n_links=np.bincount(doc, minlength=n), groups_sha256=digests, at=[at[i:j].tobytes() for i, j in zip(cuts, cuts[1:])],
                    times=[times[i:j].tobytes() for i, j in zip(cuts, cuts[1:])])
        k = found.num_rows
        yield _rows(k, slice=np.full(k, number), slot=np.arange(k), pair=found["pair"].combine_chunks(), holders=found["count_all"].combine_chunks())
        number += 1


_SCHEMA = pa.schema([(n, {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}[t]) for n, t in (c.split() for c in _PARTS.split(","))])


def _rows(n: int, **columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in _SCHEMA], schema=_SCHEMA)


def _scored(docs: pa.Table, pairs: pa.Table) -> pa.Table:
    """The documents of one slice with ``n_best`` and ``count_sum``, from the corpus-wide counts of the slice's pairs."""
    pairs = pairs.sort_by("slot")
    count, best = pairs["count"].to_numpy(), pairs["best"].to_numpy()
    held = [len(x) // 4 for x in docs["at"].to_pylist()]
    at, times = (np.frombuffer(b"".join(docs[c].to_pylist()), "<u4") for c in ("at", "times"))
    cuts = np.cumsum([0, *held])
    sums = [np.diff(np.concatenate([[0], np.cumsum(x[at] * times.astype(np.int64))])[cuts]) for x in (best.astype(np.int64), count)]
    kept = docs.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
    return kept.append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1])).append_column("groups_sha256", docs["groups_sha256"])


def alignment_statistics(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """One row per document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    A is the byte-level BPE tokenizer of the file at ``byte_path``, which reads a space and the text; B is the
    sentencepiece model at ``piece_path``.  ``n_links`` counts the pairs of an A and a B token that share bytes.
    A pair of ids counts the documents that hold it linked: ``count_sum`` adds these counts over the document's links, and ``n_best``
    is the number of links whose count no other pair of the same A id exceeds.  ``groups_sha256`` is the digest of
    ``aligned_groups``.  A text that is null, empty or not equal to its tokens' bytes has zeros and an empty digest.
    ``docs`` needs doc_id and text; null and repeated ids stay rows of their own, and other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    parts = saved(spark, texts.mapInArrow(lambda b: _aligned(b, byte_path, piece_path), _PARTS), "aligned")
    pairs = parts.where("slot is not null").select("slice", "slot", "pair", "holders")
    counts = saved(spark, pairs.groupBy("pair").agg(F.sum("holders").alias("count")), "pair-counts")
    highest = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("count").alias("highest"))
    counts = counts.join(highest, F.shiftright("pair", 32) == F.col("a")).select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    known = pairs.select("slice", "slot", "pair").join(counts, "pair").select(F.col("slice").alias("of"), "slot", "count", "best")
    rows = parts.where("slot is null").select("slice", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "at", "times")
    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return rows.groupBy("slice").cogroup(known.groupBy("of")).applyInArrow(_scored, schema)


def align_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token alignment of all documents by two tokenizers in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment_statistics(load_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
