"""Token counts, packed sequences and shards against the tokenizer itself and exact properties."""

import itertools
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from scorelane.llm.packing import full_sequences, pack_documents, plan_sequences
from scorelane.llm.sharding import minimax_cuts, shard_documents
from scorelane.llm.token_counts import token_counts

# Made-up texts: special strings, unusual white space, case, scripts and combining marks.
TEXTS = [
    None, "", " ", "Don't we'll X's!!", "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>", "a\x1cb\x1fc\x85d\xa0e f​g", "İSTANBUL ΣΑΣ Straße",
    "é é Å 中文字 한국어 नमस्ते 😀😀", "x²³ ½ 12345 a1b2_c", "word " * 9000, "a" * 3000, "퟿ ﬁ Ǆ ǅ",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def docs(spark, small):
    rows = list(enumerate(TEXTS)) + [tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").selectExpr("doc_id + 100", "text").limit(300).collect()]
    return spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, length int, word string")


@pytest.fixture(scope="module")
def ids(docs, path):
    own = Tokenizer.from_file(path)
    return {r["doc_id"]: own.encode(r["text"] or "", add_special_tokens=False).ids for r in docs.collect()}


def test_counts_equal_the_tokenizer(docs, ids, path):
    got = {r["doc_id"]: r for r in token_counts(docs, path, 100).collect()}
    assert {i: r["n_tokens"] for i, r in got.items()} == {i: len(x) for i, x in ids.items()}
    assert all(r["over_limit"] == (r["n_tokens"] > 100) for r in got.values())
    assert token_counts(docs.limit(0), path).count() == 0


@pytest.mark.parametrize("n_common", [0, 1, 1000])
def test_counts_do_not_depend_on_ids_or_listed_words(spark, path, n_common):
    rows = [(i, t) for i in (1, 1, None) for t in TEXTS]
    own = Tokenizer.from_file(path)
    want = sorted((i or 0, len(own.encode(t or "", add_special_tokens=False).ids)) for i, t in rows)
    got = token_counts(spark.createDataFrame(rows, "doc_id long, text string"), path, n_common=n_common).collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"]) for r in got) == want


def test_sequences_hold_every_token_once(docs, ids, path):
    pieces = pack_documents(docs, path, 512).collect()
    parts, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        parts[p["doc_id"]].append(p)
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
        own = np.array([*ids[p["doc_id"]], 1][p["start"] : p["start"] + p["length"]], "<u4")
        assert len(own) == p["length"] and zlib.crc32(own.tobytes()) == p["ids_crc32"]
    for i, own in ids.items():
        assert [(p["piece"], p["start"]) for p in sorted(parts[i], key=lambda p: p["piece"])] == [(k, 512 * k) for k in range(-(-(len(own) + 1) // 512))]
    for placed in sequences.values():
        ends = list(itertools.accumulate((n for _, n in sorted(placed)), initial=0))
        assert [o for o, _ in sorted(placed)] == ends[:-1] and ends[-1] <= 512
    assert len(sequences) <= 1.03 * sum(p["length"] for p in pieces) / 512 + 1
    assert pack_documents(docs.limit(0), path).count() == 0


def test_plan_is_optimal_where_the_optimum_is_known():
    # Sequences of 60 + 30 + 10 leave no room.
    assert sum(n for _, n in plan_sequences({60: 40, 30: 40, 10: 40}, 100)) == 40
    assert plan_sequences({}, 100) == [] and plan_sequences({100: 3}, 100) == [([100], 3)]


def test_full_configurations_pack_nearly_all_tokens():
    lengths, demand = np.unique(np.random.default_rng(4).geometric(1 / 60, 3000).clip(1, 512), return_counts=True)
    chosen = full_sequences(lengths, demand, 512)
    assert all(sum(int(lengths[i]) * n for i, n in counts.items()) == 512 for counts, _ in chosen)
    assert 512 * sum(copies for _, copies in chosen) >= 0.85 * (lengths @ demand)
    plan = plan_sequences(dict(zip(lengths.tolist(), demand.tolist(), strict=True)), 512)
    assert sum(copies for _, copies in plan) <= (lengths @ demand) / 512 + 2


def test_cuts_are_the_best_contiguous_ones():
    rng = np.random.default_rng(2)
    for _ in range(60):
        sizes, shards = rng.integers(1, 30, rng.integers(1, 9)).tolist(), int(rng.integers(1, 5))
        largest = lambda cuts: max(sum(sizes[a:b]) for a, b in itertools.pairwise([0, *cuts, len(sizes)]))
        best = min(largest(c) for n in range(shards) for c in itertools.combinations(range(1, len(sizes)), n))
        cuts = minimax_cuts(sizes, shards)
        assert len(cuts) <= shards and cuts[-1] == len(sizes) and largest(cuts[:-1]) == best


def test_shards(spark, docs):
    many = docs.unionByName(spark.range(1000, 1400).selectExpr("id as doc_id", "'copied text' as text", "1 as length", "'x' as word"))
    rows = {r["doc_id"]: r["text"] for r in many.collect()}
    slots, of, sizes = defaultdict(list), defaultdict(set), defaultdict(int)
    for r in shard_documents(many, 8).collect():
        data = (rows.pop(r["doc_id"]) or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 16, zlib.crc32(data)) and 0 <= r["shard"] < 8
        slots[r["shard"]].append(r["slot"])
        of[data].add(r["shard"])
        sizes[r["shard"]] += r["size"]
    assert not rows and all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(s) == 1 for s in of.values())
    assert len(sizes) == 8 and max(sizes.values()) < 1.5 * min(sizes.values())
    assert shard_documents(docs.limit(0)).count() == 0
