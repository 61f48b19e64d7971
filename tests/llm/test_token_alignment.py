"""Aligned tokens against a byte-by-byte alignment of both tokenizers' own output."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from scorelane.llm.token_alignment import aligned_groups, alignment_statistics

# Made-up texts: special strings, unusual white space, characters that a tokenizer's bytes may not give back.
TEXTS = [None, "", " ", "a", "Hello, world!  Two  spaces\n\n\tand tabs ", "<|endoftext|> <s> </s> <unk> <0x41>", "a▁b", "é ñandú 中文字 한국어 😀😀", "x\x00y\x1cz\x85 　",
         "the cat the cat the cat", "the cat the cat the cat", "word " * 3000, "a" * 5000, " " * 20000 + "b", "½²'S ’s İ"]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def docs(spark, small):
    rows = list(enumerate(TEXTS)) + [(3, "repeated id"), (None, "no id")]
    rows += [tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").selectExpr("doc_id + 100", "text").limit(200).collect()]
    return spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, slice int, at string")


def plain_alignment(texts, paths):
    """Per text: A ids, B ids, groups and links, found by the token that covers each byte."""
    a_own, b_own = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a_own.encode_special_tokens = True
    letters = {byte_letter(b): b for b in range(256)}
    for text in texts:
        spaced = " " + (text or "")
        a = a_own.encode(spaced, add_special_tokens=False).ids
        b = b_own.encode(text or "")
        a_bytes = [bytes(letters[c] for c in a_own.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(b_own.id_to_piece(i)[3:5], 16)]) if b_own.is_byte(i) else b_own.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(a_bytes) != spaced.encode() or b"".join(b_bytes) != spaced.encode():
            yield [], [], [], []
            continue
        cover = [[k for k, t in enumerate(tokens) for _ in t] for tokens in (a_bytes, b_bytes)]
        linked = sorted(set(zip(*cover, strict=True)))
        groups, sides = [], [[], []]
        for at in range(len(cover[0])):
            last = [at + 1 == len(c) or c[at + 1] != c[at] for c in cover]
            for side, ids in enumerate((a, b)):
                if last[side]:
                    sides[side].append(ids[cover[side][at]])
            if all(last):
                groups.append("|".join(",".join(map(str, s)) for s in sides))
                sides = [[], []]
        yield a, b, groups, [(a[i], b[j]) for i, j in linked]


def byte_letter(b):
    """The letter that byte-level vocabularies write for a byte."""
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return chr(b) if b in printed else chr(256 + sorted(set(range(256)) - set(printed)).index(b))


def test_statistics_equal_a_plain_alignment(docs, paths):
    rows = docs.collect()
    plain = list(plain_alignment([r["text"] for r in rows], paths))
    counts = Counter(pair for *_, linked in plain for pair in set(linked))
    highest = defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    wanted = [(r["doc_id"], len(a), len(b), len(groups), len(linked), sum(counts[p] == highest[p[0]] for p in linked), sum(counts[p] for p in linked),
               hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for r, (a, b, groups, linked) in zip(rows, plain, strict=True)]
    assert sum(w[1] > 0 for w in wanted) > 200
    got = [tuple(r) for r in alignment_statistics(docs, *paths).collect()]
    assert sorted(map(str, got)) == sorted(map(str, wanted))
    texts = [(r["doc_id"], ";".join(groups)) for r, (_, _, groups, _) in zip(rows, plain, strict=True)]
    assert sorted(map(str, texts)) == sorted(str(tuple(r)) for r in aligned_groups(docs, *paths).collect())


def test_empty_tables(docs, paths):
    assert alignment_statistics(docs.limit(0), *paths).count() == 0
    assert alignment_statistics(docs.where("text is null or text = ''"), *paths).count() == 2
