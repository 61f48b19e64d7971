"""Tokens of lower-casing word tokenizers, encoded once per distinct pre-token.

Such a tokenizer drops white space and encodes runs of letters, single digits and
runs of other characters apart from each other, so the tokens of a text are those
of its pre-tokens, one after another.  Texts are split and looked up as Arrow arrays,
many at a time.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: Distinct pre-tokens whose ids a worker keeps; frequent ones come early, so later ones are encoded anew.
KEPT_WORDS = 1 << 20
#: Bytes of text that are split together, unless one text is longer.
SPLIT_AT_ONCE = 2 << 20

# Characters that lower-casing and Unicode composition treat alike in Arrow and in the tokenizer.
_PLAIN = r"\t-\r -~\x{a0}-\x{12f}\x{131}-\x{24f}\x{2010}-\x{2027}\x{2030}-\x{205e}\x{20ac}"
_NOT_PLAIN = rf"[^{_PLAIN}]|<\|"
# The parts of a word that are not runs of letters.
_APART = r"'s|'t|'re|'ve|'m|'ll|'d|\p{N}|[^\t-\r \x{a0}\p{L}\p{N}]+"
_SPACE = regex.compile(r"\p{White_Space}+")


def pre_tokens(texts: pa.StringArray) -> tuple[np.ndarray, pa.StringArray]:
    """Where each text's pre-tokens begin (and, last, where all end), and the pre-tokens of all texts.

    A text with characters outside the plain ones is only cut at white space.  A null text has none.
    """
    texts = pc.fill_null(texts, "")
    odd = pc.match_substring_regex(texts, _NOT_PLAIN).to_numpy(zero_copy_only=False)
    plain = pc.utf8_lower(texts.filter(pa.array(~odd)))
    words = pc.utf8_split_whitespace(pc.replace_substring_regex(plain, _APART, r" \0 "))
    if odd.any():
        cut = pa.array([_SPACE.split(t) for t in texts.filter(pa.array(odd)).to_pylist()], words.type)
        order = np.empty(len(odd), np.int64)
        order[np.concatenate([np.flatnonzero(~odd), np.flatnonzero(odd)])] = np.arange(len(odd))
        words = pa.concat_arrays([words, cut]).take(pa.array(order))
    bounds, words = words.offsets.to_numpy() - words.offsets[0].as_py(), words.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    return before[bounds], words.filter(filled)


def in_slices(batch: pa.RecordBatch, column: str = "text", at_once: int = SPLIT_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in order, in parts with a bounded amount of text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // at_once
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in pairwise(edges):
        yield batch.slice(a, b - a)


@functools.lru_cache(maxsize=2)
def tokenizer(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    loaded = Tokenizer.from_file(path)
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


def encoded_words(words: list[str], path: str) -> dict[str, bytes]:
    """Little-endian unsigned 32-bit token ids of distinct pre-tokens.

    Runs of lower-case letters are encoded many at a time, as one text, which costs far less than one by one.
    """
    own, out = tokenizer(path), {}
    letters = [w for w in words if w.isalpha() and w.islower()]
    for at in range(0, len(letters), 512):
        some = letters[at : at + 512]
        found = own.encode(" ".join(some), add_special_tokens=False)
        if found.word_ids[-1] == len(some) - 1:  # else one of them was split; they are encoded one by one below
            ids, cuts = np.array(found.ids, "<u4").tobytes(), np.searchsorted(found.word_ids, np.arange(len(some) + 1)).tolist()
            out.update((w, ids[4 * a : 4 * b]) for w, (a, b) in zip(some, pairwise(cuts), strict=True))
    left = [w for w in words if w not in out]
    out.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(left, own.encode_batch_fast(left, add_special_tokens=False), strict=True))
    return out


@functools.lru_cache(maxsize=1)
def _kept(path: str) -> dict[str, bytes]:
    """This worker's table of encoded pre-tokens."""
    return {}


def encoded(texts: pa.StringArray, path: str) -> Iterator[bytes]:
    """All token ids of each text, as little-endian unsigned 32-bit integers."""
    bounds, words = pre_tokens(texts)
    coded, kept = words.dictionary_encode(), _kept(path)
    distinct = coded.dictionary.to_pylist()
    new = encoded_words([w for w in distinct if w not in kept], path)
    found = [kept.get(w) or new.get(w, b"") for w in distinct]
    if len(kept) < KEPT_WORDS:
        kept.update(new)
    sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
    starts = np.cumsum(sizes) - sizes
    at = coded.indices.to_numpy()
    ends = np.cumsum(sizes[at])
    pool, taken = np.frombuffer(b"".join(found), "<u4"), sizes[at]
    ids = pool[np.repeat(starts[at] - ends + taken, taken) + np.arange(taken.sum())].tobytes()
    for a, b in pairwise((4 * np.concatenate([[0], ends])[bounds]).tolist()):
        yield ids[a:b]
