"""Quality rules for documents: simple text counts and a language model's perplexity.

The model is an interpolated modified Kneser-Ney model of runs of five characters, one for
every language, counted and smoothed by Spark over the whole corpus.  Characters of all
scripts count whole, and perplexity is that of a word.  A document's text must not vouch for itself, so each of its runs is
judged as if that one occurrence had not been counted.

A document is rejected if its perplexity lies outside its language's band: above for
debris such as symbols or shouting, below for text that says the same over and over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as pa_dataset
import xxhash
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelane import storage
from scorelane.llm.tables import saved
from scorelane.llm.tokens import in_slices
from scorelane.llm.words import runs
from scorelane.sources.tables import load_table

#: Characters in a run; the last one is predicted from the others.
ORDER = 5
CHARACTERS = [f"c{i}" for i in range(ORDER)]
#: Characters that a task gathers before it counts their runs; each takes about 20 bytes of a worker's memory meanwhile.
COUNTED_AT_ONCE = 2_000_000
#: Bytes of text that are scored together, unless one text is longer.
SCORED_AT_ONCE = 1 << 20
#: Words in a block; a document's perplexity is the median of its blocks'.
BLOCK = 16
#: A document may be off the median of its language by this share of log-perplexity ...
SLACK = 0.02
#: ... and by this many robust standard deviations of a text of its length.
DEVIATIONS = 4.5

_SPACE, _SYMBOLS = b" \t\n\r\x0b\x0c", b"#*$%&|<>"
#: By code point, 128 for all others: ASCII punctuation alone is no word, so it makes the words beside it dearer.
_IN_WORD = np.array([chr(i).isalnum() for i in range(128)] + [True])
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def characters(text: str) -> np.ndarray:
    """Code points of a text with four spaces before and one after it; ASCII white space counts as a space."""
    s = np.frombuffer((" " * (ORDER - 1) + text + " ").encode("utf-32-le"), np.uint32)
    return np.where((s >= 9) & (s <= 13), np.uint32(32), s)


def run_hashes(chars: np.ndarray, language: str) -> np.ndarray:
    """A 64-bit hash for the run that begins at each character, different in each language."""
    h = np.full(len(chars) - ORDER + 1, xxhash.xxh3_64_intdigest(language.encode()), np.uint64)
    for i in range(ORDER):
        h = h * _FACTOR + chars[i : i + len(h)]
    return h


def _counted(language: str, texts: list[np.ndarray]) -> pa.RecordBatch:
    coded = pa.array(np.concatenate([run_hashes(t, language) for t in texts])).dictionary_encode()
    codes = coded.indices.to_numpy()
    # Codes ascend in the order of first appearance.
    first = np.searchsorted(np.maximum.accumulate(codes), np.arange(len(coded.dictionary), dtype=codes.dtype))
    first += (ORDER - 1) * np.searchsorted(np.cumsum([len(t) - ORDER + 1 for t in texts]), first, side="right")
    chars = np.concatenate(texts).view(np.int32)
    columns = [pa.array(coded.dictionary.to_numpy().view(np.int64)), *(pa.array(chars[first + i]) for i in range(ORDER)), pa.array(np.bincount(codes))]
    return pa.RecordBatch.from_arrays([pa.array([language] * len(first), pa.string()), *columns], ["language", "hash", *CHARACTERS, "n"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        waiting: dict[str, list[np.ndarray]] = {}
        size = 0
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            chars = characters(text.as_py() or "")
            waiting.setdefault(language, []).append(chars)
            size += len(chars)
            if size > COUNTED_AT_ONCE:
                yield from (_counted(*x) for x in waiting.items())
                waiting, size = {}, 0
        yield from (_counted(*x) for x in waiting.items())
    # Workers live on after a task, and the next ones need the room.
    pa.default_memory_pool().release_unused()


def count_runs(docs: DataFrame) -> DataFrame:
    """How often each run of characters occurs in each language: language, hash, c0 to c4 (code points), n."""
    schema = f"language string, hash long, {', '.join(f'{c} int' for c in CHARACTERS)}, n long"
    return docs.select("language", "text").mapInArrow(_runs, schema).groupBy("language", "hash", *CHARACTERS).agg(F.sum("n").alias("n"))


def _with_discounts(level: DataFrame) -> DataFrame:
    """Add the modified Kneser-Ney discounts d1, d2 and d3 (for three or more) of each language."""
    seen = level.groupBy("language").agg(*[F.count_if(F.col("n") == i).alias(f"n{i}") for i in range(1, 5)])
    y = F.try_divide("n1", F.col("n1") + 2 * F.col("n2"))
    found = [i - (i + 1) * y * F.try_divide(f"n{i + 1}", f"n{i}") for i in range(1, 4)]
    discounts = [
        F.coalesce(F.least(F.greatest(d, F.lit(0.1)), F.lit(i - 0.05)), F.lit(usual)).alias(f"d{i}")
        for i, (d, usual) in enumerate(zip(found, (0.5, 0.75, 0.9), strict=True), 1)
    ]
    return level.join(F.broadcast(seen.select("language", *discounts)), "language")


def _discount(n: Column) -> Column:
    return F.when(n <= 0, 0.0).when(n == 1, F.col("d1")).when(n == 2, F.col("d2")).otherwise(F.col("d3"))


def kneser_ney(counts: DataFrame) -> DataFrame:
    """Add to counted runs the probability ``p`` of the last character after the others, and ``p_others``.

    ``p_others`` is that probability with one occurrence of the run less.  Shorter runs, to which rare ones fall back,
    count once for each character found before them.
    """
    levels = [counts]
    for k in range(1, ORDER):
        levels.append(levels[-1].groupBy("language", *CHARACTERS[k:]).agg(F.count("*").alias("n")))
    shorter = None
    for k in reversed(range(ORDER)):
        level = _with_discounts(levels[k])
        if shorter is None:
            level = level.withColumns({"lower": F.lit(1 / 0x110000), "lower_others": F.lit(1 / 0x110000)})
        else:
            level = level.join(shorter, ["language", *CHARACTERS[k + 1 :]])
        n, after = F.col("n"), Window.partitionBy("language", *CHARACTERS[k:-1])
        level = level.withColumns({"total": F.sum("n").over(after), "spare": F.sum(_discount(n)).over(after)})
        p = (n - _discount(n) + F.col("spare") * F.col("lower")) / F.col("total")
        # The last occurrence of a run takes one from the count of the shorter run, too.
        lower = F.when(n == 1, F.col("lower_others")).otherwise(F.col("lower"))
        spare = F.col("spare") - _discount(n) + _discount(n - 1)
        others = F.when(F.col("total") > 1, (n - 1 - _discount(n - 1) + spare * lower) / (F.col("total") - 1)).otherwise(lower)
        if k:
            shorter = level.select("language", *CHARACTERS[k:], p.alias("lower"), others.alias("lower_others"))
    return level.select(*counts.columns, p.alias("p"), others.alias("p_others"))


def _model(path: str) -> tuple[pd.Index, np.ndarray]:
    files, base = arrow_fs.FileSystem.from_uri(path)
    table = pa_dataset.dataset(base, filesystem=files, format="parquet").to_table()
    # An index finds a run by its hash, many times faster than a search among sorted ones.
    return pd.Index(table["hash"].to_numpy()), table["log_p"].to_numpy()


def text_words(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Where each text's words begin (and, last, where all end), and a number for each word, the same for equal words."""
    split = pc.ascii_split_whitespace(texts)
    bounds, words = split.offsets.to_numpy() - split.offsets[0].as_py(), split.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    return before[bounds], words.filter(filled).dictionary_encode().indices.to_numpy()


def repeated_words(bounds: np.ndarray, words: np.ndarray) -> np.ndarray:
    """For each text, its words in five-word windows that occur twice or more in it."""
    of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    windows = runs(words.astype(np.uint64), 5)
    inside = np.flatnonzero(of[: len(windows)] == of[len(of) - len(windows) :])
    keys = windows[inside] + of[inside].astype(np.uint64) * _FACTOR
    starts = inside[pd.Series(keys).duplicated(keep=False).to_numpy()]
    covered = np.zeros(len(words), bool)
    for i in range(5):
        covered[starts + i] = True
    return np.bincount(of[covered], minlength=len(bounds) - 1)


def count_texts(texts: pa.StringArray) -> list[np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text; a null text counts as empty."""
    texts = pc.fill_null(texts, "")
    bounds, words = text_words(texts)
    chars, symbols, lines = [], [], []
    for text in texts.to_pylist():
        data = text.encode()
        chars.append(len(text) - len(data) + len(data.translate(None, _SPACE)))
        symbols.append(len(data) - len(data.translate(None, _SYMBOLS)))
        filled = [line for line in data.split(b"\n") if line.strip()]
        lines.append(len(filled) - len(set(filled)))
    return [np.diff(bounds), *(np.array(x, np.int64) for x in (chars, symbols, lines)), repeated_words(bounds, words)]


def text_counts(text: str | None) -> tuple[int, ...]:
    """The counts of a single text."""
    return tuple(int(c[0]) for c in count_texts(pa.array([text], pa.string())))


def word_starts(chars: np.ndarray) -> np.ndarray:
    """Where each word has its first letter; a word lies between spaces and has a character besides ASCII punctuation."""
    inside = _IN_WORD[np.minimum(chars, 128)]
    begins = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
    return begins[np.diff(np.cumsum(chars == 32, dtype=np.int32)[begins], prepend=-1) > 0]


def log_perplexity(logs: np.ndarray, words: np.ndarray) -> float:
    """Negative log-probability of a word: the median over blocks of about ``BLOCK`` words, so that a quotation does not decide.

    ``words`` tells where each word begins in ``logs``.
    """
    edges = np.linspace(0, len(words), max(1, len(words) // BLOCK) + 1).astype(np.int64)
    starts = np.append(0, words[edges[1:-1]])
    return -float(np.median(np.add.reduceat(logs, starts, dtype=np.float64) / np.maximum(np.diff(edges), 1)))


def _scored(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    # Each task reads the model anew: a worker that kept it would carry it through all later steps.
    index, log_p = _model(model)
    for batch in batches:
        for some in in_slices(batch, at_once=SCORED_AT_ONCE):
            texts = [characters(text or "") for text in some.column("text").to_pylist()]
            hashes = [run_hashes(t, language) for language, t in zip(some.column("language").to_pylist(), texts, strict=True)]
            ends = np.cumsum([len(h) for h in hashes])
            found = np.split(log_p[index.get_indexer(np.concatenate(hashes).view(np.int64))], ends[:-1]) if hashes else []
            perplexity = [log_perplexity(logs, word_starts(t[ORDER - 1 :])) for logs, t in zip(found, texts, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [some.column("doc_id"), some.column("language"), *(pa.array(c, pa.int64()) for c in count_texts(some.column("text"))), pa.array(perplexity, pa.float64())],
                ["doc_id", "language", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "log_perplexity"],
            )
    del index, log_p
    pa.default_memory_pool().release_unused()


def quality_rules(docs: DataFrame, slack: float = SLACK, deviations: float = DEVIATIONS) -> DataFrame:
    """One row per document: doc_id, five text counts, base_failed, kept, language, log_perplexity and its band.

    ``n_words`` counts runs of characters other than ASCII white space, ``word_chars`` their characters,
    ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` lines that repeat an earlier one, and
    ``n_repeat_words`` words in five-word windows that occur twice or more.  ``base_failed`` marks documents with
    fewer than ten words or over 20% repeated ones; ``kept`` is false for these and for those whose perplexity is
    outside the band of their language.  A null text counts as empty, a null language as one of its own.
    ``docs`` needs a unique doc_id, text and lang.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("language"), "text")
    model = storage.fresh_dir(spark, "language-model")
    runs_found = kneser_ney(saved(spark, count_runs(docs), "character-runs"))
    runs_found.select("hash", F.log("p_others").cast("float").alias("log_p")).write.parquet(model)
    schema = "doc_id long, language string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_perplexity double"
    rows = saved(spark, docs.mapInArrow(lambda b: _scored(b, model), schema), "quality")

    usable = rows.where("n_words >= 10")
    middle = usable.groupBy("language").agg(F.percentile_approx("log_perplexity", 0.5, 10_000).alias("middle"))
    off = usable.join(F.broadcast(middle), "language").withColumn("off", F.abs(F.col("log_perplexity") - F.col("middle")) * F.sqrt("n_words"))
    spread = off.groupBy("language", "middle").agg((1.4826 * F.percentile_approx("off", 0.5, 10_000)).alias("spread"))
    allowed = F.lit(slack) * F.col("middle") + F.lit(deviations) * F.col("spread") / F.sqrt(F.greatest("n_words", F.lit(1)))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        rows.join(F.broadcast(spread), "language", "left")
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), "language",
            "log_perplexity", (F.col("middle") - allowed).alias("lowest"), (F.col("middle") + allowed).alias("highest"),
        )
        .withColumn("kept", F.expr("not base_failed and coalesce(log_perplexity between lowest and highest, true)"))
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdicts of all documents."""
    return quality_rules(load_table(spark, data_dir, "documents"))
