"""Text counts against plain Python, the language model's probabilities, and verdicts on known junk."""

import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from scorelane.llm.quality import _runs, _scored, count_runs, count_texts, kneser_ney, quality_rules, text_counts

# Made-up texts with unusual white space, repeated lines and symbols.
TEXTS = [None, "", " \n\t", "a b c d e a b c d e f", "x\u00a0y #1 <b>|&", "same line\nsame line\n\nsame line \n", "a " * 40, "é 😀\x0bz\x1cq", "one two three four five six seven " * 3]


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, duplicates = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            duplicates += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), duplicates, len(repeated)


def test_counts(spark, small):
    texts = TEXTS + [r[0] for r in spark.read.parquet(f"{small}/documents.parquet").select("text").collect()]
    for text in texts:
        assert text_counts(text) == plain_counts(text), text and text[:80]


def test_texts_counted_together_do_not_repeat_each_other():
    texts = pa.array([*TEXTS, "one two three four five", "one two three four five", *reversed(TEXTS)])
    assert list(zip(*(c.tolist() for c in count_texts(texts)), strict=True)) == [plain_counts(t) for t in texts.to_pylist()]
    assert [len(c) for c in count_texts(texts[:0])] == [0] * 5


def test_model_leaves_little_for_unseen_trigrams(spark):
    text = "the cat sat on the mat and the dog ate the cat food " * 5
    rows = kneser_ney(count_runs(spark.createDataFrame([("en", text)], "language string, text string"))).toPandas()
    total = rows.groupby(["c0", "c1", "c2", "c3"])["p"].sum()
    assert (rows["p"] > 0).all() and (total <= 1 + 1e-9).all() and total.mean() > 0.7


def test_runs_are_whole_characters_of_any_script(spark):
    texts = [("ru", "дом"), ("ru", "ДОМ"), ("zh", "房子"), ("ja", "房子"), ("ja", "房\t子")]
    rows = count_runs(spark.createDataFrame(texts, "language string, text string")).collect()
    expected = Counter((lang, s[i : i + 5]) for lang, t in texts for s in ["    " + t.replace("\t", " ") + " "] for i in range(len(s) - 4))
    assert {(r["language"], "".join(chr(r[f"c{i}"]) for i in range(5))): r["n"] for r in rows} == expected
    assert len({r["hash"] for r in rows}) == len(expected)


def test_counting_many_texts_takes_little_memory():
    texts = pa.RecordBatch.from_pydict({"language": ["en"] * 60, "text": ["one two three four " * 5_000] * 60})
    tracemalloc.start()
    try:
        counted = sum(batch.column(7).to_numpy().sum() for batch in _runs(iter([texts])))
        assert tracemalloc.get_traced_memory()[1] < 100 << 20
    finally:
        tracemalloc.stop()
    assert counted == 60 * (19 * 5_000 + 1)


def test_scoring_leaves_no_model_behind(tmp_path):
    n = 1_000_000
    pq.write_table(pa.table({"hash": np.arange(n), "log_p": np.full(n, -1, np.float32)}), tmp_path / "part-0.parquet")
    docs = pa.RecordBatch.from_pydict({"doc_id": [1], "language": ["en"], "text": ["one two three four"]})
    tracemalloc.start()
    try:
        assert [batch.num_rows for batch in _scored(iter([docs]), tmp_path.as_uri())] == [1]
        assert tracemalloc.get_traced_memory()[0] < 8 << 20
    finally:
        tracemalloc.stop()


def test_junk_is_rejected_and_clean_text_kept(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text", "lang")
    # Made-up junk: random letters.
    rng = np.random.default_rng(3)
    junk = [(10**6 + i, " ".join("".join(rng.choice(list("qxzkjvw#"), 7)) for _ in range(60)), "en") for i in range(5)]
    extra = [(10**6 + 10 + i, text, None) for i, text in enumerate(TEXTS)]
    out = {r["doc_id"]: r for r in quality_rules(docs.unionByName(spark.createDataFrame(junk + extra, docs.schema))).collect()}
    assert len(out) == docs.count() + len(junk) + len(extra) and not any(out[i]["kept"] for i, _, _ in junk)
    good = [r["doc_id"] for r in spark.read.parquet(f"{small}/labels.parquet").where("quality = 1").collect()]
    passed = [out[i]["kept"] for i in good if i in out and not out[i]["base_failed"]]
    assert np.mean(passed) > 0.98
    assert quality_rules(docs.limit(0)).count() == 0
