"""Benchmark passages against a full dynamic program over every document."""

import random

from scorelane.llm.decontamination import Q, PassageIndex, benchmark_passages, plain


def fewest_edits(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def edited(text, n, rng):
    text = list(text)
    for _ in range(n):
        at = rng.randrange(len(text))
        match rng.randrange(3):
            case 0:
                text[at] = rng.choice("abc xyz")
            case 1:
                del text[at]
            case 2:
                text.insert(at, rng.choice("abc xyz"))
    return "".join(text)


def made_up(rng, words):
    return " ".join("".join(rng.choice("abcde") for _ in range(rng.randint(1, 7))) for _ in range(words))


def test_every_passage_within_budget(spark):
    rng = random.Random(4)
    items = [(i, made_up(rng, n)) for i, n in enumerate((4, 12, 20, 30, 45))] + [(90, None), (91, "short"), (92, "")]
    docs = [(0, None, 1), (1, "", 1), (2, "a", 1)]
    for i in range(60):
        passage = edited(rng.choice(items[:5])[1], rng.randint(0, 22), rng)
        docs.append((10 + i, f"{made_up(rng, rng.randint(0, 40))} {passage.upper()}\n{made_up(rng, rng.randint(0, 40))}", i))
    got = benchmark_passages(
        spark.createDataFrame(docs, "doc_id long, text string, item_id long"),
        spark.createDataFrame(items, "item_id long, text string"), block_bytes=150,
    ).collect()
    budgets = {i: e for i, _, e in PassageIndex([(i, plain(t)) for i, t in items], 0.1).items}
    want = {}
    for doc, text, _ in docs:
        for item, passage in items:
            if passage and len(passage) >= Q and (n := fewest_edits(plain(passage), plain(text))) <= budgets[item]:
                want[doc, item] = n
    assert {(r["doc_id"], r["item_id"]): r["edits"] for r in got} == want and len(want) > 20 and len(got) == len(want)


def test_passage_across_spans_and_empty_tables(spark):
    passage = "the quick brown fox jumps over the lazy dog and runs far away from here"
    long = "word " * (((1 << 20) - 30) // 5) + passage + " end" * 9
    docs = spark.createDataFrame([(1, long)], "doc_id long, text string")
    items = spark.createDataFrame([(5, passage)], "item_id long, text string")
    assert [tuple(r) for r in benchmark_passages(docs, items).collect()] == [(1, 5, 0, ((1 << 20) - 30) // 5)]
    assert benchmark_passages(docs.limit(0), items).count() == benchmark_passages(docs, items.limit(0)).count() == 0
