"""Mixed sources: targets against a plain water-filling, copies against exact sums."""

import math
from collections import Counter, defaultdict

import pytest

from scorelane.llm.mixing import mixture, sampled_copies


def expected_targets(sizes: dict, weights=(3, 1, 2), share=1.5, most=2.0) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    capped = {s for s in order if not sizes[s]}
    while True:
        left = share * sum(sizes.values()) - most * sum(sizes[s] for s in capped)
        level = left / (sum(weight[s] for s in order if s not in capped) or 1)
        over = {s for s in order if s not in capped and level * weight[s] > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in capped else level * weight[s] for s in order}
        capped |= over


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "w " * (1 + i * i % 97), f"s{'' if i % 3 else i % 7}") for i in range(2000)]
    rows += [(5, "same text", "s"), (5, "same text", "s"), (None, "no id", "s"), (6, None, None), (7, "", "empty"), (8, " \t\n", "empty"),
             (9, "a\x0bb\x1fc\xa0d", "É"), (10, "x " * 30000, None)]
    return spark.createDataFrame([(*r, 1, "z") for r in rows], "doc_id long, text string, source string, size int, position string")


def test_targets_and_copies(docs):
    got = sampled_copies(docs, ["doc_id"]).collect()
    assert len(got) == docs.count()
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
    targets = expected_targets(sizes)
    for r in got:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(targets[r["source"]])
        rate = r["target"] / r["source_size"] if r["source_size"] else 0
        assert math.floor(rate - 1e-6) <= r["copies"] <= math.ceil(rate)
    assert all(abs(taken[s] - targets[s]) <= 2 * largest[s] for s in sizes)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    again = sampled_copies(docs.repartition(5), ["doc_id"]).collect()
    assert Counter(map(str, got)) == Counter(map(str, again))
    assert {r["size"] for r in got if r["row"]["doc_id"] in (9, 10)} >= {2, 30000}


def test_mixture_repeats_whole_rows(docs):
    copies = Counter()
    for r in sampled_copies(docs, docs.columns).collect():
        copies[tuple(r["row"])] += r["copies"]
    mixed = mixture(docs)
    assert mixed.columns == docs.columns and Counter(map(tuple, mixed.collect())) == +copies
    assert mixture(docs.limit(0)).count() == 0


def test_all_sources_at_their_most(docs):
    got = sampled_copies(docs, ["doc_id"], share=2.0).where("size > 0").collect()
    assert {r["copies"] for r in got} == {2}
