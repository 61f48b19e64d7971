"""Personal data against plain pattern searches in Python."""

import hashlib
import math
import random
import re

from pyspark.sql import functions as F

from corpus_pipeline import keep_good_text
from scorelane.llm.privacy import masked, personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            ok = {"email": True, "ip": all(int(x) < 256 for x in m[0].split(".") if x.isdigit()) if kind == "ip" else False,
                  "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]
            if ok:
                found.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(x[2] for x in sorted(found))


# Invented values: none belongs to a person.
ROWS = [
    None, "", "no data", "é😀 mail a.b+c@x-y.example.com, then a@b and a@b.c@d.e and x@y.zz%q@r.st",
    "hosts 10.0.0.1 256.1.1.1 1.2.3.4.5.6.7.8 0001.002.3.255 9.9.9",
    "cards 4111 1111 1111 1111 and 4111-1111-1111-1112 then 12345 and 4111 1111 1111 1111 12",
    "call +1 (555) 010-9999 or +44 20 7946 0958. or +1 2 or +123456789012345678 4242424242424242",
    "@" * 50 + "1" * 40_000 + " " + "a" * 40_000 + "@b.c", "+1" + " " * 500 + "2 a@b.co\nc@d.ef",
]


def test_patterns(spark, small):
    rows = list(enumerate(ROWS))
    rows += [tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").selectExpr("doc_id + 100", "text").collect()]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, kind string, start int")
    got = {r["doc_id"]: r for r in personal_data(df).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        want = expected(text)
        assert ",".join(s for s in got[i]["spans"].split(",") if not s.startswith("term:")) == want, text and text[:200]
        assert got[i]["base_sha256"] == hashlib.sha256(want.encode()).hexdigest()
        assert got[i]["n_email"] == want.count("email:") and got[i]["n_phone"] == want.count("phone:")


def test_revealing_words_are_masked(spark):
    # Invented people and addresses; "zebulon" appears only beside one address, "mail" beside many.
    rows = [(i, f"note {i} mail zebulon at z@example.com today {i}") for i in range(4)]
    rows += [(10 + i, f"note {i} mail someone{i} at p{i}@example.com today") for i in range(30)]
    rows += [(50, None), (51, "zebulon mail today at noon")]
    df = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, n int")
    out = {r["doc_id"]: r["text"] for r in masked(df).collect()}
    assert out[2] == "note 2 mail  at [EMAIL] today 2" or out[2] == "note 2 mail [WORD] at [EMAIL] today 2"
    assert out[11] == "note 1 mail someone1 at [EMAIL] today" and out[50] is None and out[51] == "zebulon mail today at noon"
    assert masked(df.limit(0)).columns == df.columns and personal_data(df.limit(0)).count() == 0


def test_revealing_words_far_from_the_value_are_masked(spark):
    # Invented people and addresses; the name never stands near the address, and stands twice in each text.
    far = "plain words between " * 20
    rows = [(i, f"Zebulon wrote {far} z@example.com {far} said zebulon {i}") for i in range(4)]
    rows += [(10 + i, f"someone wrote {far} p{i}@example.com {far} said nobody {i}") for i in range(40)]
    out = {r["doc_id"]: r["text"] for r in masked(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(out[i] == f" wrote {far} [EMAIL] {far} said  {i}" for i in range(4))
    assert out[12] == f"someone wrote {far} [EMAIL] {far} said nobody 2"


def test_repeated_rows_and_missing_ids(spark):
    # Invented addresses.
    text = "mail a@example.com or b@example.com now"
    df = spark.createDataFrame([(1, text), (1, text), (1, "c@example.com too"), (None, text), (None, None)], "doc_id long, text string")
    hidden = "mail [EMAIL] or [EMAIL] now"
    assert sorted(map(str, (r["text"] for r in masked(df).collect()))) == sorted(["None", "[EMAIL] too", hidden, hidden, hidden])
    assert sorted(r["spans"] for r in personal_data(df).collect()) == ["", "email:0:13", *["email:5:18,email:22:35"] * 3]


def test_documents_without_id_stay_in_the_pipeline(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").where("doc_id < 400")
    some = docs.withColumn("doc_id", F.when(F.col("doc_id") % 5 > 0, F.col("doc_id")))
    want, got = (keep_good_text(spark, x, small) for x in (docs, some))
    assert sorted(r["text"] for r in got.select("text").collect()) == sorted(r["text"] for r in want.select("text").collect())
    assert got.where("doc_id is null").count() == 0


def test_terms_equal_a_plain_calculation(spark):
    rng = random.Random(4)
    # Made-up addresses, each with a name that often stands in the same text, among common and rare words.
    texts = []
    for i in range(400):
        own = rng.randrange(12)
        words = [rng.choice(["the", "of", "some", f"rare{rng.randrange(60)}", f"Word{rng.randrange(25)}"]) for _ in range(12)]
        if own < 9:
            words += [f"user{own}@example.org"] + [f"Name{own}"] * (rng.random() < 0.9) + ["shared@example.org"] * (rng.random() < 0.3)
        rng.shuffle(words)
        texts.append(" ".join(words))
    texts = sorted(set(texts))
    held = {t: set(re.findall(r"\S+@\S+", t)) for t in texts}
    vocabulary = {t: {w.lower() for w in t.split() if len(w) > 2 and "@" not in w} for t in texts}
    n = len(texts)
    count = lambda word, value=None: sum(word in vocabulary[t] and (value is None or value in held[t]) for t in texts)
    terms = {}
    for value in set().union(*held.values()):
        with_value = sum(value in h for h in held.values())
        for word in set().union(*(vocabulary[t] for t in texts if value in held[t])):
            both = count(word, value)
            if with_value >= 3 and both >= 3 and math.log2(n * both / (with_value * count(word))) / math.log2(n / with_value) >= 0.8:
                terms.setdefault(value, set()).add(word)
    wanted = {i: sorted(m.start() for m in re.finditer(r"\S+", t) if any(m[0].lower() in terms.get(v, ()) for v in held[t])) for i, t in enumerate(texts)}
    got = personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: [int(s.split(":")[1]) for s in r["spans"].split(",") if s.startswith("term")] for r in got} == wanted
    assert sum(map(len, wanted.values())) > 150
