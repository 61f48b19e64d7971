"""Find personal data in documents, and the words around it that give it away.

Addresses, network addresses, card and phone numbers are found by pattern.  A word
in the same text as such a value can reveal it even when the value is masked.  How much it reveals is
its pointwise mutual information with the value over the corpus, as a share of the
value's own information content: a word seen only with one value reveals all of it.
Words above a threshold are masked wherever they stand in a text with the value: those that reveal all are removed,
others become a general label.

All of this depends on the text alone, so it is worked out once for each distinct text and
joined to the documents by the text's hash; repeated or missing doc_ids do no harm.

Everything here is a DataFrame expression; positions count characters from 0.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelane.llm.tables import saved
from scorelane.sources.tables import load_table

# Possessive repetition and the look-behinds keep the search linear in long runs of one kind of character.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must contain for a pattern to be tried.
HINTS = {"email": r"@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){13}", "phone": r"\+[0-9]"}
KINDS = [*PATTERNS, "term"]
#: Stands for the characters of values where words are read; no text should hold this code point.
BLANK = "\uffff"
#: Distinct texts in which a word must stand with a value before it can be said to reveal it.
MIN_TEXTS = 3
#: Hash values that stand for keys in a first selection.
HASHES = 1 << 18
#: Share of a value's information that a word may reveal.
DISCLOSURE = 0.8


def _valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    octet = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return (
        F.when(kind == "ip", value.rlike(rf"\A{octet}(?:\.{octet}){{3}}\z"))
        .when(kind == "card", F.length(digits).between(14, 19) & F.call_function("luhn_check", digits))
        .when(kind == "phone", F.length(digits).between(10, 15))
        .otherwise(True)
    )


def _text_id() -> Column:
    return F.md5(F.coalesce("text", F.lit("")))


def _hinted() -> Column:
    """Whether a text may hold a value; only such texts have anything to mask."""
    return functools.reduce(Column.__or__, [F.coalesce(F.col("text").rlike(hint), F.lit(False)) for hint in HINTS.values()])


def with_copies(docs: DataFrame) -> DataFrame:
    """Each document's text with its text_id; a null text counts as empty."""
    return docs.select(_text_id().alias("text_id"), F.coalesce("text", F.lit("")).alias("text"))


def possible(key: str, keys: DataFrame) -> Column:
    """True for every ``key`` that is in ``keys`` (a column of the same name), and for few others while there are few keys.

    A fixed number of bits, one per hash value, stands for the keys, so the condition stays small however many keys there are.
    """
    place = F.pmod(F.xxhash64(key), F.lit(HASHES))
    set_bits = keys.select(F.shiftright(place, 6).alias("at"), place.bitwiseAND(63).cast("int").alias("bit"))
    set_bits = dict(set_bits.groupBy("at").agg(F.bit_or(F.expr("shiftleft(1L, bit)"))).collect())
    table = F.lit([set_bits.get(i, 0) for i in range(HASHES // 64)]).cast("array<long>")
    return F.getbit(F.get(table, F.shiftright(place, 6).cast("int")), place.bitwiseAND(63).cast("int")) == 1


def personal_values(texts: DataFrame) -> DataFrame:
    """One row per value found: text_id, kind, start, end, value.

    Matches of a kind do not overlap and are taken from the left; those that fail their check (octets, digits,
    Luhn sum) are dropped.  ``texts`` needs a unique text_id and text.
    """
    text = F.col("text")
    tried = [
        F.struct(F.lit(kind).alias("kind"), F.when(text.rlike(HINTS[kind]), F.split(text, pattern, -1)).alias("gaps"),
                 F.when(text.rlike(HINTS[kind]), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).alias("values"))
        for kind, pattern in PATTERNS.items()
    ]
    found = texts.where(text.rlike("[0-9@]")).select("text_id", F.explode(F.array(*tried)).alias("x")).where(F.size("x.values") > 0)
    gaps = F.transform("x.gaps", F.length)
    found = found.select("text_id", "x.kind", F.posexplode(F.arrays_zip(gaps.alias("skipped"), F.col("x.values").alias("value"))))
    found = found.select("text_id", "kind", "pos", "col.*").toDF("text_id", "kind", "pos", "skipped", "value").where("value is not null")
    upto = Window.partitionBy("text_id", "kind").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    found = found.withColumn("end", F.sum(F.col("skipped") + F.length("value")).over(upto))
    found = found.withColumn("start", F.col("end") - F.length("value"))
    return found.where(_valid(F.col("kind"), F.col("value"))).select("text_id", "kind", "start", "end", "value")


def _replaced(docs: DataFrame, spans: DataFrame, label: Column) -> DataFrame:
    """``docs`` (text_id, text and others) with each span replaced by its label, which may use its columns and ``from``.

    ``from`` is where a span begins to cover text that no earlier span covers.
    """
    earlier = Window.partitionBy("text_id").orderBy("start", "end", "kind").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("from", F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0))))
    spans = spans.where("end > from").groupBy("text_id").agg(F.array_sort(F.collect_list(F.struct("from", "end", label.alias("label")))).alias("_spans"))
    # Stored, the spans are joined as they are, so that many copies of one text need not meet in one task.
    spans = saved(docs.sparkSession, spans, "text-spans")
    pieces = F.transform("_spans", lambda s, i: F.concat(
        F.substring(F.col("text"), F.when(i == 0, 0).otherwise(F.get("_spans", i - 1)["end"]).cast("int") + 1,
                    (s["from"] - F.when(i == 0, 0).otherwise(F.get("_spans", i - 1)["end"])).cast("int")),
        s["label"],
    ))
    rest = F.substring(F.col("text"), F.element_at("_spans", -1)["end"].cast("int") + 1, F.length("text"))
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(F.concat(F.array_join(pieces, ""), rest))
    return docs.join(spans, "text_id", "left").withColumn("text", text).drop("_spans")


def _words(texts: DataFrame) -> DataFrame:
    """Words of three or more characters that touch no blanked value: text_id, term, start, end."""
    words = texts.select("text_id", F.posexplode(F.split("text", r"\s")).alias("pos", "word"))
    upto = Window.partitionBy("text_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    words = words.withColumn("end", F.sum(F.length("word")).over(upto) + F.col("pos"))
    words = words.where((F.length("word") > 2) & ~F.contains("word", F.lit(BLANK)))
    return words.select("text_id", F.lower("word").alias("term"), (F.col("end") - F.length("word")).alias("start"), "end")


def _vocabulary(text: str) -> Column:
    """The distinct words of a text in lower case."""
    return F.array_distinct(F.split(F.lower(text), r"\s"))


def texts_with_terms(texts: DataFrame, copies: DataFrame, terms: DataFrame) -> DataFrame:
    """term, with_term: in how many distinct texts a word stands, for all of ``terms`` and some others.

    ``texts`` may repeat; ``copies`` has text_id and n for each distinct text.  All rows are counted, and then those of repeated texts taken off
    but for one, so that only repeated texts are brought together.
    """
    copied = copies.where("n > 1")
    again = texts.where(possible("text_id", copied)).join(copied, "text_id").dropDuplicates(["text_id"])
    weighed = texts.select("text", F.lit(1).cast("long").alias("weight")).unionByName(again.select("text", (1 - F.col("n")).alias("weight")))
    words = weighed.select(F.explode(_vocabulary("text")).alias("term"), "weight").where(possible("term", terms))
    return words.groupBy("term").agg(F.sum("weight").alias("with_term"))


def disclosing_terms(docs: DataFrame, texts: DataFrame, values: DataFrame, disclosure: float = DISCLOSURE, min_texts: int = MIN_TEXTS) -> DataFrame:
    """Words that reveal too much of a value in their text, wherever they stand in it: text_id, start, end, revealed (0 to 1).

    ``texts`` are the distinct texts of ``docs`` that may hold values.  Counts are of distinct texts, so copies of a document are no evidence.
    """
    spark = docs.sparkSession
    copies = saved(spark, with_copies(docs).groupBy("text_id").agg(F.count("*").alias("n")), "text-copies")
    of = copies.count()
    often = values.groupBy("value").agg(F.count_distinct("text_id").alias("with_value")).where(F.col("with_value").between(min_texts, of - 1))
    holders = saved(spark, values.join(often, "value").select("text_id", "value", "with_value").distinct(), "value-holders")
    held = holders.select("text_id").distinct()
    blank = F.repeat(F.lit(BLANK), (F.col("end") - F.col("from")).cast("int"))
    blanked = saved(spark, _replaced(texts.join(held, "text_id", "left_semi"), values.join(held, "text_id", "left_semi"), blank), "blanked-texts")

    words = blanked.select("text_id", F.explode(_vocabulary("text")).alias("term")).where((F.length("term") > 2) & ~F.contains("term", F.lit(BLANK)))
    pairs = words.join(holders, "text_id").groupBy("value", "with_value", "term").agg(F.count("*").alias("both")).where(F.col("both") >= min_texts)
    revealed = lambda with_term: F.log2(of * F.col("both") / (F.col("with_value") * F.col(with_term))) / F.log2(of / F.col("with_value"))
    # A word stands in at least as many texts as among those with values, which rules out common words before all texts are read.
    pairs = pairs.join(words.groupBy("term").agg(F.count("*").alias("at_least")), "term").where(revealed("at_least") >= disclosure)
    pairs = saved(spark, pairs.drop("at_least"), "words-with-values")
    known = pairs.join(texts_with_terms(with_copies(docs), copies, pairs.select("term").distinct()), "term")
    known = saved(spark, known.select("value", "term", revealed("with_term").alias("revealed")).where(F.col("revealed") >= disclosure), "terms")

    # Only now are places looked up, in the texts that hold a value and one of its words.
    known = holders.join(known, "value").groupBy("text_id", "term").agg(F.max("revealed").alias("revealed"))
    listed = known.groupBy("text_id").agg(F.collect_list("term").alias("listed"))
    hits = blanked.join(listed, "text_id").where(F.arrays_overlap(_vocabulary("text"), "listed")).select("text_id", "text")
    return _words(hits).join(known, ["text_id", "term"]).select("text_id", "start", "end", "revealed")


def personal_spans(docs: DataFrame, disclosure: float = DISCLOSURE, min_texts: int = MIN_TEXTS) -> DataFrame:
    """Everything to mask in each distinct text: text_id, kind, start, end, revealed (null for values found by pattern)."""
    hinted = with_copies(docs).where(_hinted())
    texts = saved(docs.sparkSession, hinted.dropDuplicates(["text_id"]), "hinted-texts")
    values = saved(docs.sparkSession, personal_values(texts), "personal-values")
    terms = disclosing_terms(docs, texts, values, disclosure, min_texts).withColumn("kind", F.lit("term"))
    own = values.select("text_id", "kind", "start", "end", F.lit(None).cast("double").alias("revealed"))
    return saved(docs.sparkSession, own.unionByName(terms), "personal-spans")


def _listed(kinds: list[str]) -> Column:
    """The spans of these kinds as kind:start:end, by start, then kind."""
    span = F.struct("start", F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("rank"), "kind", "end")
    spans = F.array_sort(F.collect_list(F.when(F.col("kind").isin(kinds), span)))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(docs: DataFrame, disclosure: float = DISCLOSURE, min_texts: int = MIN_TEXTS) -> DataFrame:
    """One row per document: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans, n_term.

    ``spans`` lists all spans as kind:start:end by start, then kind; ``base_sha256`` is the SHA-256 of the same list
    without terms.  A null text counts as empty.  ``docs`` needs doc_id and text.
    """
    counts = [F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in KINDS]
    found = personal_spans(docs, disclosure, min_texts).groupBy("text_id").agg(*counts, _listed([*PATTERNS]).alias("base"), _listed(KINDS).alias("spans"))
    found = saved(docs.sparkSession, found, "text-spans")
    none = [F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return docs.select(F.col("doc_id").cast("long"), _text_id().alias("text_id")).join(found, "text_id", "left").select(
        "doc_id", *none[:-1], F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"), none[-1]
    )


def masked(docs: DataFrame, disclosure: float = DISCLOSURE, min_texts: int = MIN_TEXTS) -> DataFrame:
    """``docs`` with personal values replaced by their kind in brackets, and revealing words generalised or removed.

    Overlapping spans are masked together.  Other columns and documents stay as they are.
    """
    label = F.when(F.col("kind") != "term", F.concat(F.lit("["), F.upper("kind"), F.lit("]"))).when(F.col("revealed") >= 1, "").otherwise("[WORD]")
    label = F.when(F.col("from") == F.col("start"), label).otherwise("")
    changed = _replaced(docs.where(_hinted()).withColumn("text_id", _text_id()), personal_spans(docs, disclosure, min_texts), label)
    return changed.select(*docs.columns).unionByName(docs.where(~_hinted()))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of all documents."""
    return personal_data(load_table(spark, data_dir, "documents"))
