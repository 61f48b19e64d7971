"""Allow or block web addresses by listed rules and by rules mined from labelled ones.

A listed rule names a host and the beginning of a path.  For all other addresses,
Spark's FP-growth finds combinations of host labels and path parts that go with
blocked addresses.  Combinations below a support or confidence are pruned, as are those
that only narrow another one.  Each remaining combination is entered in an inverted
index under its least common token, so an address meets few of them.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelane.llm.tables import saved
from scorelane.sources.tables import load_table

#: (verdict, host and beginning of the path)
LISTED = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]
MIN_SUPPORT, MIN_CONFIDENCE = 0.005, 0.95
_BLOCKED = "verdict:block"
_ADDRESS = r"(?s)\A.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of an address; both empty if it is null or has no ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, _ADDRESS, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, _ADDRESS, 2)


def listed_rule(rules: list[tuple[str, str]]) -> Column:
    """The longest rule, as struct(rule, verdict), that fits the columns host and path; null if none does."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r)):
        host, slash, path = rule.partition("/")
        fit = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(slash + path))
        fits.append(F.when(fit, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def url_tokens() -> Column:
    """Distinct host labels and path parts of the columns host and path."""
    host = F.transform(F.split("host", r"\."), lambda x: F.concat(F.lit("host:"), x))
    path = F.transform(F.split("path", "/"), lambda x: F.concat(F.lit("path:"), x))
    return F.filter(F.array_distinct(F.concat(host, path)), lambda x: F.length(x) > 5)


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """(tokens, confidence) of the combinations that mark blocked addresses.

    ``labelled`` has tokens (distinct strings) and blocked.  ``min_support`` is the least share of all labelled
    rows that are blocked and hold the combination.  No labelled rows give no rules.
    """
    items = labelled.select(F.when(F.col("blocked"), F.array_append("tokens", _BLOCKED)).otherwise(F.col("tokens")).alias("items"))
    found = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items).associationRules
    found = found.where(F.array_contains("consequent", _BLOCKED)).select(F.array_sort("antecedent").alias("tokens"), "confidence")
    found = saved(labelled.sparkSession, found, "url-rules")
    wider, own = found.select(F.col("tokens").alias("fewer")), found.withColumn("token", F.explode("tokens"))
    inside = own.join(wider.withColumn("token", F.element_at("fewer", 1)), "token").where(
        (F.size("fewer") < F.size("tokens")) & (F.size(F.array_except("fewer", "tokens")) == 0)
    )
    return found.join(inside.select("tokens").distinct(), "tokens", "left_anti")


def indexed(rules: DataFrame, labelled: DataFrame) -> DataFrame:
    """Rules with ``entry``, the token of theirs that is least common among the labelled addresses."""
    own = rules.withColumn("token", F.explode("tokens"))
    common = labelled.select(F.explode("tokens").alias("token")).groupBy("token").count()
    first = own.join(common, "token").groupBy("tokens", "confidence").agg(F.min(F.struct("count", "token")).getField("token").alias("entry"))
    return first.withColumnRenamed("tokens", "needed")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]] = LISTED, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, confidence.

    A listed rule decides for its host and all subdomains if the path begins as the rule's; the longest wins.
    These decisions are also the labels from which further combinations are mined, and a page without a listed
    rule is blocked if it holds one of them (``confidence`` is the highest), else allowed.  A null address or one
    without ``://`` has an empty host and path and is allowed.  ``pages`` needs a unique page_id and url.
    """
    host, path = host_and_path(F.col("url"))
    judged = pages.select(F.col("page_id").cast("long"), host.alias("host"), path.alias("path"))
    judged = judged.withColumn("listed", listed_rule(rules)).withColumn("tokens", url_tokens())
    judged = saved(pages.sparkSession, judged, "addresses")
    labelled = judged.where("listed is not null").select("tokens", (F.col("listed.verdict") == "block").alias("blocked"))
    index = indexed(mine_rules(labelled, min_support, min_confidence), labelled)
    open_ = judged.where("listed is null").select("page_id", "tokens", F.explode("tokens").alias("entry"))
    hits = open_.join(index, "entry").where(F.size(F.array_except("needed", "tokens")) == 0)
    hits = hits.groupBy("page_id").agg(F.max("confidence").alias("confidence"))
    mined = F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")
    return judged.join(hits, "page_id", "left").select(
        "page_id", "host", "path", F.col("listed.rule").alias("rule"), F.coalesce("listed.verdict", mined).alias("verdict"), "confidence"
    )


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the addresses of all pages."""
    return judge_urls(load_table(spark, data_dir, "pages"))
