"""Verdicts on web addresses."""

import re

from scorelane.llm.url_rules import LISTED, judge_urls


def listed(url):
    host, path = "", ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = []
    for verdict, rule in LISTED:
        at, _, start = rule.partition("/")
        if (host == at or host.endswith("." + at)) and path.startswith("/" + start):
            fits.append((len(rule), rule, verdict))
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def test_listed_rules(spark, small):
    urls = [None, "", "no scheme", "http://", "HTTP://WWW.Example.ORG/es/1?x#y", "a://b://example.org/en/12", "http://notexample.org/es/", "http://x.org", "https://é.com/de/", "http://a.com?q=/de/"]
    rows = list(enumerate(urls)) + [tuple(r) for r in spark.read.parquet(f"{small}/pages.parquet").selectExpr("page_id + 100", "url").collect()]
    df = spark.createDataFrame([(i, u, "x") for i, u in rows], "page_id long, url string, host string")
    got = {r["page_id"]: r for r in judge_urls(df).collect()}
    assert len(got) == len(rows)
    for i, url in rows:
        host, path, rule, verdict = listed(url)
        r = got[i]
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule), url
        assert r["verdict"] == verdict if rule else r["verdict"] in ("allow", "block")


def test_mined_combination(spark):
    # Made-up addresses: in listed ones "bets" with "win" is always blocked, either alone is not.
    rules = [("block", "bad.example/"), ("allow", "good.example/")]
    urls = [f"http://bad.example/bets/win/{i}" for i in range(40)] + [f"http://good.example/{w}/{i}" for i in range(40) for w in ("bets", "win")]
    urls += ["http://new.test/bets/win/x", "http://new.test/bets/x", "http://new.test/win"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: r["verdict"] for r in judge_urls(df, rules).collect()}
    assert [got[i] for i in range(120, 123)] == ["block", "allow", "allow"]
    assert judge_urls(df.limit(0)).count() == 0
