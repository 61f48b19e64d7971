"""Archives as exact round trips, and the main text of pages whose text is known."""

import base64
import gzip
import hashlib
import io
import re
from html import unescape

from scorelane.llm import warc
from scorelane.llm.extraction import extract_main_text, main_text


def test_archives_return_every_page(spark, small, scratch):
    rows = [(1, "http://a", "x" * 3_000_000), (5, None, None), (4, "u v\r\n", ""), (9, "http://b", "é\r\n\r\nWARC/1.1\r\n"), (3, "http://c", "é\r\n\r\nWARC/1.1\r\n")]
    rows += [tuple(r) for r in spark.read.parquet(f"{small}/pages.parquet").selectExpr("page_id + 100", "url", "html").collect()]
    df = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, first string").repartition(3)
    archives = warc.normalise_archives(warc.write_one_stream_archives(df, f"{scratch}/a"), f"{scratch}/b")
    got = {r[0]: tuple(r)[1:] for r in warc.read_archives(archives).collect()}
    first = {}
    for i, _, html in sorted(rows, key=lambda r: r[0]):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        at = first.setdefault(payload, i)
        assert got.pop(i) == (len(payload), digest, "response" if at == i else "revisit", None if at == i else at)
    assert not got
    assert warc.read_archives(warc.write_one_stream_archives(df.limit(0), f"{scratch}/c")).count() == 0


def test_every_row_has_one_record_whatever_its_id(spark, scratch):
    rows = [(None, "same"), (7, "same"), (7, "same"), (3, "same"), (3, "other"), (None, "alone"), (None, "alone"), (7, None)]
    df = spark.createDataFrame([(i, None, html) for i, html in rows], "page_id long, url string, html string")
    got = warc.read_archives(warc.normalise_archives(warc.write_one_stream_archives(df, f"{scratch}/a"), f"{scratch}/b")).collect()
    assert sorted((r["page_id"] or 0, r["payload_bytes"], r["record_type"], r["refers_to"] or 0) for r in got) == [
        (0, 4, "revisit", 3), (0, 5, "response", 0), (0, 5, "response", 0), (3, 4, "response", 0), (3, 5, "response", 0),
        (7, 0, "response", 0), (7, 4, "revisit", 3), (7, 4, "revisit", 3),
    ]


def test_each_record_is_a_member():
    records = [warc.record(i, f"http://x/{i}", b"payload %d" % i * i, None) for i in range(5)]
    out = io.BytesIO()
    index = warc.normalise(io.BytesIO(gzip.compress(b"".join(records))), out)
    assert [gzip.decompress(out.getvalue()[e["offset"] : e["offset"] + e["length"]]) for e in index] == records


def test_article_text(spark, small):
    rows = spark.read.parquet(f"{small}/pages.parquet").collect()
    got = {r["page_id"]: r for r in extract_main_text(spark.read.parquet(f"{small}/pages.parquet")).collect()}
    assert len(got) == len(rows)
    for r in rows:
        article = re.search(r"<article>(.*)</article>", r["html"] or "", re.DOTALL)
        parts = re.split(r"</?(?:p|h1)>", article[1]) if article else []
        want = "\n\n".join(t for p in parts if (t := " ".join(unescape(re.sub("<[^>]*>", "", p)).split())))
        assert got[r["page_id"]]["text"] == want and got[r["page_id"]]["n_chars"] == len(want)


def test_template_text_is_left_out(spark):
    # Made-up pages: a fixed line in a block without a telling name, adverts, comments and broken markup.
    page = """<html><body><header>Site</header><div class="x1">Always the same line</div><div id="top-ad">Buy {i}</div>
    <div class=body><h2>Title {i} &amp; more</h2><p>First&nbsp;part <b>bold{i}</b>,<br>next<p>Second "a > b" {i}<script>var a = "<p>no</p>"</script>
    <form><input name="q">Search</form></div><section class="comments"><p>Reader {i}</p></section><footer>End</footer></body></html>"""
    rows = [(i, "http://h.test/x", page.format(i=i), "x") for i in range(12)] + [(50, None, None, ""), (51, "", "", ""), (52, "http://one.test", "only <i>text", "")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = {r["page_id"]: r["text"] for r in extract_main_text(df).collect()}
    assert got[3] == 'Title 3 & more\n\nFirst part bold3, next\n\nSecond "a > b" 3'
    assert (got[50], got[51], got[52]) == ("", "", "only text")
    assert extract_main_text(df.limit(0)).count() == 0


def test_copies_and_fixed_paragraphs_keep_their_article(spark):
    # Made-up pages: eight copies of one page, a host whose articles share a paragraph, and copies without an article.
    page = "<html><body><div>Site line</div><article><h1>Title {i}</h1><p>Shared paragraph</p><p>Own {i}</p></article></body></html>"
    rows = [(i, "http://copies.test/x", page.format(i=0)) for i in range(8)]
    rows += [(100 + i, "http://shared.test/x", page.format(i=i)) for i in range(12)]
    rows += [(200 + i, "http://plain.test/x", "<html><body><p>One</p><p>Two</p></body></html>") for i in range(9)]
    got = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == "Title 0\n\nShared paragraph\n\nOwn 0" for i in range(8))
    assert all(got[100 + i] == f"Title {i}\n\nShared paragraph\n\nOwn {i}" for i in range(12))
    assert all(got[200 + i] == "One\n\nTwo" for i in range(9))


def test_names_around_an_article_do_not_exclude_it():
    for name in ("no-sidebar", "elementor-widget", "widget", "related-work", "search-results", "menu"):
        for page in ("<div class='{}'><article><p>Text</p></article></div>", "<main><h1>Text</h1><div id={}><article><p>more</p></article></div></main>"):
            assert main_text(page.format(name), frozenset()) == ("Text\n\nmore" if "main" in page else "Text")
    for name in ("no-sidebar", "related-work", "search-results"):
        assert main_text(f"<article><p>One</p><section class='x {name}'>Two</section></article>", frozenset()) == "One\n\nTwo"
    comment = "<div class='wide comments'><article><p>Reader</p></article></div>"
    assert main_text(f"<article><p>Text</p>{comment}</article>{comment}<main>{comment}</main>", frozenset()) == "Text"


def test_text_after_deep_nesting_stays_in_the_article():
    deep = "<div>" * 5000 + "Deep" + "</div>" * 5000
    page = f"<p>Before</p><div><article><p>One</p>{deep}<p>Two</p></article></div><p>After</p>"
    assert main_text(page, frozenset()) == "One\n\nDeep\n\nTwo"
    assert main_text(f"<div>{'<article>' * 300}{'</article>' * 299}Text</article>After</div>", frozenset()) == "Text"
