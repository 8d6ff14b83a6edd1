"""Links, URL keys and page reading: Spark expressions against Python's own URL rules, and the
page parsers on small hand-built pages."""

from __future__ import annotations

import json
import random
import re
from urllib.parse import urljoin

import pyarrow as pa
import pytest

from jobintel import jobs
from jobintel.operators import details, pages
from jobintel.sources import tables


def _python_resolve(href, url):
    if href is None or href.strip() == "":
        return None
    h = href.strip()
    if h.startswith("//"):
        return "https:" + h
    if re.match(r"^[A-Za-z][A-Za-z0-9+.\-]*:", h):
        return h
    return urljoin(url.strip(), h)


def test_resolve_links_match_urljoin(spark, odd_dir):
    rows = jobs.resolve_links(spark, odd_dir).collect()
    assert rows
    bad = [(r["href"], r["url"], r["link"]) for r in rows
           if r["link"] != _python_resolve(r["href"], r["url"])]
    assert bad == []


@pytest.mark.parametrize("href, base, want", [
    ("../jobs/7", "https://a.example/careers/list/", "https://a.example/careers/jobs/7"),
    ("./7?x=1", "https://a.example/careers/list", "https://a.example/careers/7?x=1"),
    ("/jobs/7", "https://a.example/careers/", "https://a.example/jobs/7"),
    ("?page=2", "https://a.example/careers?page=1", "https://a.example/careers?page=2"),
    ("#top", "https://a.example/careers?page=1", "https://a.example/careers?page=1#top"),
    ("//b.example/x", "http://a.example/", "https://b.example/x"),
    ("  https://c.example/y  ", "https://a.example/", "https://c.example/y"),
    ("   ", "https://a.example/", None),
])
def test_resolve_link_cases(spark, href, base, want):
    from jobintel.functions.urls import resolve_link
    df = spark.createDataFrame([(href, base)], "href string, base string")
    assert df.select(resolve_link("href", "base").alias("v")).first()["v"] == want


def _python_key(link):
    if link is None or link.strip() == "":
        return None
    s = link.strip()
    m = re.match(r"(?s)^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(//([^/?#]*))?([^?#]*)", s)
    scheme, auth, host, path = m.group(1), m.group(2), m.group(3), m.group(4)
    if auth is not None:
        path = re.sub(r";[^/]*$", "", path)
    path = path.rstrip("/")
    out = (scheme.lower() + ":" if scheme else "") + ("//" + host.lower() if auth is not None else "")
    return out + path


def test_url_keys_match_rule_and_are_stable(spark, odd_dir):
    from jobintel.functions.urls import url_key
    df = jobs.canonical_urls(spark, odd_dir)
    rows = df.select("link", "url_key", url_key("url_key").alias("again")).collect()
    assert rows
    for r in rows:
        assert r["url_key"] == _python_key(r["link"]), r["link"]
        assert r["again"] == r["url_key"]


@pytest.mark.parametrize("link, want", [
    ("HTTPS://Jobs.Example/Path/To/Job/?utm_source=x#apply", "https://jobs.example/Path/To/Job"),
    ("https://www.jobs.example:8443/a;jsessionid=1", "https://www.jobs.example:8443/a"),
    ("/relative/path/?q=1", "/relative/path"),
    ("", None),
    (None, None),
])
def test_url_key_cases(spark, link, want):
    from jobintel.functions.urls import url_key
    df = spark.createDataFrame([(link,)], "link string")
    assert df.select(url_key("link").alias("k")).first()["k"] == want


def test_url_key_keeps_named_params(spark):
    from jobintel.functions.urls import url_key
    df = spark.createDataFrame([("https://a.example/job?gh_jid=5&utm=1&id=9",)], "link string")
    got = df.select(url_key("link", ("gh_jid", "id")).alias("k")).first()["k"]
    assert got == "https://a.example/job?gh_jid=5&id=9"


BOARD = """<html><body><script>var x = "</p>";</script>
<ul><li class="job"><a href="/jobs/1"><span class="t">Data
   Engineer</span></a><span class="loc">Berlin</span>
<li class="job"><a href="jobs/2"><span class="t">SRE</span></a><span class="loc"> </span>
<li class="job"><span class="t">No link</span></ul></body></html>"""


GENERIC = """<html><body><nav><a href="/about">About us</a></nav>
<div class="job" data-location="Remote"><a href="/job/9"><span data-automation-id="jobTitle">Platform
Engineer</span> apply</a><span class="location">Lisbon</span></div>
<a href="https://boards.example/x">Careers &amp; more</a>
<iframe src="https://boards.greenhouse.example/embed"></iframe></body></html>"""


DETAIL = """<html><head>
<script type="application/ld+json">{"datePosted": "2026-03-02T10:00:00-08:00",
 "jobLocation": [{"address": {"addressLocality": "Austin", "addressRegion": "TX",
 "addressCountry": {"name": "United States"}}}]}</script>
<script type="application/ld+json">{not json</script></head>
<body><h1>  Senior
Data Engineer </h1><span class="location"></span><div class="job-location">Austin, TX</div>
<div class="job-description"><p>Build pipelines<p>with Spark &lt;3</div></body></html>"""


def test_page_dates_cascade(spark):
    from jobintel.functions.dates import page_date_steps
    rows = [('{"datePosted": "2026-02-30"} <time datetime="2026-03-01">', "2026-04-01"),
            ("Posted 3 days ago", "2026-04-01"),
            ("Posted 30+ days ago, ref 2026-01-15", "2026-04-01"),
            ("nothing here", "2026-04-01")]
    df = spark.createDataFrame(rows, "body string, run string").selectExpr("body", "to_date(run) AS run_date")
    d, step = page_date_steps("body", "run_date")
    got = [(str(r["d"]), r["s"]) for r in df.select(d.alias("d"), step.alias("s")).collect()]
    assert got == [("2026-03-01", 2), ("2026-03-29", 3), ("2026-01-15", 4), ("None", None)]


def test_workers_hold_few_pages_at_once():
    import pyarrow as pa
    from jobintel.operators import pages

    batch = pa.RecordBatch.from_pydict({"body": [f"<h1>{n}</h1>" for n in range(1000)]})
    pieces = list(pages._few_rows([batch]))
    assert max(piece.num_rows for piece in pieces) <= pages.PAGES_AT_ONCE
    assert [row for piece in pieces for row in piece.to_pylist()] == batch.to_pylist()


def test_rules_work_out_their_input_once(spark):
    from jobintel.functions import dates, text, urls

    title, place = text.split_title_location("given")
    for rule in (title, place, dates.feed_date("given"), urls.url_key("given"), urls.resolve_link("given", "page")):
        assert str(rule).count("given") == 1


def test_workers_hold_fewer_pages_where_pages_are_long():
    def pieces(size):
        batch = pa.RecordBatch.from_pydict({"body": ["x" * size] * 200})
        return [piece.num_rows for piece in pages._few_rows([batch])]

    assert pieces(100) == [128, 72]
    assert sum(pieces(100_000)) == 200 and max(pieces(100_000)) <= 5
    assert pieces(2_000_000) == [1] * 200


def test_detail_pages_are_shuffled_once(spark):
    captures = spark.createDataFrame([], tables.CAPTURES_SCHEMA)
    plan = details.detail_pages(captures)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
