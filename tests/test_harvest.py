"""Harvest operators on small captures built here (made-up companies and feeds), and whole-run
invariants on the odd tables."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from jobintel import jobs
from jobintel.operators import feeds
from jobintel.plans import extractors
from jobintel.sources.tables import CAPTURES_SCHEMA, SOURCES_SCHEMA

RUN = dt.date(2026, 3, 2)
AT = dt.datetime(2026, 3, 2, 6, 0)


def _source(company, profile, seed, **kw):
    row = dict(company=company, source_pos=kw.get("pos", 0), seed_urls=[seed], profile=profile,
               is_complete=True, always_detail=False, skip_patterns=None,
               title_include=kw.get("title_include"), title_exclude=None, card_selector=None,
               title_selector=None, location_selector=None, harvest_cap=None, validation_cap=None)
    return row


def _capture(cid, company, seed, body, kind="feed", part_pos=0, ok=True, url=None):
    return (cid, RUN, company, seed, url or seed, kind, part_pos, ok, AT, body)


@pytest.fixture(scope="module")
def built(spark):
    gh_seed = "https://boards.example/acme"
    greenhouse = json.dumps({"jobs": [
        {"title": " Data Engineer ", "absolute_url": "https://boards.example/acme/jobs/1",
         "location": {"name": " Berlin "}, "first_published_at": "2026-02-20T09:00:00-05:00",
         "content": "&lt;p&gt;Build &amp;amp; run&lt;/p&gt;"},
        {"title": "", "absolute_url": "https://boards.example/acme/jobs/2"},
        {"title": "SRE", "absolute_url": "https://boards.example/acme/jobs/3", "location": None,
         "updated_at": "2026-02-30T00:00:00Z"}]})
    lever_seed = "https://api.example/lever/zeta"
    lever = json.dumps([
        {"text": "ML Engineer", "hostedUrl": "", "applyUrl": "https://jobs.example/zeta/9/apply",
         "categories": {"location": ""}, "country": "DE", "createdAt": 1767225600000,
         "descriptionPlain": "  Train models  "},
        {"text": "Analyst", "hostedUrl": "https://jobs.example/zeta/10", "createdAt": 0}])
    ashby_seed = "https://api.example/ashby/omega"
    ashby = json.dumps({"jobs": [
        {"title": "A", "jobUrl": "https://ashby.example/o/1", "location": "Paris"},
        {"title": "B", "jobUrl": "https://ashby.example/o/2", "location": {"name": "Rome"}},
        {"title": "C", "jobUrl": "https://ashby.example/o/3", "location": None,
         "locationName": "Oslo", "publishedDate": "2026-01-07"}]})
    wd_seed = "https://wd.example/beta/jobs"
    page = lambda n, start, total: json.dumps({"total": total, "jobPostings": [
        {"title": f"Engineer {start + i}", "externalPath": f"/job/{start + i}",
         "locationsText": "Remote", "postedOn": "Posted Today"} for i in range(n)]})
    captures = [
        _capture(1, "Acme", gh_seed, greenhouse),
        _capture(1, "Acme", gh_seed, greenhouse),                 # redelivered copy
        _capture(2, "Acme", gh_seed, greenhouse[:40]),            # truncated mid-JSON
        _capture(3, "Zeta", lever_seed, lever),
        _capture(4, "Omega", ashby_seed, ashby),
        _capture(10, "Beta", wd_seed, page(20, 0, 25), part_pos=0),
        _capture(11, "Beta", wd_seed, page(5, 20, 25), part_pos=1),
        _capture(12, "Beta", wd_seed, page(3, 25, 25), part_pos=7),  # beyond the total: not read
        _capture(20, "Gamma", "https://gamma.example/careers",
                 '<html><body><a href="/jobs/1">Data Engineer</a><a href="/x">Blog</a></body></html>',
                 kind="listing"),
        _capture(21, "Gamma", "https://gamma.example/careers", "<div>no body element</div>",
                 kind="listing", part_pos=1),
    ]
    sources = [_source("Acme", "greenhouse", gh_seed), _source("Zeta", "lever", lever_seed, pos=1),
               _source("Omega", "ashby", ashby_seed, pos=2), _source("Beta", "workday", wd_seed, pos=3),
               _source("Gamma", None, "https://gamma.example/careers", pos=4)]
    return (spark.createDataFrame(captures, CAPTURES_SCHEMA),
            spark.createDataFrame([tuple(s.values()) for s in sources], SOURCES_SCHEMA))


def _by_pos(df):
    return {(r["capture_id"], r["item_pos"]): r.asDict() for r in df.collect()}


def test_greenhouse(built):
    got = _by_pos(feeds.greenhouse_postings(*built))
    assert set(got) == {(1, 0), (1, 2)}          # blank title dropped, copy and truncation ignored
    first = got[(1, 0)]
    assert (first["title"], first["location"], first["posted_date"]) == (
        "Data Engineer", "Berlin", dt.date(2026, 2, 20))
    # Entities are decoded once, by reading the content as HTML: escaped tags stay as text.
    assert first["description"] == "<p>Build &amp; run</p>"
    assert got[(1, 2)]["location"] is None and got[(1, 2)]["posted_date"] is None


def test_lever(built):
    got = _by_pos(feeds.lever_postings(*built))
    assert got[(3, 0)]["link"] == "https://jobs.example/zeta/9/apply"
    assert got[(3, 0)]["location"] == "DE"
    assert got[(3, 0)]["posted_date"] == dt.date(2026, 1, 1)
    assert got[(3, 0)]["description"] == "Train models"
    assert got[(3, 1)]["posted_date"] is None


def test_ashby_location_shapes(built):
    got = _by_pos(feeds.ashby_postings(*built))
    assert [got[(4, i)]["location"] for i in range(3)] == ["Paris", "Rome", "Oslo"]
    assert got[(4, 2)]["posted_date"] == dt.date(2026, 1, 7)


def test_workday_stops_at_total(built):
    kept = {r["capture_id"]: r["page_rank"] for r in feeds.feed_page_cutoff(*built).where("kept").collect()}
    assert kept == {10: 0, 11: 1}
    rows = feeds.workday_postings(*built).collect()
    assert len(rows) == 25
    assert {r["link"] for r in rows} == {f"https://wd.example/job/{i}" for i in range(25)}
    assert all(r["posted_date"] is None and r["location"] == "Remote" for r in rows)


def test_custom_extractor_failure_loses_only_its_listing(built):
    rows = extractors.apply_extractor(*built, extractors.role_anchor_extractor).collect()
    errors = [r for r in rows if r["error"]]
    good = [r for r in rows if not r["error"]]
    assert [r["capture_id"] for r in errors] == [21]
    assert [(r["capture_id"], r["link"], r["title"]) for r in good] == [
        (20, "https://gamma.example/jobs/1", "Data Engineer")]


def test_harvest_run_invariants(spark, odd_dir):
    snap = jobs.harvest_run(spark, odd_dir)
    rows = snap.collect()
    assert rows
    keys = [(r["run_date"], r["url_key"]) for r in rows]
    assert len(keys) == len(set(keys))
    per_run = {}
    for r in rows:
        per_run.setdefault(r["run_date"], []).append(r["row_no"])
        assert r["first_seen"] <= r["run_date"] == r["last_seen"]
        assert r["title"] and r["link"] and r["url_key"]
        assert r["description"] is None or len(r["description"]) <= 4000
    for nums in per_run.values():
        assert sorted(nums) == list(range(1, len(nums) + 1))


def test_detail_budget_is_respected(spark, odd_dir):
    served = (jobs.detail_budget(spark, odd_dir).where("served")
              .groupBy("run_date").count().agg(F.max("count")).first()[0])
    assert served is None or served <= 12000
