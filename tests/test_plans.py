"""How jobs reach their input: building one starts no work, and paged feeds stop where they should."""

from __future__ import annotations

import datetime as dt
import json

from jobintel.operators import feeds, postings
from jobintel.sources.tables import CAPTURES_SCHEMA, SOURCES_SCHEMA

RUN = dt.date(2026, 3, 2)
AT = dt.datetime(2026, 3, 2, 6, 0)
SEED = "https://search.example/jobs?team=1"


def _source(company, profile, **fields):
    names = [f.strip().split(" ")[0] for f in SOURCES_SCHEMA.split(", ")]
    given = dict(company=company, source_pos=0, seed_urls=[SEED], profile=profile, is_complete=True,
                 always_detail=False) | fields
    return tuple(given.get(name) for name in names)


def _page(number, titles, ok=True, **more):
    # Feed pages made up for the test.
    body = json.dumps({"hits": 99, "jobs": [
        {"title": t, "job_path": f"/en/jobs/{t.split()[-1]}", "normalized_location": more.get("place")}
        for t in titles]})
    return (number, RUN, "Acme", SEED, SEED, "feed", number * 10, ok, AT, body if ok else None)


def test_search_feed_ends_at_the_first_readable_page_without_jobs(spark):
    pages = [_page(1, ["Data Engineer 1", "Sales Lead 2"], place="Paris"), _page(2, [], ok=False),
             _page(3, ["Engineer 3", "Engineer 1"]), _page(4, []), _page(5, ["Engineer 5"])]
    captures = spark.createDataFrame([*pages, pages[0]], CAPTURES_SCHEMA)
    sources = spark.createDataFrame([_source("Acme", "search_feed", title_include="(?i)engineer")],
                                    SOURCES_SCHEMA)
    rows = {r["link"]: r for r in feeds.search_feed_postings(captures, sources).collect()}
    assert {link: r["label"] for link, r in rows.items()} == {
        "https://search.example/en/jobs/1": "Data Engineer 1 (Paris)",
        "https://search.example/en/jobs/3": "Engineer 3"}
    assert rows["https://search.example/en/jobs/1"]["capture_id"] == 1


def test_search_feed_reads_ten_pages_at_most(spark):
    captures = spark.createDataFrame([_page(n, [f"Engineer {n}"]) for n in range(1, 13)], CAPTURES_SCHEMA)
    sources = spark.createDataFrame([_source("Acme", "search_feed")], SOURCES_SCHEMA)
    found = feeds.search_feed_postings(captures, sources).select("capture_id").collect()
    assert sorted(r[0] for r in found) == list(range(1, 11))


def _rows(spark, rows):
    return spark.createDataFrame(
        rows, "capture_id long, run_date date, company string, seed_url string, seed_pos int, part_pos int, "
              "item_pos int, title string, raw_title string, link string, location string, description string")


def _posting(capture, title, link, seed_pos=0, part=0, item=0, **more):
    return (capture, RUN, "Acme", f"{SEED}{seed_pos}", seed_pos, part, item, title,
            more.get("raw_title", title), link, more.get("location"), more.get("description"))


def test_conforming_prefers_the_own_location_and_cuts_descriptions(spark):
    rows = _rows(spark, [
        _posting(1, "Data Engineer", "https://a.example/1", location="Oslo", description="x" * 5000),
        _posting(2, "  ", " ", location="", description="")])
    done = {r["capture_id"]: r for r in postings.conform(rows).collect()}
    assert (done[1]["title"], done[1]["location"]) == ("Data Engineer", "Oslo")
    assert len(done[1]["description"]) == 4000
    assert [done[2][c] for c in ("title", "raw_title", "location", "description")] == [None] * 4


def test_one_posting_stays_per_listing_and_per_company(spark):
    one, two = "https://a.example/1", "https://a.example/2"
    rows = _rows(spark, [
        _posting(1, "Late", one, part=2), _posting(2, "Early", one, part=1, item=5),
        _posting(3, "First", one, part=1, item=4), _posting(4, "Other seed", one, seed_pos=1),
        _posting(5, "Two", two, seed_pos=1, part=9)])
    listed = postings.listing_dedup(rows).collect()
    assert sorted(r["capture_id"] for r in listed) == [3, 4, 5]
    merged = postings.merge_boards(rows).collect()
    assert {r["link"]: r["capture_id"] for r in merged} == {one: 3, two: 5}


def test_record_rules_hold_for_each_source(spark):
    rows = _rows(spark, [
        _posting(1, "Data Engineer", "https://a.example/jobs/1"), _posting(2, "Data Engineer", " "),
        _posting(3, " ", "https://a.example/jobs/3"), _posting(4, "Engineer", "https://a.example/jobs/4"),
        _posting(5, "Data Engineer", "https://a.example/about"),
        _posting(6, "Data Engineer", "https://a.example/jobs/login")])
    rules = spark.createDataFrame(
        [("Acme", "/jobs/", ["login"], 5, 2)],
        "company string, link_pattern string, link_blocklist array<string>, min_title_chars int, "
        "min_title_words int")
    ruled = postings.with_source_rules(rows, rules)
    assert [r["capture_id"] for r in ruled.where(postings.record_rule_ok(ruled)).collect()] == [1]
