"""Boards whose selectors went out of date, and sites read by rules of their own, on made-up pages."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from jobintel import jobs
from jobintel.operators import boards
from jobintel.sources.tables import CAPTURES_SCHEMA, SITE_RULES_SCHEMA, SOURCES_SCHEMA

RUN, URL = date(2026, 3, 2), "https://a.example/jobs/"
OWN = '<div class="role"><a href="1"><b>Data Engineer</b></a><i>Oslo</i></div>'
USUAL = '<div class="job-card"><a href="/jobs/2">Data Analyst</a></div>'
LOOSE = '<p><a href="/about">About</a> <a href="/x/3">ML Engineer</a> <a href="/x/3">ML Engineer</a></p>'


def captured(spark, bodies, company="A"):
    return spark.createDataFrame(
        [(number, RUN, company, URL, URL, "listing", 0, body is not None, datetime(2026, 3, 2), body)
         for number, body in bodies], CAPTURES_SCHEMA)


def catalogue(spark, selector="div.role", **rules):
    row = {"company": "A", "source_pos": 0, "seed_urls": [URL], "profile": "board", "is_complete": True,
           "always_detail": False, "card_selector": selector, "title_selector": "b", "location_selector": "i"}
    names = [field.split()[0] for field in SOURCES_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple((row | rules).get(name) for name in names)], SOURCES_SCHEMA)


def test_a_board_falls_back_to_the_next_tier_that_finds_postings(spark):
    pages = [(1, OWN + USUAL + LOOSE), (2, USUAL + LOOSE), (3, LOOSE), (4, "<p>None</p>"), (5, " "), (6, OWN), (6, OWN)]
    captures, sources = captured(spark, pages), catalogue(spark)
    found = {(r["capture_id"], r["tier"], r["raw_title"], r["link"])
             for r in boards.tiered_postings(captures, sources).collect()}
    assert found == {(1, 0, "Data Engineer", URL + "1"), (2, 1, "Data Analyst", URL + "2"),
                     (3, 2, "ML Engineer", "https://a.example/x/3"), (6, 0, "Data Engineer", URL + "1")}
    health = {r["capture_id"]: (r["tier"], r["postings"])
              for r in boards.selector_health(captures, sources).collect()}
    assert health == {1: (0, 1), 2: (1, 1), 3: (2, 1), 4: (None, 0), 5: (None, 0), 6: (0, 1)}


@pytest.mark.parametrize("selector", [None, "div:nth-child(2)"])
def test_a_missing_or_unreadable_selector_finds_nothing(spark, selector):
    found = boards.selector_health(captured(spark, [(1, USUAL)]), catalogue(spark, selector)).first()
    assert (found["tier"], found["postings"]) == (1, 1)


def site(spark, body, title_exclude=None, **rules):
    row = {"company": "A", "link_tiers": ["a.old", "li a[href]"], "location_selectors": ["i.none", "i"]} | rules
    names = [field.split()[0] for field in SITE_RULES_SCHEMA.split(", ")]
    table = spark.createDataFrame([tuple(row.get(name) for name in names)], SITE_RULES_SCHEMA)
    sources = catalogue(spark, title_exclude=title_exclude)
    return sorted((r["tier"], r["link"].removeprefix(URL), r["raw_title"], r["location"])
                  for r in boards.site_postings(captured(spark, [(1, body), (1, body)]), sources, table).collect())


ITEMS = ('<a class="old" href="/about">Us</a><ul><li><a href="7"> Data\n Engineer </a><i> </i><i>Oslo</i>'
         '<li><h3>Team Lead</h3><a href="8"></a><li><a href="7">Again</a><li><a href=" ">Blank</a>'
         '<li><a href="9-PROMO">Sales</a></ul>')


def test_site_rules_choose_the_first_tier_with_a_posting_that_passes(spark):
    everything = [(1, "7", "Data Engineer", "Oslo"), (1, "8", "Team Lead", None), (1, "9-PROMO", "Sales", None)]
    assert site(spark, ITEMS, min_title_chars=3) == everything
    assert site(spark, ITEMS, link_pattern="/jobs/[0-9]", link_blocklist=["", None]) == everything
    assert site(spark, ITEMS, link_pattern="[0-9]", link_blocklist=["promo"]) == everything[:2]
    assert site(spark, ITEMS, min_title_words=2) == everything[:2]
    assert site(spark, ITEMS, title_exclude="(?i)sales|^us$") == everything[:2]
    assert site(spark, ITEMS, title_exclude=" ", link_pattern=" ") == [(0, "https://a.example/about", "Us", None)]
    assert site(spark, ITEMS, link_tiers=None) == []


def test_pages_whose_own_selectors_work_give_their_board_cards(spark, small_dir):
    cards = {(r["capture_id"], r["item_pos"]) for r in jobs.board_cards(spark, small_dir).collect()}
    first = {(r["capture_id"], r["item_pos"])
             for r in jobs.first_productive_tier(spark, small_dir).where("tier = 0").collect()}
    assert cards and first == cards
