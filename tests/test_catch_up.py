"""Catching up run by run, what is left to fetch again, and parameters that identify postings."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime
from urllib.parse import urlsplit

from pyspark.sql import functions as F

from jobintel.operators import identity, recrawl
from jobintel.plans import catch_up
from jobintel.sources import tables


def test_run_by_run_equals_all_at_once(spark, small_dir):
    captures, sources = tables.captures(spark, small_dir), tables.sources(spark, small_dir)
    manifest = tables.run_manifest(spark, small_dir)
    whole = sorted(row["run_date"] for row in manifest.where("status = 'complete'").select("run_date").distinct().collect())
    runs = whole[:4]

    def stored(steps):
        store = tables.scratch_dir(spark, "store")
        for done in steps:
            catch_up.catch_up(captures, sources, manifest.where(F.col("run_date").isin(done)), store)
        return sorted(map(tuple, catch_up.stored_snapshots(spark, store).collect()), key=str)

    at_once = stored([runs])
    assert {row[0] for row in at_once} == set(runs)
    # The third run completes late, and the last call finds nothing to do.
    assert stored([runs[:1], [runs[0], runs[1], runs[3]], runs, runs]) == at_once


def test_a_running_run_leaves_the_store_as_it_is(spark, small_dir):
    manifest = spark.createDataFrame([(date(2026, 1, 5), 1, datetime(2026, 1, 5), None, "partial")],
                                     tables.RUN_MANIFEST_SCHEMA)
    store = tables.scratch_dir(spark, "store")
    catch_up.catch_up(tables.captures(spark, small_dir), tables.sources(spark, small_dir), manifest, store)
    assert catch_up.stored_snapshots(spark, store).isEmpty()


RUN = date(2026, 3, 2)


def test_every_reason_to_fetch_again(spark):
    def capture(number, url, kind="listing", ok=True, body="x", company="A", minute=0, run=RUN, part=0):
        return number, run, company, "seed-1", url, kind, part, ok, datetime(2026, 3, 2, 1, minute), body
    rows = [capture(1, "seed-1"), capture(2, "seed-1", ok=False),                       # answered once
            capture(3, "f", "feed", body="{", minute=5), capture(4, "f", "feed", ok=False, body=None, minute=1),
            capture(5, "p", "frame", body=" "), capture(5, "p", "frame", body=" "), capture(6, "p", "frame", part=2),
            capture(7, "d-1", "detail"), capture(8, "other run", run=date(2026, 3, 9), ok=False)]
    captures = spark.createDataFrame(rows, tables.CAPTURES_SCHEMA)
    seeds = {"A": (None, ["seed-1", "seed-2", "seed-2"]), "B": ("workday", ["seed-b"])}
    sources = spark.createDataFrame([(company, profile, urls) for company, (profile, urls) in seeds.items()],
                                    "company string, profile string, seed_urls array<string>")
    manifest = spark.createDataFrame([(RUN, 1), (RUN, 2)], "run_date date, attempt int")
    postings = spark.createDataFrame([(RUN, "A", 1, place, link) for place, link in enumerate(
        ["d-1", "d-2", "d-2", None, "d-3"])], "run_date date, company string, capture_id long, pos int, link string")
    requests = spark.createDataFrame([(1, place, place < 4) for place in range(5)],
                                     "capture_id long, pos int, served boolean")
    found = {tuple(row)[1:] for row in recrawl.recrawl_list(captures, sources, manifest, postings, requests).collect()}
    assert found == {("A", "feed", "f", 0, "malformed", 2), ("A", "frame", "p", 0, "failed", 1),
                     ("A", "listing", "seed-2", 0, "missing", 0), ("B", "feed", "seed-b", 0, "missing", 0),
                     ("A", "detail", "d-2", 0, "missing", 0)}


def test_identity_parameters_match_comparing_every_pair(spark):
    draw, rows = random.Random(2), []
    for _ in range(250):
        query = "&".join(f"{draw.choice(['id', 'page', 'ID', ''])}{draw.choice(['=', '', '=='])}{draw.randrange(3)}"
                         for _ in range(draw.randrange(4)))
        rows.append((date(2026, 1, 5 + draw.randrange(2)), draw.choice("AB"),
                     f"https://a.example/{draw.randrange(3)}?{query}{draw.choice(['', '#x?id=9', '?id=7'])}",
                     draw.choice(["Dev", "dev", "Ops", None, " "])))
    links, values = defaultdict(set), defaultdict(set)
    merged, reused = defaultdict(set), defaultdict(set)
    for run, company, link, title in rows:
        first = {}
        for pair in link.partition("#")[0].partition("?")[2].split("&"):
            name, _, value = pair.partition("=")
            first.setdefault(name, value)
        for name, value in first.items():
            if name:
                links[company, name].add(link)
                values[company, name].add(value)
                if (title or "").strip():
                    merged[company, name, run, urlsplit(link).path].add((value, title.lower()))
                    reused[company, name, urlsplit(link).path, value].add(title.lower())
    want = {key: (len(found), len(values[key]),
                  sum(key == group[:2] and any(a[0] != b[0] and a[1] != b[1] for a in pairs for b in pairs)
                      for group, pairs in merged.items()),
                  sum(key == group[:2] and len(titles) > 1 for group, titles in reused.items()))
            for key, found in links.items()}
    table = spark.createDataFrame(rows, "run_date date, company string, link string, title string")
    found = {tuple(row)[:2]: tuple(row)[2:] for row in identity.identity_parameters(table).collect()}
    assert found == want and any(counts[2] and counts[3] for counts in want.values())
