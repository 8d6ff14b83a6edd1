"""Work-mode mix and repost counts: brute force over the odd tables and hand-built runs."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from jobintel import jobs
from jobintel.operators import lifecycle, trends
from jobintel.sources.snapshots import import_snapshot_records, with_url_key
from jobintel.sources.tables import SNAPSHOT_ROWS_SCHEMA


def _mode(location, title):
    loc, ttl = (location or "").lower(), (title or "").lower()
    for label, word in (("Hybrid", "hybrid"), ("Remote", "remote")):
        if word in loc or word in ttl:
            return label
    return "On site" if loc.strip() else "Unknown"


def test_location_mix_matches_brute_force(spark, odd_dir):
    rows = jobs.backfilled(spark, odd_dir).select("run_date", "location", "title").collect()
    want = Counter((r["run_date"], _mode(r["location"], r["title"])) for r in rows)
    runs = Counter(r["run_date"] for r in rows)
    got = jobs.location_mix_by_run(spark, odd_dir).collect()
    assert {(r["run_date"], r["work_mode"]): r["postings"] for r in got} == dict(want)
    for r in got:
        assert abs(r["share"] - want[(r["run_date"], r["work_mode"])] / runs[r["run_date"]]) < 1e-4


def test_repost_counts_on_built_runs(spark):
    # Made-up snapshot files: Acme drops two 'Data Engineer' links and adds one new one.
    def rec(run, line, company, title, link):
        return (f"snapshots/{run}/jobs_000.csv", line, company, title, link, "", "", "", "", "",
                "", "")
    data = [rec("2026-01-05", 2, "Acme", "Data Engineer", "https://acme.example/jobs/1"),
            rec("2026-01-05", 3, "Acme", "Data Engineer", "https://acme.example/jobs/2"),
            rec("2026-01-05", 4, "ACME ", "SRE", "https://acme.example/jobs/3"),
            rec("2026-01-12", 2, "Acme", "Data Engineer - Apply now", "https://acme.example/jobs/9"),
            rec("2026-01-12", 3, "Acme", "SRE", "https://acme.example/jobs/3"),
            rec("2026-01-12", 4, "Beta", "Analyst", "https://beta.example/jobs/1")]
    df = spark.createDataFrame(data, SNAPSHOT_ROWS_SCHEMA)
    snap = lifecycle.backfill(with_url_key(import_snapshot_records(df)))
    got = [tuple(r) for r in trends.repost_counts(snap).collect()]
    assert got == [(dt.date(2026, 1, 12), "Acme", "data engineer", 1)]
