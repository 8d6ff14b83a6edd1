"""Bringing the snapshot store up to date in any order of runs, with made-up harvests."""

from __future__ import annotations

import random
from datetime import date, timedelta
from types import SimpleNamespace

from pyspark.sql import functions as F

from jobintel.plans import catch_up
from jobintel.sources import tables


def test_a_late_run_corrects_the_dates_after_it(spark, monkeypatch):
    draw = random.Random(4)
    runs = [date(2026, 1, 5) + timedelta(weeks=week) for week in range(4)]
    rows = [(run, f"k{key}", "A", "Dev", "l", None, None, None, "Mid", place)
            for place, run in enumerate(runs) for key in range(20) if draw.random() < 0.7]
    harvest = spark.createDataFrame(rows, "run_date date, url_key string, company string, title string, link string, "
                                    "location string, posted_date date, description string, seniority string, first_seq int")
    asked = []

    def harvested(captures, sources):
        asked.append({row["run_date"] for row in captures.select("run_date").distinct().collect()})
        return SimpleNamespace(by_key=captures)

    monkeypatch.setattr(catch_up, "Harvest", harvested)
    store = tables.scratch_dir(spark, "store")
    for whole in ([runs[0]], [runs[0], runs[1], runs[3]], runs, runs):
        manifest = spark.createDataFrame([(run, 1, "complete") for run in whole],
                                         "run_date date, attempt int, status string")
        catch_up.catch_up(harvest, None, manifest, store)
    assert asked == [{runs[0]}, {runs[1], runs[3]}, {runs[2]}]
    want, before = {}, {}
    for run in runs:
        before = {row[1]: before.get(row[1], run) for row in rows if row[0] == run}
        want |= {(run, key): first for key, first in before.items()}
    stored = catch_up.stored_snapshots(spark, store)
    assert {(row["run_date"], row["url_key"]): row["first_seen"] for row in stored.collect()} == want
    assert stored.where(F.col("seniority") != "Mid").isEmpty() and stored.count() == len(want)
