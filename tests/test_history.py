"""Posting versions, reposts and competitors against walks over the runs one by one."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from jobintel.functions.classify import skills
from jobintel.functions.text import clean_title
from jobintel.operators import competitors, history, lifecycle

COLUMNS = "run_date date, url_key string, company string, title string, location string, posted_date date, description string"


@pytest.fixture(scope="module")
def snapshot(spark):
    """Made-up postings that come, go, change and return under other links."""
    draw, rows = random.Random(3), []
    for week in [0, 1, 2, 4, 5, 6, 7, 9]:
        for key in range(160):
            if draw.random() < 0.6:
                rows.append((date(2026, 1, 5) + timedelta(weeks=week), f"k{key:02}",
                             ["Acme", " acme ", "Bolt", None, ""][draw.randrange(7) % 5],
                             draw.choice(["Data Engineer", "data engineer - Remote", "SQL Analyst", " "]),
                             draw.choice([None, "Oslo"]), None, draw.choice(["python and sql", "java", None])))
    frame = spark.createDataFrame(rows, COLUMNS)
    return lifecycle.carry_first_seen(frame).cache()


def by_run(rows):
    rows = sorted(rows, key=lambda row: (row["run_date"], row["url_key"]))
    return [(run, {row["url_key"]: row for row in found}) for run, found in groupby(rows, lambda row: row["run_date"])]


def test_versions_match_a_walk_over_the_runs(snapshot):
    want, current, runs = {}, {}, by_run(snapshot.collect())
    for place, (run, rows) in enumerate(runs):
        following = runs[place + 1][0] if place + 1 < len(runs) else None
        for key, row in rows.items():
            values = tuple(row[name] for name in history.TRACKED)
            number, until, old = current.get(key, (0, None, None))
            if until == run and old == values:
                want[key, number][1] = following
            else:
                number += 1
                want[key, number] = [run, following, *values, [] if old is None else [
                    name for name, a, b in zip(history.TRACKED, old, values) if a != b]]
            current[key] = number, following, values
    found = {(row["url_key"], row["version"]): [row[name] for name in (
        "valid_from", "valid_to", *history.TRACKED, "changed")] for row in history.posting_versions(snapshot).collect()}
    assert found == want


def test_reposts_match_a_walk_over_the_runs(snapshot):
    rows = snapshot.withColumn("clean", F.lower(clean_title(F.col("title")))).collect()
    want, before, opened = {}, {}, {}
    for run, now in by_run(rows):
        def openings(keys, of, order):
            groups = defaultdict(list)
            for key in sorted(keys, key=order):
                name = ((of[key]["company"] or "").strip().lower(), (of[key]["clean"] or "").strip())
                if all(name):
                    groups[name].append(key)
            return groups
        new = openings(now.keys() - before.keys(), now, lambda key: key)
        gone = openings(before.keys() - now.keys(), before, lambda key: (opened[key], key))
        taken = {key: old for name, keys in new.items() for key, old in zip(keys, gone.get(name, []))}
        opened = {key: opened[key] if key in before else opened[taken[key]] if key in taken else run for key in now}
        want |= {(run, key): (taken.get(key), opened[key], (run - opened[key]).days) for key in now}
        before = now
    found = {(row["run_date"], row["url_key"]): (row["continues"], row["opened"], row["open_days"])
             for row in history.repost_first_seen(snapshot).collect()}
    assert found == want
    assert sum(old is not None for old, *_ in want.values()) > 20


def test_competitors_match_comparing_every_pair(spark):
    draw = random.Random(8)
    words = ["python", "sql", "java", "kafka", "spark", "nothing"]
    rows = [(date(2026, 1, 5 + draw.randrange(2)), f"k{draw.randrange(150)}", f"{draw.choice('ABCDEFGHIJ')}{draw.choice(['', ' '])}",
             "Role", None, None, " ".join(draw.sample(words, draw.randrange(1, 4)))) for _ in range(200)]
    rows = list({row[:2]: row for row in rows}.values()) + [(date(2026, 1, 5), "x", " ", "Role", None, None, "python")]
    table = spark.createDataFrame(rows, COLUMNS)
    profiles = defaultdict(Counter)
    newest = {key: max(row[0] for row in rows if row[1] == key) for _, key, *_ in rows}
    for row in table.withColumn("skills", skills("title", "description")).collect():
        if row["run_date"] == newest[row["url_key"]] and row["company"].strip():
            profiles[row["company"].strip()].update(row["skills"])

    def cosine(a, b):
        return round(sum(a[skill] * b[skill] for skill in a) / (
            sum(n * n for n in a.values()) * sum(n * n for n in b.values())) ** 0.5, 6)

    want = []
    for name, own in profiles.items():
        ranked = sorted((-cosine(own, other), rival, len(own.keys() & other.keys())) for rival, other in profiles.items()
                        if rival != name and own.keys() & other.keys())
        want += [(name, rank, rival, -score, shared) for rank, (score, rival, shared) in enumerate(ranked[:5], 1)]
    found = [tuple(row) for row in competitors.talent_competitors(table, block=3).collect()]
    assert sorted(found) == sorted(want)
