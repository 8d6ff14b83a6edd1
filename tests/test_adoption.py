"""First uses of skills and rising terms against plain counting over made-up postings."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from jobintel import config
from jobintel.functions.classify import skills
from jobintel.operators import adoption

COLUMNS = ("file_name string, line_no int, run_date date, url_key string, company string, title string, "
           "description string, posted_date date")


def weeks(number):
    return date(2026, 1, 5) + timedelta(weeks=number)


def test_skill_adoption_matches_counting(spark):
    draw, rows = random.Random(5), []
    for week in range(7):
        for key in range(25):
            if draw.random() < 0.5:
                rows.append(("f", key, weeks(week), f"k{key}", draw.choice(["Acme", " acme", "Bolt", "Bolt ", None, " "]),
                             draw.choice(["Python Engineer", "Analyst", None]), draw.choice(["sql and kafka", "", None]), None))
    table = spark.createDataFrame(rows, COLUMNS)
    spellings, runs, uses = defaultdict(Counter), defaultdict(set), defaultdict(set)
    for row in table.withColumn("skills", skills("title", "description")).collect():
        name = (row["company"] or "").strip()
        if name:
            spellings[name.lower()][name] += 1
            runs[name.lower()].add(row["run_date"])
            for skill in row["skills"]:
                uses[name.lower(), skill].add((row["run_date"], row["url_key"]))
    want = set()
    for (company, skill), found in uses.items():
        dates = sorted({run for run, _ in found})
        name = min(spellings[company], key=lambda spelling: (-spellings[company][spelling], spelling))
        want.add((name, skill, dates[0], dates[-1], len(dates), len({key for _, key in found}),
                  sum(run < dates[0] for run in runs[company]), sum(run > dates[-1] for run in runs[company])))
    assert set(map(tuple, adoption.skill_adoption(table).collect())) == want and want


def test_rising_terms_match_counting(spark):
    texts = ["Zig C++ dev.", "ZIG -- node.js, 2026", "python Straße .net", "été क्षि zig", None, "", "data-mesh... data-mesh"]
    draw = random.Random(6)
    rows = [("f", place, weeks(draw.randrange(6)), draw.choice([None, *[f"k{key}" for key in range(60)]]), "Acme",
             draw.choice(texts), draw.choice(texts), draw.choice([None, weeks(0)])) for place in range(200)]
    first = {}
    for row in sorted(rows, key=lambda row: (row[2], row[7] is None, row[1])):
        if row[3]:
            first.setdefault(row[3], row)
    counts = {True: Counter(), False: Counter()}
    postings = Counter()
    for row in first.values():
        recent = row[2] >= weeks(4)
        postings[recent] += 1
        # Python's \w lacks the marks that belong to a term, so they are named here.
        found = {term.strip(".-") for term in re.findall(r"[\wऀ-ॣ+#.\-]+", f"{row[5] or ''} {row[6] or ''}".lower())}
        counts[recent].update(term for term in found if re.search(r"[^\W\d]", term) and term not in config.SKILL_ALIASES)
    n, m, want = postings[True], postings[False], {}
    for term in counts[True]:
        a, b = counts[True][term], counts[False][term]
        share = (a + b) / (n + m)
        if a / n > b / m:
            want[term] = a, b, pytest.approx((a / n - b / m) / (share * (1 - share) * (1 / n + 1 / m)) ** 0.5)
    table = spark.createDataFrame(rows, COLUMNS)
    found = {row["term"]: (row["recent_postings"], row["earlier_postings"], row["z"])
             for row in adoption.rising_terms(table, recent_runs=2).collect()}
    assert found == want and want
    assert adoption.rising_terms(table, recent_runs=6).isEmpty() and adoption.rising_terms(table.limit(0)).isEmpty()
