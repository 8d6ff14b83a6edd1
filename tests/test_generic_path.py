"""The generic path on a made-up career site written as tables: anchor filter, skip rules and
triage, each outcome exercised once."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from jobintel import jobs
from jobintel.sources.tables import CAPTURES_SCHEMA, SOURCES_SCHEMA

SEED = "https://gen.example/careers"
LISTING = """<html><body>
<a href="/about">About us</a>
<a href="/jobs/10">Senior Data Engineer - Berlin</a>
<a href="https://gen.example/careers/">Careers</a>
<a href="/jobs/11">Data Engineering Internship</a>
<a href="/positions/12">Platform Engineer</a>
<a href="/positions/13" data-location="Lisbon">Data Engineer</a>
<a href="/positions/14" data-location="Lisbon">Sales Manager</a>
</body></html>"""


@pytest.fixture(scope="module")
def site(spark):
    folder = tempfile.mkdtemp(prefix="generic-site-")
    run, at = dt.date(2026, 3, 2), dt.datetime(2026, 3, 2, 6, 0)
    sources = [("Gen", 0, [SEED], None, False, False, ["internship"], None, None, None, None,
                None, None, None)]
    captures = [(1, run, "Gen", SEED, SEED, "listing", 0, True, at, LISTING),
                (1, run, "Gen", SEED, SEED, "listing", 0, True, at, LISTING)]   # redelivered
    spark.createDataFrame(sources, SOURCES_SCHEMA).write.parquet(os.path.join(folder, "sources.parquet"))
    spark.createDataFrame(captures, CAPTURES_SCHEMA).write.parquet(os.path.join(folder, "captures.parquet"))
    return folder


def _by_link(rows, col):
    return {r["link"]: r[col] for r in rows}


def test_job_anchor_filter(spark, site):
    got = _by_link(jobs.job_anchor_filter(spark, site).collect(), "is_job")
    assert got == {"https://gen.example/about": False, "https://gen.example/jobs/10": True,
                   "https://gen.example/careers/": False, "https://gen.example/jobs/11": True,
                   "https://gen.example/positions/12": True, "https://gen.example/positions/13": True,
                   "https://gen.example/positions/14": True}


def test_skip_rules(spark, site):
    got = _by_link(jobs.skip_rules(spark, site).collect(), "kept")
    assert got == {"https://gen.example/jobs/10": True, "https://gen.example/jobs/11": False,
                   "https://gen.example/positions/12": True, "https://gen.example/positions/13": True,
                   "https://gen.example/positions/14": True}


def test_relevance_triage(spark, site):
    rows = jobs.relevance_triage(spark, site).collect()
    got = {r["raw_title"]: (r["title"], r["decision"]) for r in rows}
    assert got == {
        "Senior Data Engineer - Berlin": ("Senior Data Engineer", "detail"),   # place word, ATS link
        "Platform Engineer": ("Platform Engineer", "detail"),                  # no location
        "Data Engineer": ("Data Engineer", "keep"),                            # scores 3
        "Sales Manager": ("Sales Manager", "drop"),                            # scores 0
    }
