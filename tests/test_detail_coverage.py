"""Detail-page coverage per run and company: hand-built requests and whole-table invariants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from jobintel import jobs
from jobintel.operators import details
from jobintel.plans.harvest import Harvest
from jobintel.sources import tables

D = dt.date(2026, 1, 5)
ROWS = "run_date date, company string, capture_id string, pos int, link string, " \
       "location string, posted_date date, description string"
PAGES = "run_date date, link string, page_location string, description string, page_date date, " \
        "jsonld_date date, jsonld_location string"


def test_coverage_on_built_requests(spark):
    # Made-up postings and detail pages.
    rows = spark.createDataFrame([
        (D, "Acme", "c1", 0, "https://a.example/1", None, None, None),      # served, page fills
        (D, "Acme", "c1", 1, "https://a.example/2", None, None, "  "),      # served, no page
        (D, "Acme", "c1", 2, "https://a.example/3", "Berlin", D, "Text"),   # page adds nothing
        (D, "Acme", "c2", 0, "https://a.example/4", None, None, None),      # over the budget
        (D, None, "c3", 0, "https://n.example/1", "Paris", D, " "),         # blank text filled
    ], ROWS)
    pages = spark.createDataFrame([
        (D, "https://a.example/1", "Remote", "Body", None, None, None),
        (D, "https://a.example/3", None, "", None, None, None),
        (D, "https://a.example/4", "Oslo", "Body", D, None, None),
        (D, "https://n.example/1", None, "Body", None, None, None),
    ], PAGES)
    served = spark.createDataFrame([
        ("c1", 0, True), ("c1", 1, True), ("c1", 2, True), ("c2", 0, False), ("c3", 0, True),
    ], "capture_id string, pos int, served boolean")
    got = {r["company"]: r.asDict() for r in details.coverage(rows, pages, served).collect()}
    acme = got["Acme"]
    assert (acme["requested"], acme["served"], acme["captured"], acme["filled"]) == (4, 3, 2, 1)
    assert (acme["served_share"], acme["captured_share"], acme["filled_share"]) == (0.75, 0.5, 0.25)
    none = got[None]
    assert (none["requested"], none["served"], none["captured"], none["filled"]) == (1, 1, 1, 1)


def test_coverage_counts_every_request_on_odd_tables(spark, odd_dir):
    caps = tables.captures(spark, odd_dir), tables.sources(spark, odd_dir)
    got = jobs.detail_coverage(spark, odd_dir)
    assert got.count() == got.select("run_date", "company").distinct().count()
    totals = {r["run_date"]: (r["req"], r["srv"]) for r in
              got.groupBy("run_date").agg(F.sum("requested").alias("req"),
                                          F.sum("served").alias("srv")).collect()}
    reqs = Harvest(*caps).requests
    want = {r["run_date"]: (r["req"], r["srv"]) for r in
            reqs.groupBy("run_date").agg(F.count("*").alias("req"),
                                         F.sum(F.col("served").cast("int")).alias("srv")).collect()}
    assert totals == want
    for r in got.collect():
        assert r["requested"] >= r["served"] >= r["captured"] >= r["filled"] >= 0
