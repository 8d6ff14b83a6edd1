"""A whole run as a unit: only runs with a completed attempt and a non-failing verdict publish."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from jobintel.plans import run as run_plan
from jobintel.sources import tables


def test_end_to_end_publishes_only_whole_passing_runs(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="runs-test-")
    manifest = tables.run_manifest(spark, odd_dir)
    summary = run_plan.end_to_end(tables.captures(spark, odd_dir), tables.sources(spark, odd_dir),
                                  manifest, out).collect()
    assert summary
    completed = {r["run_date"] for r in manifest.where(F.col("status") == "complete").collect()}
    for r in summary:
        assert r["whole"] == (r["run_date"] in completed)
        assert r["published"] == (r["whole"] and r["verdict"] is not None and r["verdict"] != "fail")
    published = spark.read.parquet(os.path.join(out, "published"))
    assert {r["run_date"] for r in published.select("run_date").distinct().collect()} == \
        {r["run_date"] for r in summary if r["published"]}
    counts = {r["run_date"]: r["count"] for r in published.groupBy("run_date").count().collect()}
    for r in summary:
        if r["published"]:
            assert counts[r["run_date"]] == r["postings"]
    never_completed = {r["run_date"] for r in manifest.collect()} - completed
    assert not any(r["published"] for r in summary if r["run_date"] in never_completed)
