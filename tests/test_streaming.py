"""Streaming jobs: exactly-once ingest across restarts, and the incremental lifecycle equal to
the batch backfill even when a run's files arrive after later runs."""

from __future__ import annotations

import os
import shutil
import tempfile
import time

from pyspark.sql import functions as F

from jobintel import jobs
from jobintel.sources import tables
from jobintel.streaming import snapshots as stream_snapshots


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_incremental_snapshots_equal_backfill_with_a_late_run(spark, odd_dir):
    rows = tables.snapshot_rows(spark, odd_dir).withColumn(
        "_run", F.regexp_extract("file_name", r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1))
    runs = sorted(r[0] for r in rows.select("_run").distinct().collect())
    late = runs[len(runs) // 2]
    src = tempfile.mkdtemp(prefix="snapshots-src-")
    # Every run but one arrives in date order; the held-back run arrives last.
    for i, run in enumerate([r for r in runs if r != late] + [late]):
        part = rows.where(F.col("_run") == run).drop("_run")
        part.coalesce(1).write.parquet(os.path.join(src, f"tmp-{i:03d}"))
        written = [f for f in os.listdir(os.path.join(src, f"tmp-{i:03d}")) if f.endswith(".parquet")]
        os.rename(os.path.join(src, f"tmp-{i:03d}", written[0]),
                  os.path.join(src, f"snapshot_rows_{i:03d}.parquet"))
        time.sleep(0.01)
    out = tempfile.mkdtemp(prefix="snapshots-out-")
    table = stream_snapshots.run_incremental(spark, src, out, bytes_per_trigger=1)
    cols = stream_snapshots.OUTPUT_COLUMNS
    got = _rows(spark.read.parquet(table), cols)
    want = _rows(jobs.snapshot_backfill(spark, odd_dir), cols)
    assert got == want
    # Replaying the whole input after losing the checkpoint changes nothing.
    shutil.rmtree(os.path.join(out, "_checkpoint"))
    stream_snapshots.run_incremental(spark, src, out)
    assert _rows(spark.read.parquet(table), cols) == want


def test_a_batch_in_date_order_reads_and_writes_its_own_run_only(spark):
    """Made-up postings: the runs before the last one keep their files when a new run arrives."""
    src, out = tempfile.mkdtemp(prefix="snapshots-src-"), tempfile.mkdtemp(prefix="snapshots-out-")

    def deliver(run, links):
        rows = [(f"snapshots/{run}/jobs_001.csv", place, "Acme", "Dev", link, *[None] * 7)
                for place, link in enumerate(links, 2)]
        spark.createDataFrame(rows, tables.SNAPSHOT_ROWS_SCHEMA).coalesce(1).write.parquet(f"{src}/new-{run}")
        [written] = [name for name in os.listdir(f"{src}/new-{run}") if name.endswith(".parquet")]
        os.rename(f"{src}/new-{run}/{written}", f"{src}/snapshot_rows_{run}.parquet")
        table = spark.read.parquet(stream_snapshots.run_incremental(spark, src, out))
        dates = {(str(row["run_date"]), row["link"][-1]): str(row["first_seen"]) for row in table.collect()}
        return dates, set(table.inputFiles())

    deliver("2026-01-05", ["https://a.example/1", "https://a.example/2"])
    _, before = deliver("2026-01-12", ["https://a.example/1"])
    dates, after = deliver("2026-01-26", ["https://a.example/1", "https://a.example/2"])
    assert before < after
    assert dates["2026-01-26", "1"] == "2026-01-05" and dates["2026-01-26", "2"] == "2026-01-26"
    # A late run without posting 1 ends its stay; the runs before the late one keep their files.
    dates, last = deliver("2026-01-19", ["https://a.example/2"])
    assert before < last and not after <= last
    assert dates["2026-01-26", "1"] == "2026-01-26" and dates["2026-01-26", "2"] == "2026-01-19"


def test_tables_stored_as_folders_of_part_files_are_read_whole(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="parts-src-")
    for name in ("captures", "snapshot_rows"):
        tables.read_table(spark, odd_dir, name).repartition(3).write.parquet(tables.table_path(root, name))
    for job in (jobs.captures_ingest, jobs.incremental_snapshots):
        want, got = job(spark, odd_dir), job(spark, root)
        assert want.count() > 0
        assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
