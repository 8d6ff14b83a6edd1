"""CSV exports: files read back give exactly the strings written, one file per run or source file."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from jobintel import config, jobs
from jobintel.sources import csv_files


def _round_trip(spark, strings, key, order, columns):
    out = tempfile.mkdtemp(prefix="csv-test-")
    csv_files.write_csv_per_key(strings, key, order, columns, out)
    parts = [d for d in os.listdir(out) if d.startswith(key + "=")]
    for d in parts:
        assert len([f for f in os.listdir(os.path.join(out, d)) if f.endswith(".csv")]) == 1
    back = csv_files.read_csv(spark, out)
    # An empty field reads back as NULL; the written value was ''.
    back = back.select(F.col(key).cast("string").alias(key),
                       *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])
    written = strings.select(F.col(key).cast("string").alias(key), *columns)
    return sorted(map(tuple, back.collect())), sorted(map(tuple, written.collect())), len(parts)


def test_snapshot_csv_round_trip(spark, odd_dir):
    strings = jobs.snapshot_csv_export(spark, odd_dir)
    back, written, files = _round_trip(spark, strings, "run_date", ["row_no"],
                                       config.SNAPSHOT_CSV_COLUMNS)
    assert back == written
    assert files == strings.select("run_date").distinct().count()
    assert any("\n" in r[8] or "," in r[8] for r in written)   # descriptions needing quotes


def test_enriched_csv_round_trip(spark, odd_dir):
    strings = jobs.enriched_csv_export(spark, odd_dir)
    assert strings.count() == jobs.snapshot_csv_import(spark, odd_dir).count()
    back, written, files = _round_trip(spark, strings, "file_name", ["line_no"],
                                       config.ENRICHED_CSV_COLUMNS)
    assert back == written
    row = strings.where(F.col("skills") != "[]").first()
    assert row["skills"].startswith('["') and row["relevancy"].count(".") == 1


def test_read_postings_csv_fills_absent_columns(spark):
    from jobintel.sources.snapshots import import_snapshot_records

    folder = tempfile.mkdtemp(prefix="csv-read-")
    # A made-up legacy file: no seniority or first_seen column, plus a column the layout lacks.
    with open(os.path.join(folder, "jobs_000.csv"), "w", encoding="utf-8", newline="") as f:
        f.write('company,title,link,location,posted_date,age_days,description,last_seen,extra\r\n')
        f.write('Acme,"Engineer, Data",https://acme.example/j/1,,2026-01-05,3,"line one\r\nline two",'
                '2026-01-12,x\r\n')
    rows = csv_files.read_postings_csv(spark, folder, config.SNAPSHOT_CSV_COLUMNS)
    assert rows.columns == ["file_name", "line_no", *config.SNAPSHOT_CSV_COLUMNS]
    typed = import_snapshot_records(rows).first()
    # The file ends records in CR LF, so the CR LF inside the quoted field reads back as LF.
    assert typed["title"] == "Engineer, Data" and typed["description"] == "line one\nline two"
    assert typed["seniority"] == "Unknown" and typed["first_seen"] is None
    assert str(typed["last_seen"]) == "2026-01-12" and typed["location"] is None
