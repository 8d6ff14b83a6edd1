"""Reading the input tables with their schemas enforced.

Each table is one Parquet dataset ``<root>/<name>.parquet``. Schemas are fixed on read so a
changed or extra column in a new delivery cannot change results silently.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SOURCES_SCHEMA = (
    "company string, source_pos int, seed_urls array<string>, profile string, "
    "is_complete boolean, always_detail boolean, skip_patterns array<string>, "
    "title_include string, title_exclude string, card_selector string, title_selector string, "
    "location_selector string, harvest_cap int, validation_cap int")
SITE_RULES_SCHEMA = (
    "company string, link_tiers array<string>, location_selectors array<string>, link_pattern string, "
    "link_blocklist array<string>, min_title_chars int, min_title_words int")
RUN_MANIFEST_SCHEMA = ("run_date date, attempt int, started_at timestamp, finished_at timestamp, "
                       "status string")
CAPTURES_SCHEMA = ("capture_id bigint, run_date date, company string, seed_url string, url string, "
                   "kind string, part_pos int, ok boolean, fetched_at timestamp, body string")
SNAPSHOT_ROWS_SCHEMA = (
    "file_name string, line_no int, company string, title string, link string, location string, "
    "posted_date string, age_days string, seniority string, description string, "
    "first_seen string, last_seen string")
EXPORT_ROWS_SCHEMA = (
    "file_name string, line_no int, company string, title string, link string, location string, "
    "posted_date string, age_days string, function string, seniority string, "
    "skills_in_title string, company_group string, product_focus string, "
    "product_focus_tokens string, primary_skill string, extracted_skills string, "
    "relevancy string, trend_score string, first_seen string, last_seen string")

# Spark's settings for the rows and bytes that a Python worker gets at once, and how many suit whole pages.
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
ROWS_AT_ONCE = 256
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
BYTES_AT_ONCE = 1 << 21

SCHEMAS = {
    "sources": SOURCES_SCHEMA,
    "site_rules": SITE_RULES_SCHEMA,
    "run_manifest": RUN_MANIFEST_SCHEMA,
    "captures": CAPTURES_SCHEMA,
    "snapshot_rows": SNAPSHOT_ROWS_SCHEMA,
    "export_rows": EXPORT_ROWS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def sources(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sources")


def captures(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "captures")


def snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "snapshot_rows")


def export_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "export_rows")


def run_manifest(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_manifest")


def spread(df: DataFrame) -> DataFrame:
    """``df`` over at least as many partitions as the cluster has task slots.

    Used before CPU-heavy per-row work (page parsing, enrichment). A large table arrives in many
    file splits and is left as it is, so nothing is shuffled; a small one (one file with one
    row group) would run that work in a single task, so it is spread round-robin first. Rows that
    come out of a shuffle are dealt already, and counting their partitions would run it.
    """
    plan = df._jdf.queryExecution().executedPlan().toString()
    if re.search(r"\bExchange\b", plan):
        return df
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for tables this run writes, under the session's checkpoint folder.

    On a cluster, ``spark.checkpoint.dir`` names shared storage. Only when it is unset, as in a
    local session, a local temporary folder is created and set as the checkpoint folder.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="jobintel-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return os.path.join(base, f"{purpose}-{uuid.uuid4().hex}")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder and read back with its lineage cut.

    Used for intermediates that several branches read and for results a writer must not read
    from the path it replaces. The folder is set only when the session has none. Python workers
    get at most ``ROWS_AT_ONCE`` rows and about ``BYTES_AT_ONCE`` bytes at a time, so what they hold grows neither
    with the table nor with the length of its pages.
    """
    spark = df.sparkSession
    scratch_dir(spark, "checkpoint")
    before = spark.conf.get(BATCH_ROWS)
    bytes_before = spark.conf.get(BATCH_BYTES, None)
    # Zero or less means no limit.
    if not 0 < int(before) <= ROWS_AT_ONCE:
        spark.conf.set(BATCH_ROWS, str(ROWS_AT_ONCE))
    if bytes_before is None:
        spark.conf.set(BATCH_BYTES, str(BYTES_AT_ONCE))
    try:
        return df.checkpoint(eager=True)
    finally:
        spark.conf.set(BATCH_ROWS, before)
        if bytes_before is None:
            spark.conf.unset(BATCH_BYTES)
