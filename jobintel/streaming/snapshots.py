"""Incremental posting lifecycle over arriving snapshot files.

Each micro-batch appends its new records (by ``file_name``, ``line_no``) to a staging table, then
rebuilds only the runs that it touches. First-seen dates go on from the stored run before, so a
batch costs the same however long the history is. After a late run, later runs are rewritten where
a first-seen date changes. Replaying a batch changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobintel.functions.dates import run_date_of_file
from jobintel.operators import lifecycle
from jobintel.plans.snapshot_store import rows_to_write
from jobintel.sources.snapshots import import_snapshot_records, with_url_key
from jobintel.sources.tables import SNAPSHOT_ROWS_SCHEMA
from jobintel.streaming.ingest import BATCH_BYTES, _exists, append_runs, batch_run_dates, table_stream, unseen

POSTING_COLUMNS = ["run_date", "url_key", "company", "title", "link", "posted_date"]
OUTPUT_COLUMNS = [*POSTING_COLUMNS, "age_days", "first_seen", "last_seen"]
OUTPUT_SCHEMA = ("run_date date, url_key string, company string, title string, link string, posted_date date, "
                 "age_days int, first_seen date, last_seen date")


def update_batch(staged: str, output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = (batch.dropDuplicates(["file_name", "line_no"])
               .withColumn("run_date", run_date_of_file("file_name")))
        dates = [run for run in batch_run_dates(new) if run]
        if not dates:
            return
        new = unseen(spark, new.where(F.col("run_date").isNotNull()), staged, ["file_name", "line_no"], dates)
        append_runs(new, staged)
        rows = spark.read.parquet(staged).where(F.col("run_date").isin(dates)).drop("run_date")
        fresh = lifecycle.canonical_dedup(with_url_key(import_snapshot_records(rows))).select(*POSTING_COLUMNS)
        if _exists(spark, output):
            result = rows_to_write(fresh, dates, spark.read.schema(OUTPUT_SCHEMA).parquet(output))
        else:
            result = lifecycle.carry_first_seen(fresh)
        (result.select(*OUTPUT_COLUMNS).hint("rebalance", "run_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_date").parquet(output))
    return write


def run_incremental(spark: SparkSession, source_dir: str, out_dir: str,
                    file_glob: str = "snapshot_rows*.parquet", bytes_per_trigger: int = BATCH_BYTES) -> str:
    """Stream snapshot files until caught up; returns the lifecycle table's path.

    A batch takes files up to ``bytes_per_trigger``, and one file at least.
    """
    staged = os.path.join(out_dir, "staged")
    output = os.path.join(out_dir, "lifecycle")
    stream = table_stream(spark, source_dir, file_glob, SNAPSHOT_ROWS_SCHEMA, bytes_per_trigger)
    query = (stream.writeStream.foreachBatch(update_batch(staged, output))
             .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return output
