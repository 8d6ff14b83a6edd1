"""One run as a unit: harvest, enrich, export, validate, and publish only a whole, passing run.

A run is whole when some attempt of it finished with status 'complete' in the run manifest. Its
snapshot is published (written to the published table, partitioned by ``run_date``) only when
it is whole and its export's verdict is not 'fail'.
"""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobintel.operators import quality
from jobintel.plans.enrich import enrich
from jobintel.plans.exports import as_export_rows, enriched_strings
from jobintel.plans.harvest import SNAPSHOT_COLUMNS, Harvest
from jobintel.operators.lifecycle import row_numbers
from jobintel.sources.tables import checkpointed


def whole_runs(manifest: DataFrame) -> DataFrame:
    """Per run date: its latest attempt's status and whether any attempt completed."""
    latest = F.max(F.struct("attempt", "status")).alias("latest")
    return manifest.groupBy("run_date").agg(
        latest, F.max((F.col("status") == "complete").cast("int")).alias("_done")).select(
        "run_date", F.col("latest.status").alias("run_status"), (F.col("_done") == 1).alias("whole"))


def whole_run_dates(manifest: DataFrame) -> list[date]:
    """Dates of the runs that completed; there is one a week, so the list is short."""
    return sorted(row["run_date"] for row in whole_runs(manifest).where("whole").collect())


def numbered(snapshot: DataFrame) -> DataFrame:
    """The snapshot with ``row_no`` in snapshot order: lower-cased company, lower-cased title,
    then first position, numbered without gathering a run in one task."""
    keyed = snapshot.withColumns({"_company": F.lower(F.coalesce("company", F.lit(""))),
                                  "_title": F.lower(F.coalesce("title", F.lit("")))})
    out = row_numbers(keyed, "run_date", ["_company", "_title", "first_seq", "url_key"])
    return out.drop("_company", "_title")


def end_to_end(captures: DataFrame, sources: DataFrame, manifest: DataFrame,
               out_dir: str) -> DataFrame:
    """Harvest every whole run, validate its export, publish those that do not fail, and return
    one summary row per run of the manifest; runs that never completed have no postings."""
    runs = whole_runs(manifest)
    of_whole_runs = captures.where(F.col("run_date").isin(whole_run_dates(manifest)))
    snap = numbered(Harvest(of_whole_runs, sources).snapshots())
    file_name = F.concat(F.lit("exports/"), F.date_format("run_date", "yyyy-MM-dd"), F.lit("/jobs.csv"))
    exports = as_export_rows(enriched_strings(enrich(snap)), file_name, F.col("row_no") + 1)
    report = quality.validate(exports, sources)
    verdicts = (report.where(F.col("check") == "verdict")
                .select(F.to_date(F.regexp_extract("file_name", r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1))
                        .alias("run_date"), F.col("status").alias("verdict"),
                        F.col("n").alias("failed_checks")))
    counts = snap.groupBy("run_date").agg(F.count("*").alias("postings"))
    summary = (runs.join(counts, "run_date", "left").join(verdicts, "run_date", "left")
               .withColumn("postings", F.coalesce("postings", F.lit(0)))
               .withColumn("published", F.coalesce("whole", F.lit(False)) &
                           (F.coalesce("verdict", F.lit("fail")) != "fail")))
    summary = checkpointed(summary)
    publish = summary.where("published").select("run_date")
    (snap.join(publish, "run_date").select("row_no", *SNAPSHOT_COLUMNS)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_date").parquet(os.path.join(out_dir, "published")))
    return summary.select("run_date", F.coalesce("run_status", F.lit("unknown")).alias("run_status"),
                          F.coalesce("whole", F.lit(False)).alias("whole"), "postings", "verdict",
                          "failed_checks", "published")
