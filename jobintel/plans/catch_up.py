"""A store of posting snapshots, one per whole run, brought up to date from the captures of new runs alone.

The store holds the table ``snapshots``, partitioned by ``run_date``, and the table ``runs`` of the run dates
that are done. A run is done once its snapshot is written, so a stop in between repeats it with the same
result, and calling again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobintel.plans.harvest import SNAPSHOT_COLUMNS, Harvest
from jobintel.plans.run import whole_run_dates
from jobintel.plans.snapshot_store import rows_to_write
from jobintel.sources.tables import checkpointed

SNAPSHOTS = ("run_date date, url_key string, company string, title string, link string, location string, "
             "posted_date date, age_days int, seniority string, description string, first_seen date, "
             "last_seen date")


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table of the store; empty before anything is written to it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def stored_snapshots(spark: SparkSession, store: str) -> DataFrame:
    return _stored(spark, f"{store}/snapshots", SNAPSHOTS).select(*SNAPSHOT_COLUMNS)


def _write(rows: DataFrame, store: str) -> None:
    (rows.select(*SNAPSHOT_COLUMNS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_date").parquet(f"{store}/snapshots"))


def catch_up(captures: DataFrame, sources: DataFrame, manifest: DataFrame, store: str) -> None:
    """Harvest the whole runs that ``store`` lacks, and only their captures.

    First-seen dates go on from the stored snapshot before. When a run completes after later ones are stored,
    their dates are carried again over the stored keys, and snapshots in which one changes are rewritten.
    """
    spark = captures.sparkSession
    done = {row["run_date"] for row in _stored(spark, f"{store}/runs", "run_date date").collect()}
    due = [run for run in whole_run_dates(manifest) if run not in done]
    if not due:
        return
    fresh = checkpointed(Harvest(captures.where(F.col("run_date").isin(due)), sources).by_key.drop("first_seq"))
    _write(rows_to_write(fresh, due, stored_snapshots(spark, store)), store)
    spark.createDataFrame([(run,) for run in due], "run_date date").coalesce(1) \
        .write.mode("append").parquet(f"{store}/runs")
