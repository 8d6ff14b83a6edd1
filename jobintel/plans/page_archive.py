"""An archive of captured pages that keeps every distinct body once.

The store holds the table ``bodies`` (``digest, body``) and the table ``captures`` with everything else of each
capture and the digest of its body. Bodies are written first, so a stop in between leaves no capture without
its body, and adding the same captures again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobintel.sources.tables import CAPTURES_SCHEMA

BODIES = "digest string, body string"
ENTRIES = CAPTURES_SCHEMA.replace("body string", "digest string")


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table of the store; empty before anything is written to it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def entries(spark: SparkSession, store: str) -> DataFrame:
    """Every archived capture, with the SHA-256 digest of its body in place of the body."""
    return _stored(spark, f"{store}/captures", ENTRIES)


def add(captures: DataFrame, store: str) -> None:
    """Archive the captures that ``store`` lacks, and of their bodies only those it does not know.

    Bodies are reduced to one for each digest before the shuffle, so one that a third of all pages share
    leaves each task once. Everything else works on digests.
    """
    spark = captures.sparkSession
    new = (captures.withColumn("digest", F.sha2("body", 256))
           .join(entries(spark, store).select("capture_id"), "capture_id", "left_anti"))
    known = _stored(spark, f"{store}/bodies", BODIES).select("digest")
    (new.where(F.col("digest").isNotNull()).select("digest", "body").join(known, "digest", "left_anti")
     .groupBy("digest").agg(F.first("body").alias("body")).write.mode("append").parquet(f"{store}/bodies"))
    (new.drop("body").dropDuplicates(["capture_id"]).select(*entries(spark, store).columns)
     .write.mode("append").parquet(f"{store}/captures"))


def restore(spark: SparkSession, store: str) -> DataFrame:
    """The archived captures with their bodies as they were."""
    return (entries(spark, store).join(_stored(spark, f"{store}/bodies", BODIES), "digest", "left")
            .select(*[name for name in entries(spark, store).columns if name != "digest"], "body"))


def page_changes(archived: DataFrame) -> DataFrame:
    """Which capture brought each body first, and whether a page differs from its version before.

    ``changed`` is NULL for failed captures and those without a body; they are no version of a page.
    """
    first = archived.where(F.col("digest").isNotNull()).groupBy("digest").agg(
        F.min(F.struct("fetched_at", "capture_id"))["capture_id"].alias("body_of"))
    version = F.col("ok") & F.col("digest").isNotNull()
    # Captures that are no version form groups of their own, by id, so they never gather in one task.
    page = Window.partitionBy("company", "kind", "url", "part_pos", F.when(~version, F.col("capture_id"))) \
        .orderBy("run_date", "fetched_at", "capture_id")
    changed = F.when(version, ~F.col("digest").eqNullSafe(F.lag("digest").over(page)))
    return (archived.withColumn("changed", changed).join(first, "digest", "left")
            .select("capture_id", "run_date", "body_of", "changed"))
