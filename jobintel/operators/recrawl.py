"""What a run still lacks: requests without a usable response, and pages that were never asked for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobintel.operators.captures import FEED_PROFILES, capture_status

REQUEST = ["run_date", "company", "kind", "url", "part_pos"]


def recrawl_list(captures: DataFrame, sources: DataFrame, manifest: DataFrame, postings: DataFrame,
                 requests: DataFrame) -> DataFrame:
    """One row per request of a run of ``manifest`` that has no usable response.

    ``reason`` is the status of its latest capture, or 'missing' for a seed listing or a detail page that was
    never requested. ``postings`` are those that ask for a detail page, and ``requests`` tells which of them
    the run's budget serves.
    """
    runs = manifest.select("run_date").distinct()
    made = (capture_status(captures).select(*REQUEST, "seed_url", "capture_id", "fetched_at", "status")
            .dropDuplicates(["capture_id"]).join(runs, "run_date", "left_semi"))
    latest = F.max(F.struct("fetched_at", "capture_id", "status"))
    failed = (made.groupBy(*REQUEST).agg(latest["status"].alias("reason"), F.count(F.lit(1)).alias("attempts"),
                                         F.max(F.col("status") == "ok").alias("answered"))
              .where(~F.col("answered")).drop("answered"))
    # A handful of dates, one a week.
    dates = [row["run_date"] for row in runs.collect()]
    kind = F.when(F.col("profile").isin(FEED_PROFILES), "feed").otherwise("listing")
    seeds = sources.select("company", kind.alias("kind"), F.explode(F.array_distinct("seed_urls")).alias("url")) \
        .where(F.col("url").isNotNull()).withColumn("run_date", F.explode(F.lit(dates).cast("array<date>")))
    asked = made.select("run_date", "company", F.explode(F.array("seed_url", "url")).alias("url")).distinct()
    served = (postings.join(requests.where("served").select("capture_id", "pos"), ["capture_id", "pos"], "left_semi")
              .where(F.col("link").isNotNull()).select("run_date", "company", F.lit("detail").alias("kind"),
                                                       F.col("link").alias("url")).distinct()
              .join(runs, "run_date", "left_semi"))
    fetched = made.where(F.col("kind") == "detail").select("run_date", "url").distinct()
    missing = (seeds.join(asked, ["run_date", "company", "url"], "left_anti")
               .unionByName(served.join(fetched, ["run_date", "url"], "left_anti"))
               .withColumns({"part_pos": F.lit(0), "reason": F.lit("missing"), "attempts": F.lit(0).cast("long")}))
    return failed.unionByName(missing).select(*REQUEST, "reason", "attempts")
