"""What happened to a posting over time: its versions, and the links an opening had before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobintel.functions.text import pystrip
from jobintel.operators.lifecycle import row_numbers
from jobintel.operators.trends import title_key
from jobintel.sources.tables import checkpointed

TRACKED = ["company", "title", "location", "posted_date", "description"]


def _runs(snapshot: DataFrame) -> DataFrame:
    """Every run date with its place in order and the run after it. One row a run, so it stays small."""
    in_order = Window.orderBy("run_date")
    return F.broadcast(snapshot.select("run_date").distinct().select(
        "run_date", F.row_number().over(in_order).alias("run_no"), F.lead("run_date").over(in_order).alias("next_run")))


def posting_versions(snapshot: DataFrame) -> DataFrame:
    """One row per version: a stretch of consecutive runs in which nothing about a posting changed.

    ``valid_to`` is the first run in which the version no longer holds, NULL while it does. ``changed``
    names what differs from the version before. All steps share one shuffle by ``url_key``.
    """
    by_key = Window.partitionBy("url_key").orderBy("run_no")
    rows = snapshot.select("url_key", "run_date", *TRACKED).join(_runs(snapshot), "run_date").withColumn(
        "before", F.lag(F.struct("run_no", *TRACKED)).over(by_key))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(name).eqNullSafe(F.col(f"before.{name}")), name) for name in TRACKED]))
    first = F.col("before").isNull()
    rows = rows.withColumn("changed", F.when(first, F.array().cast("array<string>")).otherwise(differing))
    rows = rows.withColumn("begins", first | (F.col("before.run_no") != F.col("run_no") - 1)
                           | (F.size("changed") > 0)).drop("before")
    ends = F.coalesce(F.lead("begins").over(by_key), F.lit(True))
    rows = rows.withColumn("end", F.when(ends, F.struct("next_run"))).withColumns({
        "version": F.sum(F.col("begins").cast("int")).over(by_key).cast("int"),
        "end": F.first("end", ignorenulls=True).over(by_key.rowsBetween(0, Window.unboundedFollowing))})
    return rows.where("begins").select("url_key", "version", F.col("run_date").alias("valid_from"),
                                       F.col("end.next_run").alias("valid_to"), *TRACKED, "changed")


def repost_first_seen(snapshot: DataFrame) -> DataFrame:
    """``snapshot`` with ``opened``: when the opening was first seen under any of its links.

    A link that is new in a run continues one that is gone since the run before, of the same company and
    cleaned title. Within these, new links in order take the gone ones that opened first. As that order may
    depend on earlier reposts, links are matched anew until no date changes: once more than the longest
    chain of reposts at most. Only one narrow row for each stay of a link takes part.
    """
    runs = _runs(snapshot)
    opening = [F.lower(pystrip("company")).alias("company"), title_key().alias("title")]
    at = F.struct("run_date", F.struct(*opening).alias("opening"))
    stays = checkpointed(
        snapshot.groupBy("url_key", "first_seen").agg(F.min(at).alias("start"), F.max(at).alias("stop"))
        .join(runs.select(F.col("run_date").alias("last_run"), "next_run"), F.col("stop.run_date") == F.col("last_run"))
        .select("url_key", "first_seen", F.struct(F.col("first_seen").alias("run"), "start.opening").alias("new"),
                F.struct(F.col("next_run").alias("run"), "stop.opening").alias("gone"),
                F.col("first_seen").alias("opened"), F.lit(None).cast("string").alias("continues")))

    def numbered(side: str, order: list[str]) -> DataFrame:
        named = (F.col(f"{side}.opening.company") != "") & (F.col(f"{side}.opening.title") != "")
        return row_numbers(stays.where(F.col(f"{side}.run").isNotNull() & named), side, order, "place")

    new = numbered("new", ["url_key"]).select("url_key", "first_seen", F.col("new").alias("at"), "place")
    while True:
        gone = numbered("gone", ["opened", "url_key"]).select(
            F.col("gone").alias("at"), "place", F.col("url_key").alias("found"), F.col("opened").alias("since"))
        matched = new.join(gone, ["at", "place"]).drop("at", "place")
        again = checkpointed(stays.join(matched, ["url_key", "first_seen"], "left").withColumns({
            "changed": ~F.col("continues").eqNullSafe(F.col("found"))
            | (F.col("opened") != F.coalesce("since", "first_seen")),
            "continues": F.col("found"), "opened": F.coalesce("since", "first_seen")}).drop("found", "since"))
        stays = again.drop("changed")
        if again.where("changed").isEmpty():
            break
    rows = snapshot.select("run_date", "url_key", "company", "title", "first_seen").join(
        stays.select("url_key", "first_seen", "opened", "continues"), ["url_key", "first_seen"])
    return rows.select("run_date", "url_key", "company", "title",
                       F.when(F.col("run_date") == F.col("first_seen"), F.col("continues")).alias("continues"),
                       "first_seen", "opened", F.datediff("run_date", "opened").alias("open_days"))
