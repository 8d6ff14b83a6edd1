"""Hiring trends over the posting lifecycle: where postings are located by work mode, and
openings reposted under a new link.

Both are plain aggregations over the deduplicated snapshot of every run: no pairs are formed
within a group, so a company that reposts thousands of identical titles costs one counter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobintel.functions.classify import round_to
from jobintel.functions.text import clean_title, lstrip
from jobintel.operators.lifecycle import company_display, company_key, new_and_removed

# Work modes, tested in this order on the lower-cased location, then the title.
WORK_MODES = [("Hybrid", "hybrid"), ("Remote", "remote")]
ON_SITE = "On site"
UNKNOWN_MODE = "Unknown"


def work_mode(location, title) -> F.Column:
    """Hybrid or Remote when the location (else the title) says so; On site for any other
    non-blank location; Unknown without one."""
    loc = F.lower(F.coalesce(F.col(location), F.lit("")))
    ttl = F.lower(F.coalesce(F.col(title), F.lit("")))
    out = None
    for label, word in WORK_MODES:
        cond = F.contains(loc, F.lit(word)) | F.contains(ttl, F.lit(word))
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.when(lstrip(loc) != "", ON_SITE).otherwise(UNKNOWN_MODE)


def location_mix(snapshot: DataFrame) -> DataFrame:
    """Per run and work mode: deduplicated postings and their share of the run."""
    per = (snapshot.select("run_date", work_mode("location", "title").alias("work_mode"))
           .groupBy("run_date", "work_mode").agg(F.count("*").alias("postings")))
    total = F.sum("postings").over(Window.partitionBy("run_date"))
    return per.select("run_date", "work_mode", "postings",
                      round_to(F.col("postings") / total, 4).alias("share"))


def title_key(title: str = "title") -> F.Column:
    """Grouping key of an opening's title: cleaned, lower-cased, blank as ''."""
    return F.lower(F.coalesce(clean_title(F.col(title)), F.lit("")))


def repost_counts(snapshot: DataFrame) -> DataFrame:
    """Per run, company and title: openings that disappeared since the previous run while the
    same company and title appeared under a new link, counted as min(new, removed)."""
    changes = new_and_removed(snapshot).withColumns({"ckey": company_key(), "tkey": title_key()})
    counts = changes.groupBy("run_date", "ckey", "tkey").agg(
        F.count_if(F.col("change") == "new").alias("new"),
        F.count_if(F.col("change") == "removed").alias("removed"))
    reposts = counts.where((F.col("new") > 0) & (F.col("removed") > 0)).select(
        "run_date", "ckey", F.col("tkey").alias("title"),
        F.least("new", "removed").cast("bigint").alias("reposted"))
    names = company_display(snapshot.withColumn("_one", F.lit(1)), ["_one"]).drop("_one")
    return reposts.join(names, "ckey", "left").select(
        "run_date", F.coalesce("company", F.lit("")).alias("company"), "title", "reposted")
