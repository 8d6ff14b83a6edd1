"""Profile-path postings: one schema for every extractor, per-source rules and dedup."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobintel import config
from jobintel.functions import text
from jobintel.functions.text import blank_to_null, lstrip, pystrip
from jobintel.operators import boards, feeds
from jobintel.operators.boards import title_rule_ok
from jobintel.operators.generic import dedup_by_key

CONFORM_COLUMNS = ["run_date", "company", "capture_id", "item_pos", "raw_title", "title", "link",
                   "location", "posted_date", "description", "source_pos", "seed_pos", "part_pos"]
_RECORD = ["run_date", "company", "capture_id", "seed_url", "item_pos", "raw_title", "link",
           "location", "posted_date", "description", "source_pos", "seed_pos", "part_pos", "tier"]


def extractor_records(captures: DataFrame, sources: DataFrame) -> DataFrame:
    """Rows of every profile extractor in one shape, with repeats kept."""
    def feed(df: DataFrame, raw: str = "title") -> DataFrame:
        return df.withColumns({"raw_title": F.col(raw), "tier": F.lit(0)})
    parts = [
        feed(feeds.greenhouse_postings(captures, sources)),
        feed(feeds.lever_postings(captures, sources)),
        feed(feeds.ashby_postings(captures, sources)),
        feed(feeds.workday_postings(captures, sources)),
        feed(feeds.search_feed_postings(captures, sources), "label")
        .withColumns({"location": F.lit(None).cast("string"),
                      "description": F.lit(None).cast("string")}),
        boards.board_cards(captures, sources).withColumns({
            "posted_date": F.lit(None).cast("date"), "description": F.lit(None).cast("string")}),
    ]
    return reduce(DataFrame.unionByName, [p.select(*_RECORD) for p in parts])


def conform(records: DataFrame) -> DataFrame:
    """Split each raw title into title and location, clean the title, prefer the record's own
    location, cut descriptions to 4,000 characters; blank text becomes NULL."""
    split_title, split_loc = text.split_title_location("raw_title")
    out = records.withColumns({"_st": split_title, "_sl": split_loc})
    return out.withColumns({
        "title": blank_to_null(text.clean_title("_st")),
        "location": F.coalesce(blank_to_null("location"), "_sl"),
        "description": blank_to_null(F.substring("description", 1, config.DESCRIPTION_MAX_CHARS)),
        "raw_title": blank_to_null("raw_title"),
        "link": blank_to_null("link"),
    }).drop("_st", "_sl")


def with_source_rules(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Attach the per-source flags and patterns the rules below read."""
    cols = [c for c in ("company", "profile", "is_complete", "always_detail", "title_include",
                        "title_exclude", "no_dedup", "link_pattern", "link_blocklist",
                        "min_title_chars", "min_title_words") if c in sources.columns]
    return rows.join(sources.select(*cols), "company", "left")


def record_rule_ok(rows: DataFrame) -> Column:
    """Link and title are present; optional per-source link shape, link blocklist and minimum
    title size hold."""
    ok = (F.coalesce(lstrip("link"), F.lit("")) != "") & (F.coalesce(lstrip("title"), F.lit("")) != "")
    raw = pystrip(F.coalesce("raw_title", F.lit("")))
    if "link_pattern" in rows.columns:
        ok = ok & (F.col("link_pattern").isNull() | F.coalesce(F.regexp_like("link", F.col("link_pattern")), F.lit(False)))
    if "link_blocklist" in rows.columns:
        ok = ok & ~F.coalesce(F.exists("link_blocklist", lambda b: F.contains(F.col("link"), b)), F.lit(False))
    if "min_title_chars" in rows.columns:
        ok = ok & (F.col("min_title_chars").isNull() | (F.length(raw) >= F.col("min_title_chars")))
    if "min_title_words" in rows.columns:
        ok = ok & (F.col("min_title_words").isNull() | (text.word_count(raw) >= F.col("min_title_words")))
    return ok


def listing_dedup(rows: DataFrame) -> DataFrame:
    """First row per exact link within each listing, by (part_pos, item_pos); sources flagged
    ``no_dedup`` keep every row. Returns the kept rows."""
    if "no_dedup" in rows.columns:
        keep_all = rows.where(F.coalesce("no_dedup", F.lit(False))).withColumn("dedup_key", F.col("link"))
        rows = rows.where(~F.coalesce("no_dedup", F.lit(False)))
        return dedup_by_key(rows, F.col("link"), "item_pos").unionByName(keep_all, allowMissingColumns=True)
    return dedup_by_key(rows, F.col("link"), "item_pos")


def merge_boards(rows: DataFrame) -> DataFrame:
    """One row per (run_date, company, link) over all of a company's seeds: the first by
    (seed_pos, part_pos, item_pos)."""
    best = F.min(F.struct("seed_pos", "part_pos", "item_pos", "capture_id")).alias("b")
    return (rows.groupBy("run_date", "company", "link").agg(best)
            .select("run_date", "company", "link", "b.capture_id", "b.item_pos"))


def volume_alerts(harvested: DataFrame, captures: DataFrame, sources: DataFrame,
                  default_cap: int = config.DEFAULT_COMPANY_CAP) -> DataFrame:
    """Companies of each run whose harvest exceeds the cap expected of them (status 'warn').

    ``harvested`` has one row per posting found, before duplicates are merged; those whose title
    holds a role word count. Companies whose captures yield nothing are listed with 0 postings. A
    large harvest often means that navigation links pass for postings. No posting is removed.
    """
    counts = (harvested.where(text.has_role_word("title")).groupBy("run_date", "company")
              .agg(F.count(F.lit(1)).alias("postings")))
    caps = sources.groupBy("company").agg(
        F.coalesce(F.max("harvest_cap"), F.lit(default_cap)).cast("int").alias("cap"))
    return (captures.select("run_date", "company").distinct().join(caps, "company")
            .join(counts, ["run_date", "company"], "left")
            .withColumn("postings", F.coalesce("postings", F.lit(0)).cast("bigint"))
            .select("run_date", "company", "postings", "cap",
                    F.when(F.col("postings") > F.col("cap"), "warn").otherwise("ok").alias("status")))
