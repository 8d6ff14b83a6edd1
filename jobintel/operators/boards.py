"""HTML job boards read with each source's own card, title and location selectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobintel.functions.text import blank_to_null, lstrip, pystrip, word_count
from jobintel.functions.urls import resolve_link
from jobintel.operators import pages
from jobintel.operators.captures import with_sources
from jobintel.operators.generic import is_job_anchor

CARD_COLUMNS = ["capture_id", "run_date", "company", "item_pos", "raw_title", "href", "link",
                "location"]


def board_listings(captures: DataFrame, sources: DataFrame) -> DataFrame:
    """Usable listing and frame captures of board sources."""
    caps = with_sources(captures, sources, profiles=["board"], kinds=["listing", "frame"])
    return caps.where(F.col("body").isNotNull() & (lstrip(F.col("body")) != "")).select(
        "capture_id", "run_date", "company", "seed_url", "url", "part_pos", "source_pos", "seed_pos",
        "title_selector", "location_selector", "body", F.lit(0).alias("tier"), "card_selector")


def board_cards(captures: DataFrame, sources: DataFrame) -> DataFrame:
    """One row per job card with a link and a title, ``link`` resolved against the page."""
    cards = pages.board_cards(board_listings(captures, sources).where(F.col("card_selector").isNotNull()))
    cards = cards.dropDuplicates(["capture_id", "tier", "item_pos"])
    cards = cards.where(F.col("href").isNotNull() & (F.coalesce("raw_title", F.lit("")) != ""))
    return cards.withColumns({"link": resolve_link("href", "url", plain=True),
                              "location": blank_to_null("location")})


def title_rule_ok(raw_title: str = "raw_title") -> Column:
    """The source's include pattern matches the raw title and its exclude pattern does not."""
    t = F.coalesce(F.col(raw_title), F.lit(""))
    inc = F.col("title_include").isNull() | F.coalesce(F.regexp_like(t, F.col("title_include")), F.lit(False))
    exc = F.col("title_exclude").isNull() | ~F.coalesce(F.regexp_like(t, F.col("title_exclude")), F.lit(False))
    return inc & exc


def tiered_postings(captures: DataFrame, sources: DataFrame) -> DataFrame:
    """Postings of every board listing by the first selector tier that still finds any.

    When a redesign breaks a board's own selectors (tier 0), its postings are still found by the usual job
    cards (1) or among all links that look like jobs (2). Each page is read once for all tiers.
    """
    listings = board_listings(captures, sources).select(
        "capture_id", "run_date", "company", "url", "card_selector", "title_selector", "location_selector",
        "body")
    # Links are made before repeats go, so that the rule below finds them ready.
    found = pages.board_tiers(listings).withColumns({
        "link": resolve_link("href", "url", plain=True), "location": blank_to_null("location")
    }).dropDuplicates(["capture_id", "tier", "item_pos"])
    posting = (F.col("link").isNotNull() & (F.coalesce(lstrip("raw_title"), F.lit("")) != "")
               & ((F.col("tier") < 2) | is_job_anchor("link", "raw_title")))
    return first_productive_tier(found.where(posting))


def first_productive_tier(rows: DataFrame) -> DataFrame:
    """Keep, per page, only rows of its lowest tier."""
    lowest = F.min("tier").over(Window.partitionBy("capture_id"))
    return rows.withColumn("_lowest", lowest).where(F.col("tier") == F.col("_lowest")).drop("_lowest")


def selector_health(captures: DataFrame, sources: DataFrame) -> DataFrame:
    """For every captured board page, the tier that finds its postings and how many links it yields.

    Pages without postings have no tier. A tier above 0 means that the board's own selectors need mending.
    """
    listed = with_sources(captures, sources, profiles=["board"], kinds=["listing", "frame"]).select(
        "capture_id", "run_date", "company").distinct()
    found = tiered_postings(captures, sources).groupBy("capture_id", "tier").agg(
        F.countDistinct("link").alias("postings"))
    return listed.join(found, "capture_id", "left").select(
        "capture_id", "run_date", "company", "tier", F.coalesce("postings", F.lit(0)).cast("long").alias("postings"))


def site_postings(captures: DataFrame, sources: DataFrame, site_rules: DataFrame) -> DataFrame:
    """Postings of HTML listings by their site's own selectors, link shape, blocklist and title size.

    The selectors of ``site_rules.link_tiers`` are tried in order, and the first with a posting that
    passes every rule gives all rows: one per link, the first on the page. NULL or blank rules rule
    nothing out.
    """
    caps = captures.where(F.col("ok") & F.col("kind").isin("listing", "frame") & F.col("body").isNotNull())
    titles = sources.select("company", *[blank_to_null(c).alias(c) for c in ("title_include", "title_exclude")])
    rules = site_rules.join(titles, "company", "left")
    links = pages.site_links(
        caps.select("capture_id", "run_date", "company", "url", "body")
        .join(rules.select("company", "link_tiers", "location_selectors"), "company"))
    links = links.withColumn("link", resolve_link("href", "url", plain=True)).dropDuplicates(
        ["capture_id", "tier", "item_pos"]).join(rules.drop("link_tiers", "location_selectors"), "company")
    title, pattern = F.col("raw_title"), blank_to_null("link_pattern")
    blocked = F.exists("link_blocklist", lambda part: (lstrip(part) != "")
                       & F.contains(F.lower("link"), F.lower(part)))
    passed = ((title != "") & F.col("link").isNotNull()
              & (F.length(title) >= F.coalesce("min_title_chars", F.lit(0)))
              & (word_count(title) >= F.coalesce("min_title_words", F.lit(0)))
              & title_rule_ok() & (pattern.isNull() | F.regexp_like("link", pattern))
              & ~F.coalesce(blocked, F.lit(False)))
    best = F.min(F.struct("item_pos", "raw_title", "location")).alias("first")
    return (first_productive_tier(links.where(passed))
            .groupBy("capture_id", "link", "run_date", "company", "tier").agg(best)
            .select("capture_id", "link", "run_date", "company", "tier", "first.raw_title", "first.location"))


SEGMENT_SEP = r"\r\n|\r|\n| \| "


def site_labels(cards: DataFrame) -> DataFrame:
    """Label shapes some sites need: 'title (location)', 'title | location', and the first and
    last segments of a multi-part card text."""
    has_loc = F.coalesce(lstrip(F.col("location")), F.lit("")) != ""
    parts = F.split(F.col("raw_title"), SEGMENT_SEP)
    multi = F.size(parts) > 1
    return cards.select(
        "capture_id", "item_pos",
        F.when(has_loc, F.concat("raw_title", F.lit(" ("), "location", F.lit(")")))
        .otherwise(F.col("raw_title")).alias("label"),
        pystrip(F.when(multi, F.element_at(parts, 1)).otherwise(F.col("raw_title"))).alias("first_segment"),
        F.when(multi, pystrip(F.element_at(parts, -1))).alias("last_segment"),
        F.when(has_loc, F.concat("raw_title", F.lit(" | "), "location"))
        .otherwise(F.col("raw_title")).alias("pipe_label"))
