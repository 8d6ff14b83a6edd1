"""Runnable jobs: each takes a SparkSession and the folder holding the input tables and returns
the job's result as a DataFrame.

The jobs over legacy CSV records read ``snapshot_rows`` (10-column snapshots) or ``export_rows``
(18-column enriched exports); the harvest jobs read ``captures`` and ``sources``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobintel import config
from jobintel.functions import classify, text
from jobintel.functions.classify import round_to
from jobintel.functions.dates import feed_date
from jobintel.functions.urls import url_key
from jobintel.operators import captures as captures_ops
from jobintel.operators import boards, details, feeds, generic, lifecycle, pages, postings, quality
from jobintel.operators import adoption, competitors, history, identity, parity, recrawl, trends
from jobintel.plans import catch_up, exports, extractors, page_archive as archive
from jobintel.plans import run as run_plan
from jobintel.plans.enrich import enrich as enrich_records
from jobintel.plans.harvest import SNAPSHOT_COLUMNS, Harvest
from jobintel.sources import csv_files, tables
from jobintel.streaming import ingest
from jobintel.streaming import snapshots as stream_snapshots
from jobintel.sources.snapshots import import_snapshot_records, with_url_key


# ---------------------------------------------------------------------------------------------
# Snapshot records
# ---------------------------------------------------------------------------------------------

def snapshot_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed snapshot records with their identity key."""
    return with_url_key(import_snapshot_records(tables.snapshot_rows(spark, root)))


def snapshot_csv_import(spark: SparkSession, root: str) -> DataFrame:
    return import_snapshot_records(tables.snapshot_rows(spark, root))


def canonical_urls(spark: SparkSession, root: str) -> DataFrame:
    rows = tables.snapshot_rows(spark, root)
    return rows.select("file_name", "line_no", "link", url_key("link").alias("url_key"))


def clean_titles(spark: SparkSession, root: str) -> DataFrame:
    rows = tables.snapshot_rows(spark, root)
    return rows.select("file_name", "line_no", "title", text.clean_title("title").alias("clean_title"))


def split_title_location(spark: SparkSession, root: str) -> DataFrame:
    rows = tables.snapshot_rows(spark, root)
    title, loc = text.split_title_location("title")
    return rows.select("file_name", "line_no", "title", title.alias("split_title"),
                       loc.alias("split_location"))


def seniority(spark: SparkSession, root: str) -> DataFrame:
    rows = tables.snapshot_rows(spark, root)
    return rows.select("file_name", "line_no", "title", classify.seniority("title").alias("seniority"))


def job_function(spark: SparkSession, root: str) -> DataFrame:
    rows = tables.snapshot_rows(spark, root)
    return rows.select("file_name", "line_no", "title", classify.job_function("title").alias("function"))


def company_group(spark: SparkSession, root: str) -> DataFrame:
    rows = tables.snapshot_rows(spark, root)
    return rows.select("file_name", "line_no", "company",
                       classify.company_group("company").alias("company_group"))


def product_focus(spark: SparkSession, root: str) -> DataFrame:
    rows = tables.snapshot_rows(spark, root)
    labels = classify.focus_labels("title", "description")
    return rows.select("file_name", "line_no", classify.primary_focus(labels).alias("product_focus"),
                       labels.alias("focus_labels"))


def skills(spark: SparkSession, root: str) -> DataFrame:
    rows = tables.snapshot_rows(spark, root)
    return rows.select("file_name", "line_no", classify.skills("title", "description").alias("skills"))


def skill_summary(spark: SparkSession, root: str) -> DataFrame:
    rows = tables.snapshot_rows(spark, root)
    return rows.select(
        "file_name", "line_no",
        F.try_element_at(classify.skills("title", "description"), F.lit(1)).alias("primary_skill"),
        F.array_join(classify.skills("title"), ", ").alias("title_skills"))


def keyword_score(spark: SparkSession, root: str) -> DataFrame:
    rows = tables.snapshot_rows(spark, root)
    return rows.select("file_name", "line_no",
                       text.keyword_score("title", "description", "company").alias("keyword_score"))


def relevancy_score(spark: SparkSession, root: str) -> DataFrame:
    rows = tables.snapshot_rows(spark, root).withColumns({
        "_skills": classify.skills("title", "description"),
        "_focus": classify.primary_focus(classify.focus_labels("title", "description")),
        "_sen": classify.seniority("title")})
    return rows.select("file_name", "line_no", classify.relevancy(
        "_skills", "_focus", "location", "description", "_sen").alias("relevancy"))


def trend_score(spark: SparkSession, root: str) -> DataFrame:
    rows = tables.snapshot_rows(spark, root)
    return rows.select("file_name", "line_no", classify.trend(
        "title", "description", classify.seniority("title")).alias("trend_score"))


def feed_dates(spark: SparkSession, root: str) -> DataFrame:
    rows = tables.snapshot_rows(spark, root)
    return rows.select("file_name", "line_no", F.col("posted_date").alias("posted_date_text"),
                       feed_date("posted_date").alias("posted_date"))


def posting_age(spark: SparkSession, root: str) -> DataFrame:
    rec = snapshot_csv_import(spark, root)
    return rec.select("file_name", "line_no", "run_date", "posted_date",
                      F.datediff("run_date", "posted_date").alias("age_days"))


def role_title_filter(spark: SparkSession, root: str) -> DataFrame:
    rows = tables.snapshot_rows(spark, root)
    return rows.select("file_name", "line_no", "title", text.has_role_word("title").alias("keep"))


def product_role_filter(spark: SparkSession, root: str) -> DataFrame:
    rows = tables.snapshot_rows(spark, root)
    return rows.select("file_name", "line_no",
                       text.product_role_drop("title", "description").alias("drop"))


def enrich(spark: SparkSession, root: str) -> DataFrame:
    rec = enrich_records(snapshot_csv_import(spark, root))
    return rec.select("file_name", "line_no", "company", "title", "link", "seniority", "function",
                      "title_skills", "company_group", "product_focus", "focus_labels",
                      "primary_skill", "skills", "relevancy", "trend_score")


# ---------------------------------------------------------------------------------------------
# Lifecycle
# ---------------------------------------------------------------------------------------------

def canonical_dedup(spark: SparkSession, root: str) -> DataFrame:
    d = lifecycle.canonical_dedup(snapshot_records(spark, root), payload=["posted_date"])
    return d.select("run_date", "url_key", "file_name", "line_no", "first_file", "first_line")


def backfilled(spark: SparkSession, root: str) -> DataFrame:
    """Every run's lifecycle rows, with the winning record's fields and first position."""
    return lifecycle.backfill(snapshot_records(spark, root))


def snapshot_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Lifecycle rows of every run, written as one partition per run_date and read back."""
    out = tables.scratch_dir(spark, "snapshot_backfill")
    (backfilled(spark, root).select(*lifecycle.BACKFILL_COLUMNS)
     .write.mode("overwrite").partitionBy("run_date").parquet(out))
    return spark.read.parquet(out).select(*lifecycle.BACKFILL_COLUMNS)


def first_seen_carry(spark: SparkSession, root: str) -> DataFrame:
    rec = snapshot_records(spark, root)
    snap = lifecycle.canonical_dedup(rec, payload=["posted_date"])
    return lifecycle.first_seen_from_stored(snap, rec)


def snapshot_order(spark: SparkSession, root: str) -> DataFrame:
    order = lifecycle.snapshot_order(backfilled(spark, root))
    return order.select("run_date", "row_no", "url_key")


def new_and_removed_postings(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.new_and_removed(backfilled(spark, root))


def posting_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.posting_lifetimes(backfilled(spark, root))


def skill_demand_by_run(spark: SparkSession, root: str) -> DataFrame:
    snap = backfilled(spark, root).select(
        "run_date", "url_key", classify.skills("title", "description").alias("skills"))
    totals = snap.groupBy("run_date").agg(F.count("*").alias("all_postings"))
    per = (snap.select("run_date", "url_key", F.explode(F.array_distinct("skills")).alias("skill"))
           .groupBy("run_date", "skill").agg(F.count("*").alias("postings")))
    return (per.join(F.broadcast(totals), "run_date")
            .select("run_date", "skill", "postings",
                    round_to(F.col("postings") / F.col("all_postings"), 4).alias("share")))


def company_hiring_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Companies ranked per run by postings, then by postings relevant to the target market."""
    rows = _winning_records(spark, root)
    rows = rows.withColumn("ckey", lifecycle.company_key())
    stats = rows.groupBy("run_date", "ckey").agg(
        F.count("*").alias("postings"),
        F.count_if(F.col("relevancy") >= config.DEFAULT_MARKET.high_relevancy).alias("relevant"),
        # Scores have one decimal; whole tenths add up to the same mean in any order.
        (F.sum(F.round(F.col("relevancy") * 10).cast("long")) / (10 * F.count("relevancy"))).alias("mean"))
    names = lifecycle.company_display(rows, ["run_date"])
    out = stats.join(names, ["run_date", "ckey"])
    w = Window.partitionBy("run_date").orderBy(F.desc("postings"), F.desc("relevant"), "company")
    return out.select("run_date", "company", "postings", "relevant",
                      round_to("mean", 2).alias("mean_relevancy"),
                      F.row_number().over(w).alias("rank"))


def _winning_records(spark: SparkSession, root: str) -> DataFrame:
    """Enriched winning record of each (run_date, url_key), seniority as stored."""
    rec = snapshot_records(spark, root)
    snap = lifecycle.canonical_dedup(rec, payload=lifecycle.PAYLOAD + ["seniority"])
    return enrich_records(snap)


def focus_mix_by_group(spark: SparkSession, root: str) -> DataFrame:
    rec = snapshot_records(spark, root)
    latest = rec.agg(F.max("run_date")).first()[0]
    snap = lifecycle.canonical_dedup(rec.where(F.col("run_date") == F.lit(latest)),
                                     payload=lifecycle.PAYLOAD + ["seniority"])
    rows = enrich_records(snap)
    labels = F.when(F.size("focus_labels") > 0, F.col("focus_labels")).otherwise(
        F.array(F.lit(config.PRODUCT_FOCUS_DEFAULT)))
    return (rows.select("company_group", F.explode(F.array_distinct(labels)).alias("label"),
                        "trend_score")
            .groupBy("company_group", "label")
            .agg(F.count("*").alias("postings"), F.avg("trend_score").alias("mean"))
            .select("company_group", "label", "postings", round_to("mean", 2).alias("mean_trend")))


def location_mix_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated postings per run by work mode (Hybrid, Remote, On site, Unknown)."""
    return trends.location_mix(backfilled(spark, root))


def repost_counts(spark: SparkSession, root: str) -> DataFrame:
    """Openings reposted under a new link from one run to the next, per company and title."""
    return trends.repost_counts(backfilled(spark, root))


def posting_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every posting's history as versions with the dates from and to which each was valid."""
    return history.posting_versions(backfilled(spark, root))


def repost_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """When each opening was first seen under any of its links."""
    return history.repost_first_seen(backfilled(spark, root))


def talent_competitors(spark: SparkSession, root: str) -> DataFrame:
    """For each company the five others whose openings ask for the most similar skills."""
    return competitors.talent_competitors(backfilled(spark, root))


def skill_adoption(spark: SparkSession, root: str) -> DataFrame:
    """When each company first asked for each skill, and whether it still does."""
    return adoption.skill_adoption(lifecycle.canonical_dedup(snapshot_records(spark, root)))


def rising_terms(spark: SparkSession, root: str) -> DataFrame:
    """Terms that new postings use more often than earlier ones and that are no known skill."""
    return adoption.rising_terms(snapshot_records(spark, root))


def approx_distinct_links_by_run(spark: SparkSession, root: str) -> DataFrame:
    rec = snapshot_records(spark, root)
    return (rec.groupBy("run_date", "company")
            .agg(F.count("*").alias("records"),
                 F.approx_count_distinct("url_key", rsd=0.01).alias("distinct_links")))


# ---------------------------------------------------------------------------------------------
# Quality checks of exported files
# ---------------------------------------------------------------------------------------------

def _metrics(spark: SparkSession, root: str) -> DataFrame:
    return quality.file_metrics(tables.export_rows(spark, root))


def dataset_summary(spark, root):
    return quality.dataset_summary(_metrics(spark, root))


def required_columns(spark, root):
    return quality.required_columns(_metrics(spark, root))


def duplicate_link_rate(spark, root):
    return quality.duplicate_link_rate(_metrics(spark, root))


def garbage_title_rate(spark, root):
    return quality.garbage_title_rate(_metrics(spark, root))


def location_coverage(spark, root):
    return quality.location_coverage(_metrics(spark, root))


def date_coverage(spark, root):
    return quality.date_coverage(_metrics(spark, root))


def seniority_coverage(spark, root):
    return quality.seniority_coverage(_metrics(spark, root))


def lifecycle_coverage(spark, root):
    return quality.lifecycle_coverage(_metrics(spark, root))


def high_relevancy_count(spark, root):
    return quality.high_relevancy_count(_metrics(spark, root))


def spam_link_count(spark, root):
    return quality.spam_link_count(_metrics(spark, root))


def company_volume_alerts(spark, root):
    return quality.company_volume_alerts(tables.export_rows(spark, root), tables.sources(spark, root))


def top_companies(spark, root):
    return quality.top_companies(tables.export_rows(spark, root))


def garbage_title_sample(spark, root):
    return quality.garbage_title_sample(tables.export_rows(spark, root))


def validate(spark: SparkSession, root: str) -> DataFrame:
    """The full report of every exported file, written as a table and read back."""
    out = tables.scratch_dir(spark, "quality_report")
    (quality.validate(tables.export_rows(spark, root), tables.sources(spark, root))
     .write.mode("overwrite").parquet(out))
    return spark.read.parquet(out)


def run_quality_history(spark: SparkSession, root: str) -> DataFrame:
    report = quality.validate(tables.export_rows(spark, root), tables.sources(spark, root))
    return quality.run_quality_history(report)


# ---------------------------------------------------------------------------------------------
# Captures: routing, health and feeds
# ---------------------------------------------------------------------------------------------

def _caps(spark: SparkSession, root: str):
    return tables.captures(spark, root), tables.sources(spark, root)


def source_routing(spark: SparkSession, root: str) -> DataFrame:
    return captures_ops.source_routing(*_caps(spark, root))


def source_health(spark: SparkSession, root: str) -> DataFrame:
    return captures_ops.source_health(*_caps(spark, root))


def greenhouse_postings(spark: SparkSession, root: str) -> DataFrame:
    return feeds.greenhouse_postings(*_caps(spark, root)).select(*feeds.POSTING_COLUMNS)


def lever_postings(spark: SparkSession, root: str) -> DataFrame:
    return feeds.lever_postings(*_caps(spark, root)).select(*feeds.POSTING_COLUMNS)


def ashby_postings(spark: SparkSession, root: str) -> DataFrame:
    return feeds.ashby_postings(*_caps(spark, root)).select(*feeds.POSTING_COLUMNS)


def feed_page_cutoff(spark: SparkSession, root: str) -> DataFrame:
    pages = feeds.feed_page_cutoff(*_caps(spark, root)).where("kept")
    return pages.select("capture_id", "run_date", "company", "page_rank")


def workday_postings(spark: SparkSession, root: str) -> DataFrame:
    return feeds.workday_postings(*_caps(spark, root)).select(*feeds.POSTING_COLUMNS)


def search_feed_postings(spark: SparkSession, root: str) -> DataFrame:
    return feeds.search_feed_postings(*_caps(spark, root)).select(
        "capture_id", "run_date", "company", "item_pos", "label", "link", "posted_date")


# ---------------------------------------------------------------------------------------------
# HTML boards, the generic path and detail pages
# ---------------------------------------------------------------------------------------------

def description_text(spark: SparkSession, root: str) -> DataFrame:
    rows = tables.snapshot_rows(spark, root).select("file_name", "line_no", "description")
    return pages.with_page_text(rows, "description", "description_text")


def board_cards(spark: SparkSession, root: str) -> DataFrame:
    cards = boards.board_cards(*_caps(spark, root))
    return cards.select(*boards.CARD_COLUMNS)


def site_labels(spark: SparkSession, root: str) -> DataFrame:
    return boards.site_labels(boards.board_cards(*_caps(spark, root)))


def first_productive_tier(spark: SparkSession, root: str) -> DataFrame:
    """Postings of each board listing by the first selector tier that finds any."""
    return boards.tiered_postings(*_caps(spark, root)).select(
        "capture_id", "run_date", "company", "tier", "item_pos", "raw_title", "link", "location")


def board_selector_health(spark: SparkSession, root: str) -> DataFrame:
    """Which selector tier still finds postings on each board page, to notice redesigned sites."""
    return boards.selector_health(*_caps(spark, root))


def site_rule_postings(spark: SparkSession, root: str) -> DataFrame:
    """Postings of HTML listings by each site's ordered selectors and its link and title rules."""
    return boards.site_postings(*_caps(spark, root), tables.read_table(spark, root, "site_rules"))


def generic_candidates(spark: SparkSession, root: str) -> DataFrame:
    parsed = generic.parsed_listings(*_caps(spark, root))
    return generic.candidates(parsed).select(*generic.CANDIDATE_COLUMNS)


def resolve_links(spark: SparkSession, root: str) -> DataFrame:
    parsed = generic.parsed_listings(*_caps(spark, root))
    return generic.candidates(parsed).select("capture_id", "cand_pos", "href", "url", "link")


def job_anchor_filter(spark: SparkSession, root: str) -> DataFrame:
    parsed = generic.parsed_listings(*_caps(spark, root))
    return generic.candidates(parsed).select("capture_id", "cand_pos", "link", "anchor_text",
                                             generic.is_job_anchor().alias("is_job"))


def iframe_boards(spark: SparkSession, root: str) -> DataFrame:
    parsed = Harvest(*_caps(spark, root)).parsed
    return generic.frame_candidates(parsed).select("listing_id", "frame_id", "cand_pos", "link",
                                                   "anchor_text")


def listing_dedup(spark: SparkSession, root: str) -> DataFrame:
    h = Harvest(*_caps(spark, root))
    prof = h.deduped.select("capture_id", F.col("item_pos").alias("pos"), "dedup_key")
    gen = generic.deduped_candidates(h.parsed).select(
        "capture_id", F.col("cand_pos").alias("pos"), "dedup_key")
    return prof.unionByName(gen)


def skip_rules(spark: SparkSession, root: str) -> DataFrame:
    h = Harvest(*_caps(spark, root))
    return h.skipped.select("capture_id", "cand_pos", "link", "kept")


def relevance_triage(spark: SparkSession, root: str) -> DataFrame:
    h = Harvest(*_caps(spark, root))
    return h.triaged.select("capture_id", "cand_pos", "raw_title", "title", "decision")


def detail_fields(spark: SparkSession, root: str) -> DataFrame:
    return tables.checkpointed(details.detail_fields(tables.captures(spark, root)).select(
        "capture_id", "run_date", "link", "heading", "page_location", "description", "jsonld",
        "page_date"))


def jsonld_fields(spark: SparkSession, root: str) -> DataFrame:
    fields = details.detail_fields(tables.captures(spark, root))
    return details.jsonld_fields(fields).select("capture_id", "link", "jsonld_date",
                                                "jsonld_location")


def page_dates(spark: SparkSession, root: str) -> DataFrame:
    caps = details.detail_captures(tables.captures(spark, root))
    return caps.select("capture_id", "run_date", "page_date", "page_date_step").dropDuplicates(
        ["capture_id"])


def conform_postings(spark: SparkSession, root: str) -> DataFrame:
    h = Harvest(*_caps(spark, root))
    return h.conformed.where(F.col("tier") == 0).select(*postings.CONFORM_COLUMNS)


def source_title_rules(spark: SparkSession, root: str) -> DataFrame:
    h = Harvest(*_caps(spark, root))
    return h.conformed.where(F.col("title_ok")).select("capture_id", "item_pos", "company",
                                                       "raw_title")


def source_record_rules(spark: SparkSession, root: str) -> DataFrame:
    h = Harvest(*_caps(spark, root))
    return h.conformed.select("capture_id", "item_pos", F.col("record_ok").alias("passed"))


def detail_needed(spark: SparkSession, root: str) -> DataFrame:
    h = Harvest(*_caps(spark, root))
    return h.conformed.select("capture_id", "item_pos", "needs_detail")


def detail_budget(spark: SparkSession, root: str) -> DataFrame:
    return Harvest(*_caps(spark, root)).requests


def detail_backfill(spark: SparkSession, root: str) -> DataFrame:
    h = Harvest(*_caps(spark, root))
    rows = details.backfill(h.conformed.where("needs_detail"), h.detail_pages, h.requests)
    return rows.select("capture_id", "item_pos", "location", "posted_date", "description",
                       "detail_used")


def details_from_history(spark: SparkSession, root: str) -> DataFrame:
    """Postings after the detail backfill, with what is still blank taken from pages of earlier runs."""
    h = Harvest(*_caps(spark, root))
    fields = tables.checkpointed(details.jsonld_fields(details.detail_fields(h.captures)))
    rows = details.backfill(h.conformed.where("needs_detail"), details.first_pages(fields), h.requests)
    return details.fill_from_history(rows, fields).select("capture_id", "item_pos", "location", "posted_date",
                                                          "description", "filled")


def detail_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per run and company: postings that asked for a detail page, and the shares served within
    the budget, backed by a captured page and given a missing field by it."""
    h = Harvest(*_caps(spark, root))
    return details.coverage(_detail_postings(h), h.detail_pages, h.requests)


def _detail_postings(h: Harvest) -> DataFrame:
    """Postings of both paths that ask for their detail page."""
    cols = ["run_date", "company", "capture_id", "pos", "link", "location", "posted_date",
            "description"]
    prof = h.conformed.where("needs_detail").select(*cols)
    gen = h.triaged.where(F.col("decision") == "detail").withColumns({
        "posted_date": F.lit(None).cast("date"),
        "description": F.lit(None).cast("string")}).select(*cols)
    return prof.unionByName(gen)


def heading_override(spark: SparkSession, root: str) -> DataFrame:
    h = Harvest(*_caps(spark, root))
    rows = generic.heading_override(h.triaged.where(F.col("decision") == "detail"), h.detail_pages)
    return rows.select("capture_id", "cand_pos", "title", "from_heading")


def final_relevance_gate(spark: SparkSession, root: str) -> DataFrame:
    h = Harvest(*_caps(spark, root))
    return h.generic_filled.select("capture_id", "cand_pos", "title", "keyword_score")


def union_sources(spark: SparkSession, root: str) -> DataFrame:
    h = Harvest(*_caps(spark, root))
    prof = h.profile_rows.select("run_date", "company", "capture_id", F.col("item_pos").alias("pos"),
                                 "title", "link", F.lit("profile").alias("path"))
    gen = h.generic_filled.select("run_date", "company", "capture_id", F.col("cand_pos").alias("pos"),
                                  "title", "link", F.lit("generic").alias("path"))
    return prof.unionByName(gen)


def harvest_volume_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Companies whose harvest in a run exceeds their expected cap; no posting is removed."""
    return postings.volume_alerts(union_sources(spark, root), *_caps(spark, root))


def merge_boards(spark: SparkSession, root: str) -> DataFrame:
    return postings.merge_boards(Harvest(*_caps(spark, root)).profile_rows)


def harvest_run(spark: SparkSession, root: str) -> DataFrame:
    """Each whole run's de-duplicated posting snapshot, numbered in snapshot order.

    Runs that never completed form no snapshot, so a posting missing from a partial crawl keeps its
    first-seen date.
    """
    captures, sources = _caps(spark, root)
    whole = run_plan.whole_run_dates(tables.run_manifest(spark, root))
    snap = run_plan.numbered(Harvest(captures.where(F.col("run_date").isin(whole)), sources).snapshots())
    return snap.select("row_no", *SNAPSHOT_COLUMNS)


def harvest_catch_up(spark: SparkSession, root: str) -> DataFrame:
    """Bring a store of posting snapshots up to date with all whole runs; returns its snapshots."""
    store = tables.scratch_dir(spark, "snapshot_store")
    catch_up.catch_up(*_caps(spark, root), tables.run_manifest(spark, root), store)
    return catch_up.stored_snapshots(spark, store)


def harvest_parity(spark: SparkSession, root: str) -> DataFrame:
    """Each run's harvest against the legacy snapshot of the same run, posting by posting."""
    return parity.harvest_parity(harvest_catch_up(spark, root), lifecycle.canonical_dedup(snapshot_records(spark, root)))


def recrawl_list(spark: SparkSession, root: str) -> DataFrame:
    """What each run must fetch again: requests without a usable response, and those never made."""
    h = Harvest(*_caps(spark, root))
    return recrawl.recrawl_list(h.captures, h.sources, tables.run_manifest(spark, root),
                                _detail_postings(h).select("run_date", "company", "capture_id", "pos", "link"),
                                h.requests)


def identity_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Query parameters that tell a company's postings apart, which canonical links leave out."""
    h = Harvest(*_caps(spark, root))
    found = generic.candidates(h.parsed).where(generic.is_job_anchor())
    cols = ["run_date", "company", "link"]
    return identity.identity_parameters(h.conformed.select(*cols, "title").unionByName(
        found.select(*cols, text.clean_title("anchor_text").alias("title"))))


# ---------------------------------------------------------------------------------------------
# Files, streams and whole runs
# ---------------------------------------------------------------------------------------------

def snapshot_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Every run's lifecycle snapshot written as one 10-column CSV per run, in snapshot order;
    returns the written values."""
    snap = backfilled(spark, root).withColumn("seniority", classify.seniority("title"))
    order = lifecycle.snapshot_order(snap)
    strings = exports.snapshot_strings(snap.join(order, ["run_date", "url_key"]))
    strings = tables.checkpointed(strings)
    csv_files.write_csv_per_key(strings, "run_date", ["row_no"], config.SNAPSHOT_CSV_COLUMNS,
                                tables.scratch_dir(spark, "snapshot_csv"))
    return strings


def enriched_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Every enriched record written as the 18-column CSV, one file per source file; returns
    the written values with the source record's file_name and line_no."""
    rec = enrich_records(snapshot_csv_import(spark, root))
    strings = tables.checkpointed(exports.enriched_strings(rec))
    csv_files.write_csv_per_key(strings, "file_name", ["line_no"], config.ENRICHED_CSV_COLUMNS,
                                tables.scratch_dir(spark, "enriched_csv"))
    return strings.select("file_name", "line_no", *config.ENRICHED_CSV_COLUMNS)


def captures_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Captures streamed into the clean capture table (failed and malformed rows also go to
    quarantine); returns the table."""
    table = ingest.ingest_captures(spark, root, tables.scratch_dir(spark, "captures_ingest"))
    return spark.read.parquet(table).select(*ingest.INGEST_COLUMNS)


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Captures archived with every distinct body stored once; tells which pages changed."""
    store = tables.scratch_dir(spark, "page_archive")
    archive.add(tables.captures(spark, root), store)
    return archive.page_changes(archive.entries(spark, store))


def incremental_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The lifecycle table maintained from snapshot files as a stream; returns the table."""
    out = stream_snapshots.run_incremental(spark, root, tables.scratch_dir(spark, "lifecycle"))
    return spark.read.parquet(out).select(*stream_snapshots.OUTPUT_COLUMNS)


def end_to_end_run(spark: SparkSession, root: str) -> DataFrame:
    return run_plan.end_to_end(tables.captures(spark, root), tables.sources(spark, root),
                               tables.run_manifest(spark, root), tables.scratch_dir(spark, "runs"))


def custom_extractor(spark: SparkSession, root: str) -> DataFrame:
    return extractors.apply_extractor(tables.captures(spark, root), tables.sources(spark, root),
                                      extractors.role_anchor_extractor)
