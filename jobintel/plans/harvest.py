"""Harvest: captured pages and feeds of every run to each run's de-duplicated posting snapshot.

Both extraction paths run for all runs at once; every per-run step keys on ``run_date``, so a
run is a partition of the work rather than a loop. The profile path conforms extractor rows,
applies per-source rules and per-listing dedup, keeps titles with a role word and fills missing
fields from detail pages. The generic path triages candidates and sends some through detail
pages and a relevance gate. Both meet in one table, deduplicated per run by canonical URL.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobintel import config
from jobintel.functions import classify, text
from jobintel.functions.urls import url_key
from jobintel.operators import details, generic, lifecycle, postings
from jobintel.sources import tables

SNAPSHOT_COLUMNS = ["run_date", "url_key", "company", "title", "link", "location", "posted_date",
                    "age_days", "seniority", "description", "first_seen", "last_seen"]


def _keep(df: DataFrame) -> DataFrame:
    """Materialize an intermediate that several branches read, so its Python stage runs once.

    The table goes to the session's checkpoint folder (shared storage on a cluster), which
    also cuts its lineage; it holds extracted fields only, never page bodies.
    """
    return tables.checkpointed(df)


class Harvest:
    """The intermediate tables of a harvest, each a lazily planned DataFrame."""

    def __init__(self, captures: DataFrame, sources: DataFrame,
                 budget: int = config.DETAIL_BUDGET):
        self.captures = captures
        self.sources = sources
        self.budget = budget

    # -- profile path ----------------------------------------------------------------------
    @cached_property
    def records(self) -> DataFrame:
        return _keep(postings.extractor_records(self.captures, self.sources))

    @cached_property
    def conformed(self) -> DataFrame:
        """Conformed rows with their source's rules evaluated."""
        rows = postings.with_source_rules(postings.conform(self.records), self.sources)
        return rows.withColumns({"title_ok": postings.title_rule_ok(),
                                 "record_ok": postings.record_rule_ok(rows),
                                 "needs_detail": details.needs_detail(rows),
                                 "pos": F.col("item_pos")})

    @cached_property
    def deduped(self) -> DataFrame:
        return postings.listing_dedup(self.conformed.where(F.col("link").isNotNull()))

    @cached_property
    def profile_rows(self) -> DataFrame:
        """Rows passing the source's title and record rules and the per-listing dedup."""
        return self.deduped.where(F.col("title_ok") & F.col("record_ok"))

    # -- generic path ----------------------------------------------------------------------
    @cached_property
    def parsed(self) -> DataFrame:
        return _keep(generic.parsed_listings(self.captures, self.sources))

    @cached_property
    def skipped(self) -> DataFrame:
        return generic.skip_flag(generic.deduped_candidates(self.parsed))

    @cached_property
    def triaged(self) -> DataFrame:
        rows = self.skipped.where("kept").withColumn("pos", F.col("cand_pos"))
        return _keep(generic.triage(rows))

    # -- detail pages ----------------------------------------------------------------------
    @cached_property
    def detail_pages(self) -> DataFrame:
        return _keep(details.detail_pages(self.captures))

    @cached_property
    def requests(self) -> DataFrame:
        cols = ["run_date", "source_pos", "seed_pos", "part_pos", "capture_id", "pos"]
        prof = self.conformed.where("needs_detail").select(*cols)
        gen = self.triaged.where(F.col("decision") == "detail").select(*cols)
        return details.request_numbers(prof.unionByName(gen), self.budget)

    @cached_property
    def profile_filled(self) -> DataFrame:
        rows = self.profile_rows.where(text.has_role_word("title"))
        need = details.backfill(rows.where("needs_detail"), self.detail_pages, self.requests)
        rest = rows.where(~F.col("needs_detail")).withColumn("detail_used", F.lit(False))
        return need.unionByName(rest)

    @cached_property
    def generic_filled(self) -> DataFrame:
        rows = self.triaged.where(F.col("decision") != "drop").withColumns({
            "posted_date": F.lit(None).cast("date"), "description": F.lit(None).cast("string")})
        need = rows.where(F.col("decision") == "detail")
        need = details.backfill(need, self.detail_pages, self.requests)
        need = generic.heading_override(need, self.detail_pages)
        keep = (rows.where(F.col("decision") == "keep")
                .withColumns({"detail_used": F.lit(False), "from_heading": F.lit(False)}))
        return generic.final_gate(need.unionByName(keep))

    # -- both paths ------------------------------------------------------------------------
    @cached_property
    def union(self) -> DataFrame:
        cols = ["run_date", "company", "capture_id", "pos", "title", "link", "location",
                "posted_date", "description", "source_pos", "seed_pos", "part_pos"]
        prof = self.profile_filled.select(*cols, F.lit("profile").alias("path"))
        gen = self.generic_filled.select(*cols, F.lit("generic").alias("path"))
        return _keep(prof.unionByName(gen))

    @cached_property
    def by_key(self) -> DataFrame:
        """Per run: one row per canonical URL, the first dated row in posting order else the first row."""
        rows = self.union.withColumn("url_key", url_key("link"))
        seq = F.struct("source_pos", "seed_pos", "part_pos", "pos", "capture_id")
        winner = F.min(F.struct(F.col("posted_date").isNull().alias("undated"), seq.alias("seq"),
                                "company", "title", "link", "location", "posted_date",
                                "description")).alias("w")
        snap = (rows.where(F.col("url_key").isNotNull())
                .groupBy("run_date", "url_key").agg(winner, F.min(seq).alias("first_seq")))
        return snap.select("run_date", "url_key", "w.company", "w.title", "w.link", "w.location",
                           "w.posted_date", "w.description", "first_seq",
                           classify.seniority("w.title").alias("seniority"))

    def snapshots(self) -> DataFrame:
        """The rows of every run with first-seen dates carried over consecutive runs."""
        return lifecycle.carry_first_seen(self.by_key)
