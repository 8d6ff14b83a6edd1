"""The generic path: listings of sources without an extractor profile.

Every anchor and job-card anchor is a candidate. Candidates are filtered to job-like links,
listings without any take the candidates of their embedded ATS frame, candidates are
deduplicated per listing by canonical link, skip rules apply, and each survivor is triaged to
keep, drop or detail. Detail candidates take fields and a heading from their detail page and
must then pass a final relevance gate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobintel import config
from jobintel.functions import text
from jobintel.functions.text import alternation, contains_any, lstrip
from jobintel.functions.urls import resolve_link, url_key
from jobintel.operators import pages
from jobintel.operators.captures import with_sources, without_copies

CANDIDATE_COLUMNS = ["capture_id", "run_date", "company", "cand_pos", "href", "link",
                     "anchor_text", "nested_title", "card_location"]


def generic_listings(captures: DataFrame, sources: DataFrame) -> DataFrame:
    caps = with_sources(captures, sources, generic=True, kinds=["listing", "frame"])
    caps = caps.where(F.col("body").isNotNull() & (lstrip(F.col("body")) != ""))
    return caps.select("capture_id", "run_date", "company", "seed_url", "url", "kind", "part_pos",
                       "source_pos", "seed_pos", "always_detail", "skip_patterns", "body")


def parsed_listings(captures: DataFrame, sources: DataFrame) -> DataFrame:
    """Candidates and iframe rows of every generic listing and frame, repeats removed."""
    rows = pages.generic_candidates(generic_listings(captures, sources))
    rows = without_copies(rows, ["capture_id", "cand_pos", "frame_pos"])
    return rows.withColumn("link", resolve_link("href", "url"))


def candidates(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("cand_pos").isNotNull())


def is_job_anchor(link="link", anchor_text="anchor_text") -> Column:
    """Job-like anchor: no navigation word in link or text, and an ATS marker in the link or a
    role word in the text. A NULL link or text counts as empty."""
    low_link = F.lower(F.coalesce(F.col(link), F.lit("")))
    low_text = F.lower(F.coalesce(F.col(anchor_text), F.lit("")))
    nav = contains_any(low_link, config.ANCHOR_NAV_WORDS) | contains_any(low_text, config.ANCHOR_NAV_WORDS)
    ats = contains_any(low_link, config.ANCHOR_ATS_MARKERS)
    return ~nav & (ats | text.has_role_word(low_text))


def frame_candidates(parsed: DataFrame) -> DataFrame:
    """Candidates a listing takes from its first ATS iframe when none of its own is a job.

    The frame is the capture of kind 'frame' of the same run and company whose URL is the
    iframe's source resolved against the listing. Frames inside frames are not followed.
    """
    listings = parsed.where(F.col("kind") == "listing")
    accepted = (listings.where(F.col("cand_pos").isNotNull() & is_job_anchor())
                .select("capture_id").distinct())
    ats = F.lit(False)
    for name in config.FRAME_ATS_NAMES:
        ats = ats | F.contains(F.col("frame_src"), F.lit(name))
    frames = (listings.where(F.col("frame_src").isNotNull() & ats)
              .join(accepted, "capture_id", "left_anti")
              .groupBy("capture_id", "run_date", "company")
              .agg(F.min(F.struct("frame_pos", resolve_link("frame_src", "url").alias("src")))
                   .alias("f"))
              .select(F.col("capture_id").alias("listing_id"), "run_date", "company",
                      F.col("f.src").alias("frame_url")))
    frame_rows = (parsed.where((F.col("kind") == "frame") & F.col("cand_pos").isNotNull())
                  .select(F.col("capture_id").alias("frame_id"), "run_date", "company",
                          F.col("url").alias("frame_url"), "cand_pos", "href", "link",
                          "anchor_text", "nested_title", "card_location"))
    return frames.join(frame_rows, ["run_date", "company", "frame_url"])


def listing_candidates(parsed: DataFrame) -> DataFrame:
    """Accepted candidates of each listing in order, including those taken from its frame."""
    own = (parsed.where((F.col("kind") == "listing") & F.col("cand_pos").isNotNull())
           .where(is_job_anchor()))
    meta = parsed.where(F.col("kind") == "listing").select(
        "capture_id", "seed_url", "url", "part_pos", "source_pos", "seed_pos", "always_detail",
        "skip_patterns").dropDuplicates(["capture_id"])
    from_frames = (frame_candidates(parsed).where(is_job_anchor())
                   .withColumnRenamed("listing_id", "capture_id").drop("frame_id", "frame_url")
                   .join(meta, "capture_id"))
    cols = ["capture_id", "run_date", "company", "seed_url", "url", "part_pos", "source_pos",
            "seed_pos", "always_detail", "skip_patterns", "cand_pos", "href", "link",
            "anchor_text", "nested_title", "card_location"]
    return own.select(*cols).unionByName(from_frames.select(*cols))


def dedup_by_key(rows: DataFrame, key: Column, pos: str) -> DataFrame:
    """First row per key within each (run_date, company, seed_url) listing, by (part_pos, pos).

    ``min`` over a struct picks the winner, combining repeats map-side before the shuffle.
    """
    keyed = rows.withColumn("dedup_key", key).where(F.col("dedup_key").isNotNull())
    payload = [c for c in keyed.columns
               if c not in ("run_date", "company", "seed_url", "dedup_key", "part_pos", pos)]
    best = F.min(F.struct("part_pos", pos, *payload)).alias("b")
    return (keyed.groupBy("run_date", "company", "seed_url", "dedup_key").agg(best)
            .select("run_date", "company", "seed_url", "dedup_key", "b.*"))


def deduped_candidates(parsed: DataFrame) -> DataFrame:
    return dedup_by_key(listing_candidates(parsed), url_key("link"), "cand_pos")


def skip_flag(rows: DataFrame) -> DataFrame:
    """Add ``kept``: false for links back to the listing and for matches of the company's skip
    patterns (regular expressions searched ignoring case in anchor text or link)."""
    back = F.regexp_replace("link", "/+$", "") == F.regexp_replace("seed_url", "/+$", "")
    txt = F.coalesce(F.col("anchor_text"), F.lit(""))
    lnk = F.coalesce(F.col("link"), F.lit(""))
    pats = F.coalesce(F.col("skip_patterns"), F.array().cast("array<string>"))
    hit = F.exists(pats, lambda p: F.regexp_like(txt, F.concat(F.lit("(?iu)"), p)) |
                   F.regexp_like(lnk, F.concat(F.lit("(?iu)"), p)))
    return rows.withColumn("kept", ~(F.coalesce(back, F.lit(False)) | hit))


DETAIL_MARKERS_RE = f"(?:{alternation(config.DETAIL_ATS_MARKERS)})"


def triage(rows: DataFrame) -> DataFrame:
    """Add raw_title, title, split location and ``decision`` ('keep', 'drop' or 'detail')."""
    nested = F.col("nested_title")
    raw = F.when(F.coalesce(lstrip(nested), F.lit("")) != "", nested).otherwise(F.col("anchor_text"))
    rows = rows.withColumn("raw_title", raw)
    split_title, split_loc = text.split_title_location("raw_title")
    rows = rows.withColumns({"_split_title": split_title, "_split_loc": split_loc})
    rows = rows.withColumn("title", text.clean_title(
        F.when(F.coalesce("_split_title", F.lit("")) != "", F.col("_split_title"))
        .otherwise(F.col("raw_title"))))
    location = F.coalesce("_split_loc", text.blank_to_null("card_location"))
    low_title = F.lower(F.coalesce("title", F.lit("")))
    must = (F.coalesce("always_detail", F.lit(False))
            | (F.coalesce(lstrip(location), F.lit("")) == "")
            | (text.word_count("title") < 2)
            | F.coalesce(F.col("raw_title").rlike(text.PLACE_RE), F.lit(False))
            | contains_any(F.lower(F.coalesce("link", F.lit(""))), config.DETAIL_ATS_MARKERS)
            | F.contains(low_title, F.lit("product")))
    score = text.keyword_score("raw_title", None, "company")
    decision = (F.when(text.is_non_tech_product("title"), "drop")
                .when(must, "detail")
                .when(score >= config.HARVEST_KEEP_SCORE, "keep")
                .when(score <= 0, "drop").otherwise("detail"))
    return rows.withColumns({"location": location, "decision": decision}).drop(
        "_split_title", "_split_loc")


def heading_override(rows: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Replace the title by the cleaned heading of the row's detail page (same run and link,
    whether or not the page is served by the budget) when that heading is not blank.

    ``detail_pages`` has one row per (run_date, link). ``from_heading`` tells
    whether the title changed source.
    """
    h = detail_pages.select("run_date", "link", "heading")
    out = rows.join(h, ["run_date", "link"], "left")
    used = F.coalesce(lstrip("heading"), F.lit("")) != ""
    return (out.withColumn("from_heading", used)
            .withColumn("title", F.when(used, text.clean_title("heading")).otherwise(F.col("title")))
            .drop("heading"))


def final_gate(rows: DataFrame) -> DataFrame:
    """Keep generic postings that pass the relevance gate, with their final title.

    'detail' rows need a technical keyword for product titles and a keyword score of title plus
    description of at least two; every row is then split and cleaned again, checked again for
    product titles, and must hold a role word.
    """
    score = text.keyword_score("title", "description", "company")
    rows = rows.withColumn("keyword_score", score)
    is_detail = F.col("decision") == "detail"
    product_first = F.contains(F.lower(F.coalesce("title", F.lit(""))), F.lit("product")) & \
        text.lacks_tech_keyword("description")
    rows = rows.where(~is_detail | (~product_first & (F.col("keyword_score") >= config.HARVEST_KEEP_SCORE)))
    final_title, loc_from_title = text.split_title_location("title")
    rows = rows.withColumns({"title": text.clean_title(final_title), "_loc2": loc_from_title})
    rows = rows.withColumn("location", F.coalesce(
        F.when(F.coalesce(lstrip("location"), F.lit("")) != "", F.col("location")), F.col("_loc2")))
    rows = rows.where(~text.product_role_drop("title", "description"))
    return rows.where(text.has_role_word("title")).drop("_loc2")
