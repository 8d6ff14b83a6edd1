"""JSON feed responses to posting rows.

Five feed shapes are read with ``from_json`` against fixed schemas (a ``variant`` field where a
value may be a string or an object), exploded with their 0-based item position, and checked in
Spark expressions. Only HTML descriptions go through a Python stage. Repeated deliveries of a
capture are removed on the extracted rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobintel import config
from jobintel.functions.dates import epoch_ms_date, strict_date
from jobintel.functions.text import blank_to_null, lstrip, pystrip
from jobintel.functions.urls import origin_of, resolve_link
from jobintel.operators.captures import is_valid_json, with_sources, without_copies
from jobintel.operators.pages import with_page_text

POSTING_COLUMNS = ["capture_id", "run_date", "company", "item_pos", "title", "link", "location",
                   "posted_date", "description"]

GREENHOUSE_SCHEMA = ("jobs array<struct<title string, absolute_url string, location variant, "
                     "first_published_at string, updated_at string, content string>>")
LEVER_SCHEMA = ("array<struct<text string, hostedUrl string, applyUrl string, "
                "categories struct<location string>, country string, createdAt long, "
                "descriptionPlain string, description string, additionalPlain string>>")
ASHBY_SCHEMA = ("jobs array<struct<title string, jobUrl string, location variant, "
                "locationName string, publishedDate string, createdAt string, "
                "descriptionHtml string, description string>>")
WORKDAY_SCHEMA = ("total long, jobPostings array<struct<title string, externalPath string, "
                  "externalUrl string, locationsText string, location string, postedOn string>>")
SEARCH_FEED_SCHEMA = ("hits long, jobs array<struct<title string, job_path string, "
                      "normalized_location string, posted_date string>>")

CAPTURE_KEYS = ["capture_id", "run_date", "company", "seed_url", "url", "part_pos"]


def first_non_empty(*cols) -> Column:
    """The first value that is neither NULL nor ''."""
    return F.coalesce(*[F.nullif(c, F.lit("")) for c in cols])


def date_before_t(c) -> Column:
    """Text cut before its first capital 'T', read as a yyyy-MM-dd date."""
    return strict_date(F.substring_index(c, "T", 1))


def _feed_items(captures: DataFrame, sources: DataFrame, profile: str, schema: str,
                items: str | None, check: bool = True) -> DataFrame:
    """Exploded items of a profile's feeds; ``check`` leaves out bodies that are not whole JSON."""
    caps = with_sources(captures, sources, profiles=[profile], kinds=["feed"])
    caps = caps.where(is_valid_json("body")) if check else caps
    parsed = caps.select(*CAPTURE_KEYS, "source_pos", "seed_pos", "title_include",
                         F.from_json("body", schema).alias("j"))
    arr = F.col(f"j.{items}") if items else F.col("j")
    return parsed.select(*CAPTURE_KEYS, "source_pos", "seed_pos", "title_include",
                         F.posexplode(arr).alias("item_pos", "job"))


def _finish(rows: DataFrame) -> DataFrame:
    """Read descriptions as text, drop repeated deliveries, blank text to NULL."""
    rows = with_page_text(rows, "description_html", "description")
    rows = without_copies(rows, ["capture_id", "item_pos"])
    return rows.withColumn("description", blank_to_null("description"))


def greenhouse_postings(captures: DataFrame, sources: DataFrame) -> DataFrame:
    """Postings of feeds holding a ``jobs`` list of records with ``absolute_url``."""
    j = F.col("job")
    rows = _feed_items(captures, sources, "greenhouse", GREENHOUSE_SCHEMA, "jobs").select(
        *CAPTURE_KEYS, "source_pos", "seed_pos", F.col("item_pos").cast("int"),
        pystrip(j.title).alias("title"), pystrip(j.absolute_url).alias("link"),
        blank_to_null(pystrip(F.try_variant_get(j.location, "$.name", "string"))).alias("location"),
        date_before_t(first_non_empty(j.first_published_at, j.updated_at)).alias("posted_date"),
        j.content.alias("description_html"))
    rows = rows.where((F.col("title") != "") & (F.col("link") != ""))
    return _finish(rows)


def lever_postings(captures: DataFrame, sources: DataFrame) -> DataFrame:
    """Postings of feeds that are a top-level array of records."""
    caps = captures.where(F.startswith(lstrip(F.col("body")), F.lit("[")))
    j = F.col("job")
    rows = _feed_items(caps, sources, "lever", LEVER_SCHEMA, None).select(
        *CAPTURE_KEYS, "source_pos", "seed_pos", F.col("item_pos").cast("int"),
        pystrip(j.text).alias("title"),
        pystrip(first_non_empty(j.hostedUrl, j.applyUrl)).alias("link"),
        blank_to_null(first_non_empty(j.categories.location, j.country)).alias("location"),
        epoch_ms_date(j.createdAt).alias("posted_date"),
        first_non_empty(j.descriptionPlain, j.description, j.additionalPlain).alias("description_html"))
    rows = rows.where((F.col("title") != "") & (F.col("link") != ""))
    return _finish(rows)


def ashby_postings(captures: DataFrame, sources: DataFrame) -> DataFrame:
    """Postings of feeds holding ``jobs`` with ``jobUrl``; the location may be a string or an
    object with a name."""
    j = F.col("job")
    loc_kind = F.schema_of_variant(j.location)
    loc_text = F.when(loc_kind == "STRING", F.try_variant_get(j.location, "$", "string"))
    loc_name = F.when(F.startswith(loc_kind, F.lit("OBJECT")),
                      F.try_variant_get(j.location, "$.name", "string"))
    rows = _feed_items(captures, sources, "ashby", ASHBY_SCHEMA, "jobs").select(
        *CAPTURE_KEYS, "source_pos", "seed_pos", F.col("item_pos").cast("int"),
        pystrip(j.title).alias("title"), pystrip(j.jobUrl).alias("link"),
        blank_to_null(first_non_empty(j.locationName, loc_text, loc_name)).alias("location"),
        date_before_t(first_non_empty(j.publishedDate, j.createdAt)).alias("posted_date"),
        first_non_empty(j.descriptionHtml, j.description).alias("description_html"))
    rows = rows.where((F.col("title") != "") & (F.col("link") != ""))
    return _finish(rows)


def _pages(captures: DataFrame, sources: DataFrame, profile: str, schema: str, items: str,
           total: str) -> DataFrame:
    """One row per distinct feed page of a paged profile: ``valid``, ``n_jobs``, ``total`` and
    ``page_rank``, its rank in part_pos order.

    Failed and unreadable pages are kept (as ``valid`` false) because they count as pages read.
    Only these few values are shuffled, so a feed of any size is a small group.
    """
    caps = with_sources(captures, sources, profiles=[profile], kinds=["feed"], ok_only=False)
    valid = F.col("ok") & is_valid_json("body")
    page = F.when(valid, F.from_json("body", schema))
    pages = caps.select(*CAPTURE_KEYS, valid.alias("valid"),
                        F.coalesce(F.size(page[items]), F.lit(0)).alias("n_jobs"),
                        page[total].alias("total")).dropDuplicates(["capture_id"])
    w = Window.partitionBy("run_date", "company", "seed_url").orderBy("part_pos", "capture_id")
    return pages.withColumn("page_rank", (F.row_number().over(w) - 1).cast("int"))


def _before(flag: Column) -> Column:
    """Whether ``flag`` holds for an earlier page of the same feed."""
    w = (Window.partitionBy("run_date", "company", "seed_url").orderBy("page_rank")
         .rowsBetween(Window.unboundedPreceding, -1))
    return F.coalesce(F.max(flag.cast("int")).over(w), F.lit(0)) == 1


def feed_page_cutoff(captures: DataFrame, sources: DataFrame) -> DataFrame:
    """Workday pages kept before the feed's stop condition, with their rank.

    Reading stops before a failed, unreadable or empty page, and after the page where
    ``offset + 20`` reaches a non-zero ``total``.
    """
    pages = _pages(captures, sources, "workday", WORKDAY_SCHEMA, "jobPostings", "total")
    bad = ~F.col("valid") | (F.col("n_jobs") <= 0)
    last = (F.col("total").isNotNull() & (F.col("total") != 0) &
            ((F.col("page_rank") + 1) * config.WORKDAY_PAGE_SIZE >= F.col("total")))
    return pages.withColumn("kept", ~_before(bad | last) & ~bad)


def workday_postings(captures: DataFrame, sources: DataFrame) -> DataFrame:
    """Postings of the kept Workday pages, links resolved against the seed, first per link."""
    kept = feed_page_cutoff(captures, sources).where("kept").select("capture_id")
    j = F.col("job")
    path = first_non_empty(j.externalPath, j.externalUrl)
    link = F.when(F.startswith(path, F.lit("http")), path).otherwise(resolve_link(path, "seed_url"))
    rows = _feed_items(captures, sources, "workday", WORKDAY_SCHEMA, "jobPostings", check=False).select(
        *CAPTURE_KEYS, "source_pos", "seed_pos", F.col("item_pos").cast("int"),
        pystrip(j.title).alias("title"), path.alias("_path"), link.alias("link"),
        blank_to_null(first_non_empty(j.locationsText, j.location)).alias("location"),
        date_before_t(j.postedOn).alias("posted_date"),
        F.lit(None).cast("string").alias("description"))
    rows = rows.where((F.col("title") != "") & F.col("_path").isNotNull()).drop("_path")
    return first_per_link(rows.join(kept, "capture_id", "left_semi"))


def first_per_link(rows: DataFrame, keys=("run_date", "company", "seed_url")) -> DataFrame:
    """Keep the first row of each exact link within a feed, by (part_pos, item_pos).

    Chosen with ``min`` over a struct so repeats combine map-side before the shuffle.
    """
    payload = [c for c in rows.columns if c not in (*keys, "link", "part_pos", "item_pos")]
    best = F.min(F.struct("part_pos", "item_pos", *payload)).alias("b")
    return (rows.groupBy(*keys, "link").agg(best)
            .select(*keys, "link", "b.*"))


def search_feed_postings(captures: DataFrame, sources: DataFrame) -> DataFrame:
    """Links and 'title (location)' labels of paged job-search feeds.

    At most ten pages are read per feed; failed pages are skipped and the first readable page
    without jobs ends the feed. A set ``title_include`` pattern must match the title.
    """
    pages = _pages(captures, sources, "search_feed", SEARCH_FEED_SCHEMA, "jobs", "hits")
    empty = F.col("valid") & (F.col("n_jobs") <= 0)
    kept = (pages.withColumn("_ended", _before(empty))
            .where((F.col("page_rank") < config.SEARCH_FEED_MAX_PAGES) & F.col("valid") & ~F.col("_ended"))
            .select("capture_id"))
    j = F.col("job")
    title = pystrip(j.title)
    loc = j.normalized_location
    label = F.when(F.coalesce(loc, F.lit("")) != "",
                   F.concat(title, F.lit(" ("), loc, F.lit(")"))).otherwise(title)
    rows = _feed_items(captures, sources, "search_feed", SEARCH_FEED_SCHEMA, "jobs", check=False).select(
        *CAPTURE_KEYS, "source_pos", "seed_pos", F.col("item_pos").cast("int"),
        "title_include", title.alias("title"), pystrip(j.job_path).alias("_path"),
        resolve_link(j.job_path, origin_of("seed_url")).alias("link"),
        label.alias("label"), F.lit(None).cast("date").alias("posted_date"))
    rows = rows.where((F.col("title") != "") & (F.coalesce("_path", F.lit("")) != ""))
    rows = rows.where(F.col("title_include").isNull() |
                      F.expr("regexp_like(title, title_include)")).drop("_path", "title_include")
    return first_per_link(rows.join(kept, "capture_id", "left_semi"))


# Reference SQL (DuckDB) over the views ``captures`` and ``sources``; tests compare the job with it.
FEED_PAGE_CUTOFF_SQL = f"""
WITH pages AS (
    SELECT c.capture_id, c.run_date, c.company, c.seed_url, c.part_pos,
           coalesce(c.ok AND CASE WHEN json_valid(c.body) THEN json_type(c.body::JSON) = 'OBJECT' ELSE false END,
                    false) AS valid,
           CASE WHEN c.ok AND json_valid(c.body) THEN c.body::JSON END AS page
    FROM (SELECT DISTINCT * FROM captures) c JOIN sources s USING (company)
    WHERE s.profile = 'workday' AND c.kind = 'feed'
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY run_date, company, seed_url
                                      ORDER BY part_pos, capture_id) - 1 AS INTEGER) AS page_rank
    FROM pages
), flagged AS (
    SELECT *,
           NOT valid OR coalesce(json_array_length(page -> '$.jobPostings'), 0) = 0 AS bad,
           coalesce(TRY_CAST(page ->> '$.total' AS BIGINT) <> 0
                    AND (page_rank + 1) * {config.WORKDAY_PAGE_SIZE} >= TRY_CAST(page ->> '$.total' AS BIGINT),
                    false) AS last
    FROM ranked
)
SELECT capture_id, run_date, company, page_rank
FROM (SELECT *, coalesce(bool_or(bad OR last) OVER (
                     PARTITION BY run_date, company, seed_url ORDER BY page_rank
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS stopped
      FROM flagged)
WHERE NOT stopped AND NOT bad
"""

REFERENCE_SQL = {"feed_page_cutoff": FEED_PAGE_CUTOFF_SQL}
