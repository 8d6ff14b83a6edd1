"""Captured pages and feed responses: source lookup, routing, ingest status and health.

Redelivered captures are identical rows with the same ``capture_id``. Jobs that extract rows
from captures remove repeats on the small extracted rows instead of on the page bodies, so a
body never travels through a shuffle just to be deduplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobintel.functions.dates import utc_date
from jobintel.functions.text import lstrip, once, pystrip

FEED_PROFILES = ["greenhouse", "lever", "ashby", "workday", "search_feed"]
SOURCE_COLUMNS = ["company", "source_pos", "seed_urls", "profile", "is_complete", "always_detail",
                  "skip_patterns", "title_include", "title_exclude", "card_selector",
                  "title_selector", "location_selector", "harvest_cap", "validation_cap"]


def with_sources(captures: DataFrame, sources: DataFrame, profiles=None, kinds=None,
                 generic: bool = False, ok_only: bool = True) -> DataFrame:
    """Captures joined to their source's catalogue row, with ``seed_pos`` of their seed.

    ``profiles`` keeps only those extractor profiles, ``generic`` only sources without one.
    """
    src = sources.select(*[c for c in SOURCE_COLUMNS if c in sources.columns])
    if profiles is not None:
        src = src.where(F.col("profile").isin(list(profiles)))
    if generic:
        src = src.where(F.col("profile").isNull())
    caps = captures
    if kinds is not None:
        caps = caps.where(F.col("kind").isin(list(kinds)))
    if ok_only:
        caps = caps.where(F.col("ok"))
    out = caps.join(src, "company")
    return out.withColumn("seed_pos", (F.array_position("seed_urls", F.col("seed_url")) - 1).cast("int"))


def without_copies(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with one of each set of rows that repeat because their capture was delivered again.

    Few rows have copies. Looking for them before the shuffle would sort all rows, with their texts, once more
    and leave out next to none, so rows are dealt out by key first.
    """
    return rows.repartition(*keys).dropDuplicates(keys)


def is_valid_json(body) -> Column:
    """True when the body is one complete JSON object or array.

    As the only element of an array, the body is read token by token and nothing is built from it,
    so repeated keys and bodies of any size are as valid as they are to ``from_json``.
    """
    def whole(b: Column) -> Column:
        shaped = (F.startswith(b, F.lit("{")) & F.endswith(b, F.lit("}"))) | \
                 (F.startswith(b, F.lit("[")) & F.endswith(b, F.lit("]")))
        return shaped & (F.json_array_length(F.concat(F.lit("["), b, F.lit("]"))) == 1)

    return F.coalesce(once(pystrip(body), whole), F.lit(False))


def capture_status(captures: DataFrame) -> DataFrame:
    """Add ``status`` ('failed', 'malformed' or 'ok') and ``is_late`` to capture rows."""
    failed = ~F.col("ok") | F.col("body").isNull() | (lstrip(F.col("body")) == "")
    malformed = (F.col("kind") == "feed") & ~is_valid_json("body")
    status = F.when(failed, "failed").when(malformed, "malformed").otherwise("ok")
    late = utc_date("fetched_at") > F.col("run_date")
    return captures.withColumns({"status": status, "is_late": late})


def source_routing(captures: DataFrame, sources: DataFrame) -> DataFrame:
    """One row per (run_date, company, seed position) of companies captured in that run.

    A seed listed twice keeps its first position. ``path`` is 'feed', 'board' or 'generic'; a
    seed is routed only when some capture of it in the run is a usable listing or feed.
    """
    runs = captures.select("run_date", "company").distinct()
    seeds = sources.select("company", "source_pos", "profile",
                           F.posexplode("seed_urls").alias("seed_pos", "seed_url"))
    first = Window.partitionBy("company", "seed_url").orderBy("seed_pos")
    seeds = seeds.withColumn("_n", F.row_number().over(first)).where(F.col("_n") == 1).drop("_n")
    usable = (captures.where(F.col("ok") & F.col("body").isNotNull() &
                             (lstrip(F.col("body")) != "") & F.col("kind").isin("listing", "feed"))
              .select("run_date", "company", "seed_url").distinct()
              .withColumn("has_listing", F.lit(True)))
    path = (F.when(F.col("profile").isin(FEED_PROFILES), "feed")
            .when(F.col("profile") == "board", "board")
            .when(F.col("profile").isNull(), "generic").otherwise("custom"))
    out = (runs.join(seeds, "company")
           .join(usable, ["run_date", "company", "seed_url"], "left")
           .withColumn("has_listing", F.coalesce("has_listing", F.lit(False))))
    return out.select("run_date", "company", "source_pos", F.col("seed_pos").cast("int"),
                      "seed_url", "profile", path.alias("path"), "has_listing",
                      F.col("has_listing").alias("routed"))


def source_health(captures: DataFrame, sources: DataFrame) -> DataFrame:
    """Per (run_date, company, kind): captures, failed, malformed, late and redelivered counts.

    Counted in two aggregation passes (per capture id, then per group) with map-side combine,
    so a source with a large share of all captures does not strain one task.
    """
    per_id = (capture_status(captures)
              .groupBy("run_date", "company", "kind", "capture_id")
              .agg(F.count("*").alias("copies"), F.first("status").alias("status"),
                   F.first("is_late").alias("is_late")))
    agg = per_id.groupBy("run_date", "company", "kind").agg(
        F.count("*").alias("captures"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "malformed").alias("malformed"),
        F.count_if(F.col("is_late")).alias("late"),
        F.sum(F.col("copies") - 1).alias("redelivered"))
    prof = sources.select("company", "profile")
    return agg.join(prof, "company", "left").select(
        "run_date", "company", "kind", "profile", "captures", "failed", "malformed", "late",
        F.col("redelivered").cast("bigint"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the views ``captures`` and ``sources``; tests compare each job
# with its statement.
# ---------------------------------------------------------------------------------------------

_SQL_BLANK_BODY = "(body IS NULL OR regexp_matches(body, '^\\s*$'))"
_SQL_JSON_VALUE = ("(CASE WHEN json_valid(body) THEN json_type(body::JSON) IN ('OBJECT', 'ARRAY') "
                   "ELSE false END)")

CAPTURES_INGEST_SQL = f"""
SELECT capture_id, run_date, company, seed_url, url, kind, part_pos, ok, fetched_at, body,
       CASE WHEN NOT ok OR {_SQL_BLANK_BODY} THEN 'failed'
            WHEN kind = 'feed' AND NOT coalesce({_SQL_JSON_VALUE}, false) THEN 'malformed'
            ELSE 'ok' END AS status,
       CAST(fetched_at AS DATE) > run_date AS is_late
FROM (SELECT DISTINCT * FROM captures)
"""

SOURCE_HEALTH_SQL = f"""
WITH ingested AS ({CAPTURES_INGEST_SQL}),
delivered AS (SELECT run_date, company, kind, count(*) AS input_rows FROM captures GROUP BY ALL)
SELECT i.run_date, i.company, i.kind, s.profile,
       count(DISTINCT i.capture_id) AS captures,
       count(*) FILTER (WHERE i.status = 'failed') AS failed,
       count(*) FILTER (WHERE i.status = 'malformed') AS malformed,
       count(*) FILTER (WHERE i.is_late) AS late,
       CAST(any_value(d.input_rows) - count(DISTINCT i.capture_id) AS BIGINT) AS redelivered
FROM ingested i
JOIN delivered d USING (run_date, company, kind)
LEFT JOIN sources s ON s.company = i.company
GROUP BY i.run_date, i.company, i.kind, s.profile
"""

SOURCE_ROUTING_SQL = f"""
WITH seeds AS (
    SELECT company, source_pos, profile, seed_urls[i] AS seed_url, CAST(i - 1 AS INTEGER) AS seed_pos
    FROM (SELECT *, generate_subscripts(seed_urls, 1) AS i FROM sources)
), first_seeds AS (
    SELECT * FROM seeds
    QUALIFY row_number() OVER (PARTITION BY company, seed_url ORDER BY seed_pos) = 1
), usable AS (
    SELECT DISTINCT run_date, company, seed_url FROM captures
    WHERE ok AND NOT {_SQL_BLANK_BODY} AND kind IN ('listing', 'feed')
)
SELECT r.run_date, f.company, f.source_pos, f.seed_pos, f.seed_url, f.profile,
       CASE WHEN f.profile IN ({", ".join(repr(p) for p in FEED_PROFILES)}) THEN 'feed'
            WHEN f.profile = 'board' THEN 'board'
            WHEN f.profile IS NULL THEN 'generic' ELSE 'custom' END AS path,
       u.seed_url IS NOT NULL AS has_listing, u.seed_url IS NOT NULL AS routed
FROM (SELECT DISTINCT run_date, company FROM captures) r
JOIN first_seeds f USING (company)
LEFT JOIN usable u ON u.run_date = r.run_date AND u.company = f.company AND u.seed_url = f.seed_url
"""

REFERENCE_SQL = {
    "captures_ingest": CAPTURES_INGEST_SQL,
    "source_health": SOURCE_HEALTH_SQL,
    "source_routing": SOURCE_ROUTING_SQL,
}
