"""Detail pages: their fields, embedded JSON-LD, posting dates, the request budget, and the
backfill of postings from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobintel import config
from jobintel.functions.dates import feed_date, page_date
from jobintel.functions.text import empty_to_null, lstrip, once
from jobintel.operators import pages
from jobintel.operators.captures import is_valid_json, without_copies


def detail_captures(captures: DataFrame) -> DataFrame:
    """Successful, non-blank detail captures with the page date found in the raw HTML."""
    caps = captures.where((F.col("kind") == "detail") & F.col("ok") & F.col("body").isNotNull()
                          & (lstrip(F.col("body")) != ""))
    return caps.withColumn("_found", page_date("body", "run_date")).select(
        "capture_id", "run_date", "company", F.col("url").alias("link"), "fetched_at", "body",
        F.col("_found.date").alias("page_date"), F.col("_found.step").alias("page_date_step"))


def detail_fields(captures: DataFrame) -> DataFrame:
    """One row per distinct detail capture: heading, page location, description (at most 4,000
    characters), raw JSON-LD blocks and the page date."""
    return without_copies(pages.detail_fields(detail_captures(captures)), ["capture_id"])


def _jsonld_values() -> Column:
    """Posting date and address from the ``jsonld`` blocks of a page, as a struct of ``date, location``.

    Blocks that are not valid JSON are skipped. The first non-empty ``datePosted`` gives the date, or
    NULL if it reads as none; the first object with a job location gives the address.
    """
    def listed(value: Column) -> Column:
        return once(value, lambda v: F.when(F.startswith(lstrip(v), F.lit("[")), F.from_json(v, "array<string>"))
                    .otherwise(F.array(v)))

    def address_text(address: Column) -> Column:
        country = address["addressCountry"]
        names = F.array(address["addressLocality"], address["addressRegion"],
                        F.when(F.startswith(country, F.lit("{")), F.from_json(country, "name string")["name"])
                        .otherwise(country))
        return empty_to_null(F.array_join(F.filter(names, lambda name: name != ""), ", "))

    def values(objects: Column) -> Column:
        dated = F.filter(objects, lambda o: o["datePosted"] != "")
        placed = F.filter(F.transform(objects, lambda o: F.coalesce(o["jobLocation"], o["jobLocations"])),
                          lambda place: place.isNotNull())
        address = once(F.get(listed(F.get(placed, F.lit(0))), F.lit(0)), lambda entry: F.from_json(
            F.coalesce(F.from_json(entry, "address string")["address"], entry),
            "addressLocality string, addressRegion string, addressCountry string"))
        return F.struct(feed_date(F.get(dated, F.lit(0))["datePosted"]).alias("date"),
                        once(address, address_text).alias("location"))

    objects = F.transform(
        F.flatten(F.transform(F.filter("jsonld", is_valid_json), listed)),
        lambda o: F.from_json(o, "datePosted string, jobLocation string, jobLocations string"))
    return once(objects, values)


def jsonld_fields(fields: DataFrame) -> DataFrame:
    """``fields`` with the posting date and address of each page's JSON-LD blocks."""
    return fields.withColumn("_found", _jsonld_values()).withColumns({
        "jsonld_date": F.col("_found.date"), "jsonld_location": F.col("_found.location")}).drop("_found")


def detail_pages(captures: DataFrame) -> DataFrame:
    """One detail page per (run_date, link), with its fields, JSON-LD date and location.

    Copies of a capture need no step of their own, because one page of each link is left anyway.
    """
    return first_pages(jsonld_fields(pages.detail_fields(detail_captures(captures))))


def first_pages(rows: DataFrame) -> DataFrame:
    """Of the pages of each (run_date, link), the first capture by fetched_at, then capture_id.

    Most links have one page in a run, so rows are dealt out before they are compared.
    """
    payload = ["capture_id", "heading", "page_location", "description", "page_date",
               "jsonld_date", "jsonld_location"]
    best = F.min(F.struct("fetched_at", *payload)).alias("p")
    return (rows.repartition("run_date", "link").groupBy("run_date", "link").agg(best)
            .select("run_date", "link", "p.*"))


def needs_detail(rows: DataFrame) -> Column:
    """Profile-path rows lacking location, date or description (unless the source is complete),
    and every row of a source that always wants its detail page."""
    lacking = (F.col("location").isNull() | F.col("posted_date").isNull()
               | F.col("description").isNull())
    return (~F.coalesce(F.col("is_complete"), F.lit(False)) & lacking) | \
        F.coalesce(F.col("always_detail"), F.lit(False))


def request_numbers(requests: DataFrame, budget: int = config.DETAIL_BUDGET) -> DataFrame:
    """Number each run's detail requests in posting order and mark the first ``budget`` served.

    ``requests`` has run_date, source_pos, seed_pos, part_pos, capture_id and pos. The number is
    built from prefix sums of per-page request counts (first over companies, then over a
    company's pages), so no single task ever holds all requests of a run.
    """
    per_page = requests.groupBy("run_date", "source_pos", "seed_pos", "part_pos", "capture_id") \
        .agg(F.count("*").alias("n"))
    per_source = per_page.groupBy("run_date", "source_pos").agg(F.sum("n").alias("sn"))
    before = Window.partitionBy("run_date").orderBy("source_pos") \
        .rowsBetween(Window.unboundedPreceding, -1)
    per_source = per_source.withColumn("source_offset", F.coalesce(F.sum("sn").over(before), F.lit(0)))
    within = Window.partitionBy("run_date", "source_pos").orderBy("seed_pos", "part_pos", "capture_id") \
        .rowsBetween(Window.unboundedPreceding, -1)
    per_page = per_page.withColumn("page_offset", F.coalesce(F.sum("n").over(within), F.lit(0)))
    offsets = per_page.join(per_source.select("run_date", "source_pos", "source_offset"),
                            ["run_date", "source_pos"])
    rank = F.row_number().over(Window.partitionBy("run_date", "capture_id").orderBy("pos"))
    out = requests.withColumn("_rank", rank).join(
        offsets.select("run_date", "capture_id", "source_offset", "page_offset"),
        ["run_date", "capture_id"])
    no = (F.col("source_offset") + F.col("page_offset") + F.col("_rank")).cast("bigint")
    return out.select("run_date", "capture_id", F.col("pos").cast("int"), no.alias("request_no"),
                      (no <= budget).alias("served"))


def backfill(postings: DataFrame, pages_by_link: DataFrame, served: DataFrame,
             keep_served: bool = False) -> DataFrame:
    """Fill location, date and description of postings from their served detail page.

    Location: the page's, else the posting's, else JSON-LD. Date: the posting's, else JSON-LD,
    else the page date. Description: the posting's if not blank, else the page's (possibly
    ''). Without a served page the fields stay as they were. With ``keep_served`` the request's
    ``served`` flag stays on each row (NULL where the posting made no request).
    """
    p = pages_by_link.select("run_date", "link", F.col("page_location"),
                             F.col("description").alias("_page_desc"), "page_date",
                             "jsonld_date", "jsonld_location", F.lit(True).alias("_has_page"))
    s = served.select("capture_id", "pos", "served")
    rows = (postings.join(s, ["capture_id", "pos"], "left")
            .join(p, ["run_date", "link"], "left"))
    use = F.coalesce(F.col("served"), F.lit(False)) & F.coalesce(F.col("_has_page"), F.lit(False))
    own_desc = F.when(F.coalesce(lstrip("description"), F.lit("")) != "", F.col("description"))
    return rows.withColumns({
        "location": F.when(use, F.coalesce("page_location", "location", "jsonld_location"))
        .otherwise(F.col("location")),
        "posted_date": F.when(use, F.coalesce("posted_date", "jsonld_date", "page_date"))
        .otherwise(F.col("posted_date")),
        "description": F.when(use, F.coalesce(own_desc, "_page_desc")).otherwise(F.col("description")),
        "detail_used": use,
    }).drop("page_location", "_page_desc", "page_date", "jsonld_date", "jsonld_location",
            "_has_page", *([] if keep_served else ["served"]))


def fill_from_history(rows: DataFrame, fields: DataFrame) -> DataFrame:
    """Fill blank locations, dates and descriptions from detail pages of earlier runs.

    ``fields`` are the detail pages of all runs with their JSON-LD fields. A posting's earlier pages have its
    company and link; each column takes the latest value that is not blank. ``filled`` names the columns taken.
    Pages and postings are first reduced to one row per link and run, so the window over a link's runs stays
    short however many postings share the link.
    """
    def known(value: Column) -> Column:
        return F.when(lstrip(value) != "", value)

    values = {"location": F.coalesce(known(F.col("page_location")), known(F.col("jsonld_location"))),
              "posted_date": F.coalesce("jsonld_date", "page_date"), "description": known(F.col("description"))}
    age = F.struct("fetched_at", "capture_id")
    latest = [F.max_by(value, F.when(value.isNotNull(), age)).alias(f"old_{name}") for name, value in values.items()]
    key = ["company", "link", "run_date"]
    dated = fields.groupBy(*key).agg(*latest)
    before = Window.partitionBy("company", "link").orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    history = rows.where(F.col("link").isNotNull()).select(*key).distinct().join(dated, key, "full").select(
        *key, *[F.last(f"old_{name}", ignorenulls=True).over(before).alias(f"old_{name}") for name in values])
    lacking = {name: F.col(name).isNull() if name == "posted_date" else known(F.col(name)).isNull() for name in values}
    taken = {name: lacking[name] & F.col(f"old_{name}").isNotNull() for name in values}
    return rows.join(history, key, "left").select(
        *[F.when(taken[name], F.col(f"old_{name}")).otherwise(F.col(name)).alias(name) if name in values else F.col(name)
          for name in rows.columns],
        F.array_compact(F.array(*[F.when(taken[name], name) for name in values])).alias("filled"))


def coverage(rows: DataFrame, pages_by_link: DataFrame, served: DataFrame) -> DataFrame:
    """Per run and company, how far detail pages reached the postings that asked for one.

    ``rows`` are the postings that request a detail page (run_date, company, capture_id, pos,
    link, location, posted_date, description). Counts: requested, served within the run's
    budget, backed by a captured page (and so used), and filled, where the page supplied a
    location, date or description the posting lacked. Shares are over requested. Every count is
    a sum of flags, so the shuffle carries one partial row per company and map task.
    """
    before = rows.withColumns({"_had_loc": F.col("location").isNotNull(),
                               "_had_date": F.col("posted_date").isNotNull(),
                               "_had_desc": F.coalesce(lstrip("description"), F.lit("")) != ""})
    filled_rows = backfill(before, pages_by_link, served, keep_served=True)
    gained = (~F.col("_had_loc") & F.col("location").isNotNull()) \
        | (~F.col("_had_date") & F.col("posted_date").isNotNull()) \
        | (~F.col("_had_desc") & (F.coalesce(lstrip("description"), F.lit("")) != ""))

    def flag(c: Column) -> Column:
        return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")

    counts = filled_rows.groupBy("run_date", "company").agg(
        F.count("*").alias("requested"),
        flag(F.coalesce(F.col("served"), F.lit(False))).alias("served"),
        flag(F.col("detail_used")).alias("captured"),
        flag(F.col("detail_used") & gained).alias("filled"))
    def share(c: str) -> Column:
        return F.round(F.col(c) / F.col("requested"), 4)

    return counts.withColumns({"served_share": share("served"), "captured_share": share("captured"),
                               "filled_share": share("filled")})
