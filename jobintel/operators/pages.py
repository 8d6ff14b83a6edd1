"""Arrow-batched Python stages that read captured HTML.

Only the columns a parser needs travel to the Python worker (an id, the body and the per-source
selectors); everything else stays in the JVM and is joined back by id. Each stage emits small
rows, so page bodies never enter a shuffle after it; before it, only an input too small to fill
the cluster's task slots is spread round-robin.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType, _parse_datatype_string

import jobintel
from jobintel.functions import html
from jobintel.sources.tables import spread

_SHIPPED: set = set()
# Pages whose fields a worker holds at once: so many, or fewer where pages are long.
PAGES_AT_ONCE = 128
BYTES_AT_ONCE = 1 << 19


def ship_package(spark: SparkSession) -> None:
    """Make the package importable in Python workers (once per SparkContext)."""
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(jobintel.__file__))
    fd, path = tempfile.mkstemp(prefix="jobintel-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w") as z:
        for base, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(path)
    _SHIPPED.add(key)


def _few_rows(batches):
    """Arrow batches cut into pieces of few pages, so that what a worker holds does not grow with the input.

    Listings name more postings as their sites grow, so pieces are limited by size as well.
    """
    for batch in batches:
        fitting = BYTES_AT_ONCE * batch.num_rows // max(batch.nbytes, 1)
        rows = max(1, min(PAGES_AT_ONCE, fitting))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _map_rows(df: DataFrame, fn, schema) -> DataFrame:
    """Apply ``fn(row_dict) -> list[dict]`` to every row, few rows at a time, through Arrow."""
    struct = _parse_datatype_string(schema) if isinstance(schema, str) else schema
    assert isinstance(struct, StructType)
    arrow_schema = to_arrow_schema(struct)

    def run(batches):
        for batch in _few_rows(batches):
            out = []
            for row in batch.to_pylist():
                out.extend(fn(row))
            yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

    ship_package(df.sparkSession)
    return df.mapInArrow(run, struct)


def with_page_text(df: DataFrame, html_col: str, out_col: str,
                   limit: int = html.config.DESCRIPTION_MAX_CHARS) -> DataFrame:
    """Replace column ``html_col`` by ``out_col``: its markup read as plain text, cut to
    ``limit`` characters (NULL stays NULL). Other columns pass through unchanged."""
    return _extended(df, lambda row: [{out_col: html.page_text(row[html_col], limit)}],
                     StructType([StructField(out_col, StringType())]), drop=(html_col,))


def _with_fields(df: DataFrame, fn, new_fields: str, drop: tuple = ("body",)) -> DataFrame:
    """Rows of ``df`` (minus ``drop``) extended by the fields ``fn(row) -> [dict, ...]`` yields;
    a row yielding nothing disappears, a row yielding several repeats its other columns."""
    return _extended(spread(df), fn, _parse_datatype_string(new_fields), drop)


def _extended(df: DataFrame, fn, extra: StructType, drop: tuple) -> DataFrame:
    """``_with_fields`` for new fields given as a schema, over the partitions that ``df`` has."""
    keep = [f for f in df.schema.fields if f.name not in drop]
    schema = StructType(keep + list(extra.fields))
    arrow_schema = to_arrow_schema(schema)
    new_schema = to_arrow_schema(extra)

    def run(batches):
        for batch in _few_rows(batches):
            found, origin = [], []
            for place, row in enumerate(batch.to_pylist()):
                rows = fn(row)
                found += rows
                origin += [place] * len(rows)
            # Columns that stay are repeated by Arrow, not row by row.
            kept = [batch.column(f.name).take(pa.array(origin, pa.int32())).cast(arrow_schema.field(f.name).type)
                    for f in keep]
            new = pa.RecordBatch.from_pylist(found, schema=new_schema)
            yield pa.RecordBatch.from_arrays([*kept, *new.columns], schema=arrow_schema)

    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def _cards(row):
    return html.board_cards(row["body"] or "", row["card_selector"], row["title_selector"],
                            row["location_selector"])


def board_cards(listings: DataFrame) -> DataFrame:
    """One row per card of each listing, read with the listing's own card, title and location
    selectors (columns ``card_selector``, ``title_selector``, ``location_selector``)."""
    return _with_fields(listings, _cards,
                        "item_pos int, raw_title string, href string, location string")


_TIERED = "tier int, item_pos int, raw_title string, href string, location string"


def board_tiers(listings: DataFrame) -> DataFrame:
    """Possible postings of each board listing, tier by tier, from one reading of its page."""
    return _with_fields(listings, lambda row: html.board_tiers(
        row["body"], row["card_selector"], row["title_selector"], row["location_selector"]), _TIERED,
        drop=("body", "card_selector", "title_selector", "location_selector"))


def site_links(listings: DataFrame) -> DataFrame:
    """Links that the ordered selectors ``link_tiers`` find on each listing."""
    return _with_fields(listings, lambda row: html.site_links(
        row["body"], row["link_tiers"], row["location_selectors"]), _TIERED,
        drop=("body", "link_tiers", "location_selectors"))


def _candidates(row):
    found = html.generic_candidates(row["body"] or "")
    out = [dict(c, frame_src=None, frame_pos=None) for c in found["candidates"]]
    out += [{"cand_pos": None, "href": None, "anchor_text": None, "nested_title": None,
             "card_location": None, "frame_src": src, "frame_pos": i}
            for i, src in enumerate(found["frames"])]
    return out


def generic_candidates(listings: DataFrame) -> DataFrame:
    """Anchors and card anchors of each listing; its iframe sources come as extra rows with
    ``frame_src`` set and no candidate."""
    return _with_fields(listings, _candidates,
                        "cand_pos int, href string, anchor_text string, nested_title string, "
                        "card_location string, frame_src string, frame_pos int")


def _detail(row):
    return [html.detail_fields(row["body"] or "")]


def detail_fields(details: DataFrame) -> DataFrame:
    """Heading, page location, description and JSON-LD blocks of each detail page."""
    return _with_fields(details, _detail,
                        "heading string, page_location string, description string, "
                        "jsonld array<string>")


def _extractor_rows(fn):
    def rows(row):
        try:
            items = fn(row["body"] or "", row["url"]) or []
            out = []
            for i, item in enumerate(items):
                item = tuple(item) + ("",) * (5 - len(tuple(item)))
                link, title, description, location, date = (x if x is None else str(x)
                                                            for x in item[:5])
                out.append({"capture_id": row["capture_id"], "item_pos": i, "link": link,
                            "title": title, "description": description, "location": location,
                            "posted_text": date, "error": None})
            return out
        except Exception as exc:
            return [{"capture_id": row["capture_id"], "item_pos": None, "link": None,
                     "title": None, "description": None, "location": None, "posted_text": None,
                     "error": f"{type(exc).__name__}: {exc}"[:1000]}]
    return rows


def apply_extractor(listings: DataFrame, fn) -> DataFrame:
    """Run a user's ``fn(body, url) -> [(link, title, description, location, date), ...]`` on
    each listing. Shorter tuples are padded with blanks. A listing whose function raises yields
    one row carrying the error instead, and loses only its own rows."""
    src = listings.select("capture_id", "body", "url")
    return _map_rows(src, _extractor_rows(fn),
                     "capture_id bigint, item_pos int, link string, title string, "
                     "description string, location string, posted_text string, error string")
