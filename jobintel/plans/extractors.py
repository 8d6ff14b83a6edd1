"""Custom extractors: a user's page-to-rows function applied to every listing of chosen sources.

An extractor is ``fn(body, url) -> iterable of tuples`` of (link, title[, description[,
location[, date]]]); shorter tuples are padded with blanks. A listing whose extractor raises
yields one error row and loses only its own rows; other listings are unaffected.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobintel.functions import html
from jobintel.functions.dates import feed_date
from jobintel.functions.text import blank_to_null, lstrip, pystrip
from jobintel.functions.urls import resolve_link
from jobintel.operators import pages
from jobintel.operators.captures import with_sources

_ROLE = re.compile(r"\b(engineer|developer|manager|analyst|scientist|architect)\b", re.I)


def role_anchor_extractor(body: str, url: str):
    """Example extractor: every anchor whose text names a role, as (href, text) pairs.

    It is strict about its input and raises on a page without a <body> element.
    """
    if "<body" not in body.lower():
        raise ValueError("page has no <body> element")
    root = html.parse(body)
    for a in root.iter():
        if a.tag == "a" and a.get("href"):
            label = html.collapse(a.text())
            if label and _ROLE.search(label):
                yield a.get("href"), label


def apply_extractor(captures: DataFrame, sources: DataFrame, fn, profiles=None) -> DataFrame:
    """Rows of ``fn`` over the usable listing captures of the chosen sources (all sources
    without a feed profile by default), links resolved against the page, repeats removed."""
    caps = with_sources(captures, sources, kinds=["listing"])
    if profiles is not None:
        caps = caps.where(F.col("profile").isin(list(profiles)))
    else:
        caps = caps.where(F.col("profile").isNull() | (F.col("profile") == "board"))
    caps = caps.where(F.col("body").isNotNull() & (lstrip(F.col("body")) != ""))
    meta = caps.select("capture_id", "run_date", "company", "url")
    rows = pages.apply_extractor(caps, fn).dropDuplicates(["capture_id", "item_pos", "error"])
    rows = rows.join(meta.dropDuplicates(["capture_id"]), "capture_id")
    return rows.select(
        "capture_id", "run_date", "company", "item_pos",
        resolve_link("link", "url").alias("link"), blank_to_null(pystrip("title")).alias("title"),
        blank_to_null("description").alias("description"), blank_to_null("location").alias("location"),
        feed_date("posted_text").alias("posted_date"), "error")
