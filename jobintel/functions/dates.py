"""Date rules as Spark Column expressions. Run dates are always data, never the clock."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobintel.functions.text import col_of, once, pystrip

ISO_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_DATETIME_RE = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ][0-9]{2}(:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?)?"
                   r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$")
DATE_INSIDE_RE = r"([0-9]{4}-[0-9]{2}-[0-9]{2})"


def strict_date(c) -> Column:
    """The date when the trimmed text is exactly a valid yyyy-MM-dd, else NULL."""
    return once(pystrip(col_of(c)), lambda s: F.when(s.rlike(ISO_DATE_RE), F.try_to_date(s, "yyyy-MM-dd")))


def feed_date(c) -> Column:
    """Posting date of feed text: the part before a capital 'T', an ISO date-time, or the first
    yyyy-MM-dd inside the text, whichever comes first and is valid; NULL otherwise."""
    return once(pystrip(col_of(c)), lambda s: F.coalesce(
        strict_date(F.substring_index(s, "T", 1)),
        strict_date(F.regexp_extract(s, ISO_DATETIME_RE, 1)),
        strict_date(F.regexp_extract(s, DATE_INSIDE_RE, 1))))


def epoch_ms_date(c) -> Column:
    """UTC date of epoch milliseconds; 0 or NULL gives NULL."""
    ms = col_of(c).cast("long")
    return F.when(ms != 0, F.date_from_unix_date(F.floor(ms / 86_400_000).cast("int")))


def utc_date(timestamp) -> Column:
    """UTC date of a timestamp, whatever the session's time zone."""
    days = F.floor(F.unix_seconds(col_of(timestamp)) / 86_400)
    return F.date_from_unix_date(days.cast("int"))


DATE_POSTED_RE = r'"datePosted"\s*:\s*"([^"]+)"'
TIME_ELEMENT_RE = r"(?i)<time\b[^>]*>"
DATETIME_RE = r"""(?i)\sdatetime\s*=\s*["']([^"']+)["']"""
DAYS_AGO_RE = r"(?i)posted\s+([0-9]+)\s+days?\s+ago"


def page_date(body, run_date) -> Column:
    """Posting date found in a raw page, and the cascade step that found it, as a struct of ``date, step``.

    1. a "datePosted" value; 2. the first time element's datetime; 3. 'posted N days ago' back
    from the run date; 4. the first valid yyyy-MM-dd anywhere. A step that fails falls through.
    """
    html = col_of(body)
    d1 = feed_date(F.regexp_extract(html, DATE_POSTED_RE, 1))
    d2 = feed_date(F.regexp_extract(F.regexp_extract(html, TIME_ELEMENT_RE, 0), DATETIME_RE, 1))
    days = once(F.regexp_extract(html, DAYS_AGO_RE, 1),
                lambda n: F.when((n != "") & (F.length(n) <= 6), n.cast("int")))
    d3 = F.date_sub(col_of(run_date), days)
    d4 = F.try_element_at(
        F.filter(F.transform(F.regexp_extract_all(html, F.lit(DATE_INSIDE_RE), 1),
                             lambda x: F.try_to_date(x, "yyyy-MM-dd")),
                 lambda d: d.isNotNull()), F.lit(1))

    def first_found(dates: list[Column], step: int) -> Column:
        if not dates:
            return F.lit(None).cast("struct<date:date,step:int>")
        return once(dates[0], lambda d: F.when(d.isNotNull(), F.struct(d.alias("date"), F.lit(step).alias("step")))
                    .otherwise(first_found(dates[1:], step + 1)))

    return first_found([d1, d2, d3, d4], 1)


def page_date_steps(body, run_date) -> tuple[Column, Column]:
    """The date and the step of ``page_date`` as columns of their own."""
    found = page_date(body, run_date)
    return found["date"], found["step"]


def run_date_of_file(c) -> Column:
    """Run date named in a file path such as 'snapshots/2026-01-05/jobs_000.csv'."""
    return F.try_to_date(F.regexp_extract(col_of(c), r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1),
                         "yyyy-MM-dd")
