"""The two CSV layouts: the 10-column lifecycle snapshot and the 18-column enriched export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobintel import config


def json_list(c) -> Column:
    """A string array as JSON text with ', ' between items, '[]' when empty or NULL."""
    arr = F.coalesce(F.col(c) if isinstance(c, str) else c, F.array().cast("array<string>"))
    quoted = F.transform(arr, lambda x: F.concat(
        F.lit('"'), F.regexp_replace(F.regexp_replace(x, r"\\", r"\\\\"), '"', '\\\\"'), F.lit('"')))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def text_of(c) -> Column:
    """Value as written to CSV: NULL as '', dates as yyyy-MM-dd, numbers as text."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(""))


def score_text(c) -> Column:
    return F.coalesce(F.regexp_replace(F.format_number(F.col(c), 1), ",", ""), F.lit(""))


def snapshot_strings(snapshot: DataFrame) -> DataFrame:
    """Lifecycle rows as the written strings of the 10-column snapshot, description cut to
    4,000 characters."""
    return snapshot.select(
        "run_date", "row_no",
        *[text_of(c).alias(c) for c in ("company", "title", "link", "location")],
        F.coalesce(F.date_format("posted_date", "yyyy-MM-dd"), F.lit("")).alias("posted_date"),
        text_of("age_days").alias("age_days"), text_of("seniority").alias("seniority"),
        text_of(F.substring("description", 1, config.DESCRIPTION_MAX_CHARS)).alias("description"),
        F.coalesce(F.date_format("first_seen", "yyyy-MM-dd"), F.lit("")).alias("first_seen"),
        F.coalesce(F.date_format("last_seen", "yyyy-MM-dd"), F.lit("")).alias("last_seen"))


def enriched_strings(rows: DataFrame) -> DataFrame:
    """Enriched rows as the written strings of the 18-column export (no description)."""
    date = lambda c: F.coalesce(F.date_format(c, "yyyy-MM-dd"), F.lit(""))
    return rows.select(
        *[text_of(c).alias(c) for c in ("company", "title", "link", "location")],
        date("posted_date").alias("posted_date"), text_of("age_days").alias("age_days"),
        text_of("function").alias("function"), text_of("seniority").alias("seniority"),
        text_of("title_skills").alias("title_skills"),
        text_of("company_group").alias("company_group"),
        text_of("product_focus").alias("product_focus"),
        json_list("focus_labels").alias("focus_labels"),
        text_of("primary_skill").alias("primary_skill"), json_list("skills").alias("skills"),
        score_text("relevancy").alias("relevancy"), score_text("trend_score").alias("trend_score"),
        date("first_seen").alias("first_seen"), date("last_seen").alias("last_seen"),
        *[c for c in ("file_name", "line_no", "run_date", "row_no") if c in rows.columns])


def as_export_rows(strings: DataFrame, file_name: Column, line_no: Column) -> DataFrame:
    """Enriched strings in the layout the quality checks read (older column names, blanks as
    NULL as a CSV reader gives them)."""
    blank = lambda c: F.when(F.col(c) != "", F.col(c))
    names = {"title_skills": "skills_in_title", "focus_labels": "product_focus_tokens",
             "skills": "extracted_skills"}
    cols = [blank(c).alias(names.get(c, c)) for c in config.ENRICHED_CSV_COLUMNS]
    return strings.select(file_name.alias("file_name"), line_no.alias("line_no"), *cols)
