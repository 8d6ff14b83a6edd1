"""Typing legacy CSV records (snapshot and enriched exports) read with every column as text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobintel.functions.dates import run_date_of_file, strict_date
from jobintel.functions.text import blank_to_null, pystrip
from jobintel.functions.urls import url_key

TEXT_COLUMNS = ["company", "title", "link", "location", "description"]


def import_snapshot_records(rows: DataFrame) -> DataFrame:
    """Type 10-column snapshot records.

    Text that is NULL or only white space becomes NULL, other text is kept exactly; dates must be
    exactly a valid yyyy-MM-dd after trimming; age is an optional minus sign and digits; a blank
    seniority becomes 'Unknown'. The run date is the date named in the file path. No row is
    dropped or merged.
    """
    age = pystrip(F.col("age_days"))
    return rows.select(
        "file_name", "line_no",
        run_date_of_file("file_name").alias("run_date"),
        *[blank_to_null(c).alias(c) for c in ["company", "title", "link", "location"]],
        strict_date("posted_date").alias("posted_date"),
        F.when(age.rlike(r"^-?[0-9]+$"), age.try_cast("int")).alias("age_days"),
        F.coalesce(blank_to_null("seniority"), F.lit("Unknown")).alias("seniority"),
        blank_to_null("description").alias("description"),
        strict_date("first_seen").alias("first_seen"),
        strict_date("last_seen").alias("last_seen"),
    )


def with_url_key(records: DataFrame, link: str = "link", keep_params: tuple = ()) -> DataFrame:
    return records.withColumn("url_key", url_key(link, keep_params))


# Reference SQL (DuckDB) over the view ``snapshot_rows``; tests compare the jobs with it.
_SQL_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
_SQL_DATE = ("CASE WHEN regexp_matches(" + _SQL_TRIM + ", '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
             "THEN TRY_CAST(" + _SQL_TRIM + " AS DATE) END")


def _sql_text(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '^\\s*$') THEN NULL ELSE {c} END"


SNAPSHOT_CSV_IMPORT_SQL = f"""
SELECT file_name, line_no,
       CAST(regexp_extract(file_name, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE) AS run_date,
       {_sql_text("company")} AS company, {_sql_text("title")} AS title, {_sql_text("link")} AS link,
       {_sql_text("location")} AS location,
       {_SQL_DATE.format(c="posted_date")} AS posted_date,
       CASE WHEN regexp_matches({_SQL_TRIM.format(c="age_days")}, '^-?[0-9]+$')
            THEN TRY_CAST({_SQL_TRIM.format(c="age_days")} AS INTEGER) END AS age_days,
       coalesce({_sql_text("seniority")}, 'Unknown') AS seniority,
       {_sql_text("description")} AS description,
       {_SQL_DATE.format(c="first_seen")} AS first_seen,
       {_SQL_DATE.format(c="last_seen")} AS last_seen
FROM snapshot_rows
"""

POSTING_AGE_SQL = f"""
SELECT file_name, line_no, run_date, posted_date, CAST(run_date - posted_date AS INTEGER) AS age_days
FROM ({SNAPSHOT_CSV_IMPORT_SQL})
"""

FEED_DATES_SQL = f"""
SELECT file_name, line_no, posted_date AS posted_date_text,
       coalesce({_SQL_DATE.format(c="split_part(s, 'T', 1)")},
                {_SQL_DATE.format(c="regexp_extract(s, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1)")})
           AS posted_date
FROM (SELECT *, {_SQL_TRIM.format(c="posted_date")} AS s FROM snapshot_rows)
"""

REFERENCE_SQL = {
    "snapshot_csv_import": SNAPSHOT_CSV_IMPORT_SQL,
    "posting_age": POSTING_AGE_SQL,
    "feed_dates": FEED_DATES_SQL,
}
