"""Data-quality checks of exported files.

Every check is computed per ``file_name`` from one aggregation pass over the records (partial
aggregates, so a file holding a large share of all records does not strain one task), then
turned into report rows ``(file_name, check, subject, n, rate_pct, threshold, status)``. Every
check is reported instead of stopping at the first failure; a file lacking required columns
gets only that check and the verdict.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobintel import config
from jobintel.functions.classify import round1
from jobintel.functions.dates import run_date_of_file
from jobintel.functions.text import alternation, contains_any, lstrip, pystrip
from jobintel.sources.tables import checkpointed

REPORT_COLUMNS = ["file_name", "check", "subject", "n", "rate_pct", "threshold", "status"]

GARBAGE_RE = "(?iU)" + "|".join(config.GARBAGE_TITLE_PATTERNS)
SPAM_ROLE_RE = f"(?iU)(?:{alternation(config.SPAM_TITLE_ROLES)})"
DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
SEVERITY = {"ok": 0, "info": 1, "warn": 2, "fail": 3}


def is_missing(c: str) -> Column:
    """NULL, only white space, or a null token."""
    col = F.col(c)
    return col.isNull() | (lstrip(col) == "") | col.isin(config.NULL_TOKENS)


def is_garbage_title(c: str = "title") -> Column:
    return F.coalesce(F.col(c).rlike(GARBAGE_RE), F.lit(False))


def is_spam_link(link: str = "link", title: str = "title") -> Column:
    low_link = F.lower(F.coalesce(F.col(link), F.lit("")))
    return (contains_any(low_link, config.SPAM_LINK_WORDS)
            & ~F.coalesce(F.col(title), F.lit("")).rlike(SPAM_ROLE_RE))


def pct(n: Column, total: Column) -> Column:
    """Percentage rounded to one decimal, 0.0 for no records."""
    return F.when(total > 0, round1(n / total * 100.0)).otherwise(F.lit(0.0))


def file_metrics(exports: DataFrame) -> DataFrame:
    """One row per file with every count the checks need."""
    relevancy = pystrip(F.col("relevancy"))
    required = [F.count(c).alias(f"nn_{c}") for c in config.REQUIRED_EXPORT_COLUMNS]
    return exports.groupBy("file_name").agg(
        F.count("*").alias("records"),
        F.count_distinct(F.coalesce("company", F.lit(""))).alias("companies"),
        F.count_distinct(F.coalesce("link", F.lit(""))).alias("distinct_links"),
        F.count_if(is_garbage_title()).alias("garbage"),
        F.count_if(is_missing("location")).alias("no_location"),
        F.count_if(is_missing("posted_date")).alias("no_date"),
        F.count_if(F.lower(pystrip(F.col("seniority"))) == "unknown").alias("unknown_seniority"),
        F.count_if(is_missing("first_seen")).alias("no_first_seen"),
        F.count_if(relevancy.rlike(DECIMAL_RE) &
                   (relevancy.cast("double") >= config.DEFAULT_MARKET.high_relevancy))
        .alias("high_relevancy"),
        F.count_if(is_spam_link()).alias("spam"),
        *required)


def _row(check: str, n: Column, rate: Column | None, threshold: float | None, status: Column,
         subject: Column | str = "") -> list[Column]:
    return [F.lit(check).alias("check"),
            (subject if isinstance(subject, Column) else F.lit(subject)).alias("subject"),
            n.cast("bigint").alias("n"),
            (rate if rate is not None else F.lit(None)).cast("double").alias("rate_pct"),
            F.lit(threshold).cast("double").alias("threshold"), status.alias("status")]


def _rate_check(m: DataFrame, check: str, count: str, threshold: float, fail: bool,
                warn_any: bool) -> DataFrame:
    n = F.col(count)
    rate = pct(n, F.col("records"))
    if fail:
        status = F.when(rate > threshold, "fail").when(n > 0, "warn").otherwise("ok")
    elif warn_any:
        status = F.when(n > 0, "warn").otherwise("ok")
    else:
        status = F.when(rate > threshold, "warn").otherwise("ok")
    return m.select("file_name", *_row(check, n, rate, threshold, status))


def dataset_summary(m: DataFrame) -> DataFrame:
    rows = m.select("file_name", *_row("dataset_summary", F.col("records"), None, None,
                                       F.lit("info"), "rows"))
    comps = m.select("file_name", *_row("dataset_summary", F.col("companies"), None, None,
                                        F.lit("info"), "companies"))
    return rows.unionByName(comps)


def required_columns(m: DataFrame) -> DataFrame:
    missing = F.array_compact(F.array(*[F.when(F.col(f"nn_{c}") == 0, F.lit(c))
                                        for c in config.REQUIRED_EXPORT_COLUMNS]))
    m = m.select("file_name", missing.alias("missing"))
    fails = m.select("file_name", F.explode("missing").alias("subject")).select(
        "file_name", *_row("required_columns", F.lit(0), None, None, F.lit("fail"), F.col("subject")))
    oks = m.where(F.size("missing") == 0).select(
        "file_name", *_row("required_columns", F.lit(0), None, None, F.lit("ok")))
    return fails.unionByName(oks)


def duplicate_link_rate(m: DataFrame) -> DataFrame:
    m = m.withColumn("dupes", F.col("records") - F.col("distinct_links"))
    return _rate_check(m, "duplicate_link_rate", "dupes", config.MAX_DUPLICATE_RATE_PCT, True, False)


def garbage_title_rate(m: DataFrame) -> DataFrame:
    return _rate_check(m, "garbage_title_rate", "garbage", config.MAX_GARBAGE_RATE_PCT, True, False)


def location_coverage(m: DataFrame) -> DataFrame:
    return _rate_check(m, "location_coverage", "no_location", config.MAX_MISSING_LOCATION_PCT,
                       False, False)


def date_coverage(m: DataFrame) -> DataFrame:
    return _rate_check(m, "date_coverage", "no_date", config.MAX_MISSING_DATE_PCT, False, False)


def seniority_coverage(m: DataFrame) -> DataFrame:
    return _rate_check(m, "seniority_coverage", "unknown_seniority",
                       config.MAX_UNKNOWN_SENIORITY_PCT, False, False)


def lifecycle_coverage(m: DataFrame) -> DataFrame:
    return _rate_check(m, "lifecycle_coverage", "no_first_seen", 0.0, False, True)


def high_relevancy_count(m: DataFrame) -> DataFrame:
    return m.select("file_name", *_row("high_relevancy_count", F.col("high_relevancy"), None,
                                       config.DEFAULT_MARKET.high_relevancy, F.lit("info")))


def spam_link_count(m: DataFrame) -> DataFrame:
    n = F.col("spam")
    return m.select("file_name", *_row("spam_link_count", n, None, 0.0,
                                       F.when(n > 0, "warn").otherwise("ok")))


def company_counts(exports: DataFrame) -> DataFrame:
    """Records per (file, company value), NULL counted with blank."""
    return (exports.groupBy("file_name", F.coalesce("company", F.lit("")).alias("company"))
            .agg(F.count("*").alias("n")))


def company_volume_alerts(exports: DataFrame, sources: DataFrame) -> DataFrame:
    """Companies over their expected cap per file, or one 'ok' row for a file with none."""
    caps = sources.select("company", "validation_cap")
    counts = company_counts(exports).join(caps, "company", "left").withColumn(
        "cap", F.coalesce("validation_cap", F.lit(config.DEFAULT_COMPANY_CAP)))
    over = counts.where(F.col("n") > F.col("cap"))
    warns = over.select("file_name", F.lit("company_volume_alerts").alias("check"),
                        F.col("company").alias("subject"), F.col("n").cast("bigint").alias("n"),
                        F.lit(None).cast("double").alias("rate_pct"),
                        F.col("cap").cast("double").alias("threshold"), F.lit("warn").alias("status"))
    files = exports.select("file_name").distinct()
    oks = files.join(over.select("file_name").distinct(), "file_name", "left_anti").select(
        "file_name", *_row("company_volume_alerts", F.lit(0), None, None, F.lit("ok")))
    return warns.unionByName(oks)


def top_companies(exports: DataFrame) -> DataFrame:
    """Each file's ten largest company values, flagged above 240 records."""
    w = Window.partitionBy("file_name").orderBy(F.desc("n"), "company")
    return (company_counts(exports).withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= config.TOP_COMPANIES)
            .select("file_name", F.col("rank").cast("int"), "company", "n",
                    (F.col("n") > config.TOP_COMPANY_FLAG).alias("over_240")))


def garbage_title_sample(exports: DataFrame) -> DataFrame:
    """The first five junk titles of each file by line number."""
    w = Window.partitionBy("file_name").orderBy("line_no")
    return (exports.where(is_garbage_title())
            .withColumn("sample_no", F.row_number().over(w))
            .where(F.col("sample_no") <= config.GARBAGE_SAMPLE_SIZE)
            .select("file_name", F.col("sample_no").cast("int"), "line_no", "company", "title"))


def validate(exports: DataFrame, sources: DataFrame) -> DataFrame:
    """Every check for every file plus one verdict row per file.

    All count-based checks come from one aggregation over the records; the volume check adds
    one aggregation per (file, company). A file lacking required columns keeps only that
    check's rows and its verdict.
    """
    m = file_metrics(exports).withColumn("dupes", F.col("records") - F.col("distinct_links"))
    m = checkpointed(m)
    row = lambda check, n, rate, threshold, status, subject="": F.struct(
        F.lit(check).alias("check"), F.lit(subject).alias("subject"), n.cast("bigint").alias("n"),
        (rate if rate is not None else F.lit(None)).cast("double").alias("rate_pct"),
        F.lit(threshold).cast("double").alias("threshold"), status.alias("status"))
    rec = F.col("records")

    def rate_row(check, count, threshold, kind):
        n = F.col(count)
        rate = pct(n, rec)
        if kind == "fail":
            status = F.when(rate > threshold, "fail").when(n > 0, "warn").otherwise("ok")
        elif kind == "any":
            status = F.when(n > 0, "warn").otherwise("ok")
        else:
            status = F.when(rate > threshold, "warn").otherwise("ok")
        return row(check, n, rate, threshold, status)

    rows = F.array(
        row("dataset_summary", F.col("records"), None, None, F.lit("info"), "rows"),
        row("dataset_summary", F.col("companies"), None, None, F.lit("info"), "companies"),
        rate_row("duplicate_link_rate", "dupes", config.MAX_DUPLICATE_RATE_PCT, "fail"),
        rate_row("garbage_title_rate", "garbage", config.MAX_GARBAGE_RATE_PCT, "fail"),
        rate_row("location_coverage", "no_location", config.MAX_MISSING_LOCATION_PCT, "warn"),
        rate_row("date_coverage", "no_date", config.MAX_MISSING_DATE_PCT, "warn"),
        rate_row("seniority_coverage", "unknown_seniority", config.MAX_UNKNOWN_SENIORITY_PCT, "warn"),
        rate_row("lifecycle_coverage", "no_first_seen", 0.0, "any"),
        row("high_relevancy_count", F.col("high_relevancy"), None,
            config.DEFAULT_MARKET.high_relevancy, F.lit("info")),
        row("spam_link_count", F.col("spam"), None, 0.0,
            F.when(F.col("spam") > 0, "warn").otherwise("ok")))
    req = required_columns(m)
    failed = req.where(F.col("status") == "fail").select("file_name").distinct()
    counted = m.select("file_name", F.inline(rows))
    volume = company_volume_alerts(exports, sources)
    rest = counted.unionByName(volume).join(F.broadcast(failed), "file_name", "left_anti")
    report = checkpointed(req.unionByName(rest).select(*REPORT_COLUMNS))
    sev = F.create_map(*[F.lit(x) for kv in SEVERITY.items() for x in kv])
    verdict = report.groupBy("file_name").agg(
        F.count_if(F.col("status") == "fail").alias("fails"),
        F.max(sev[F.col("status")]).alias("worst"))
    verdict = verdict.select(
        "file_name", *_row("verdict", F.col("fails"), None, None,
                           F.when(F.col("worst") == 3, "fail").when(F.col("worst") == 2, "warn")
                           .otherwise("ok")))
    return report.unionByName(verdict).select(*REPORT_COLUMNS)


def run_quality_history(report: DataFrame) -> DataFrame:
    """Each check's count and worst status per run date, over all files of that date."""
    sev = F.create_map(*[F.lit(x) for kv in SEVERITY.items() for x in kv])
    names = F.create_map(*[F.lit(x) for kv in SEVERITY.items() for x in kv[::-1]])
    return (report.withColumn("run_date", run_date_of_file("file_name"))
            .groupBy("run_date", "check", "subject")
            .agg(F.count_distinct("file_name").alias("files"), F.sum("n").alias("n"),
                 F.max(sev[F.col("status")]).alias("_worst"))
            .select("run_date", "check", "subject", "files", F.col("n").cast("bigint"),
                    names[F.col("_worst")].alias("worst")))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) of the checks, over the views ``export_rows`` and ``sources``.
# Tests compare each check with its statement; both are built from the same rule lists.
# ---------------------------------------------------------------------------------------------

def _sql_list(words) -> str:
    return ", ".join("'" + w.replace("'", "''") + "'" for w in words)


def _sql_missing(c: str) -> str:
    return (f"({c} IS NULL OR regexp_matches({c}, '^\\s*$') "
            f"OR {c} IN ({_sql_list(config.NULL_TOKENS)}))")


def _sql_contains_any(c: str, words) -> str:
    return "(" + " OR ".join(f"contains({c}, '{w}')" for w in words) + ")"


_SQL_GARBAGE = "coalesce(regexp_matches(title, '" + "|".join(
    config.GARBAGE_TITLE_PATTERNS) + "', 'i'), false)"
_SQL_SPAM = (_sql_contains_any("lower(coalesce(link, ''))", config.SPAM_LINK_WORDS)
             + " AND NOT " + _sql_contains_any("lower(coalesce(title, ''))", config.SPAM_TITLE_ROLES))
_SQL_DECIMAL = "regexp_matches(trim(relevancy), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$')"

FILE_COUNTS_SQL = f"""
SELECT file_name,
       count(*) AS records,
       count(DISTINCT coalesce(company, '')) AS companies,
       count(*) - count(DISTINCT coalesce(link, '')) AS dupes,
       count(*) FILTER (WHERE {_SQL_GARBAGE}) AS garbage,
       count(*) FILTER (WHERE {_sql_missing('location')}) AS no_location,
       count(*) FILTER (WHERE {_sql_missing('posted_date')}) AS no_date,
       count(*) FILTER (WHERE lower(regexp_replace(seniority, '^\\s+|\\s+$', '', 'g')) = 'unknown')
           AS unknown_seniority,
       count(*) FILTER (WHERE {_sql_missing('first_seen')}) AS no_first_seen,
       count(*) FILTER (WHERE {_SQL_DECIMAL} AND TRY_CAST(trim(relevancy) AS DOUBLE) >= 8.5)
           AS high_relevancy,
       count(*) FILTER (WHERE {_SQL_SPAM}) AS spam
FROM export_rows GROUP BY file_name
"""


def _sql_rate_check(check: str, count: str, threshold: float, kind: str) -> str:
    rate = f"CASE WHEN records > 0 THEN round_even(100.0 * {count} / records, 1) ELSE 0.0 END"
    if kind == "fail":
        status = f"CASE WHEN rate > {threshold} THEN 'fail' WHEN n > 0 THEN 'warn' ELSE 'ok' END"
    elif kind == "any":
        status = "CASE WHEN n > 0 THEN 'warn' ELSE 'ok' END"
    else:
        status = f"CASE WHEN rate > {threshold} THEN 'warn' ELSE 'ok' END"
    return f"""
SELECT file_name, '{check}' AS "check", '' AS subject, n, rate AS rate_pct,
       CAST({threshold} AS DOUBLE) AS threshold, {status} AS status
FROM (SELECT file_name, CAST({count} AS BIGINT) AS n, {rate} AS rate FROM ({FILE_COUNTS_SQL}))
"""


def _sql_plain_check(check: str, n: str, threshold: str, status: str) -> str:
    return f"""
SELECT file_name, '{check}' AS "check", '' AS subject, CAST({n} AS BIGINT) AS n,
       CAST(NULL AS DOUBLE) AS rate_pct, CAST({threshold} AS DOUBLE) AS threshold, {status} AS status
FROM ({FILE_COUNTS_SQL})
"""


DATASET_SUMMARY_SQL = f"""
SELECT file_name, 'dataset_summary' AS "check", subject, n, CAST(NULL AS DOUBLE) AS rate_pct,
       CAST(NULL AS DOUBLE) AS threshold, 'info' AS status
FROM (SELECT file_name, 'rows' AS subject, CAST(records AS BIGINT) AS n FROM ({FILE_COUNTS_SQL})
      UNION ALL
      SELECT file_name, 'companies', CAST(companies AS BIGINT) FROM ({FILE_COUNTS_SQL}))
"""

REQUIRED_COLUMNS_SQL = """
WITH missing AS (
""" + "\n    UNION ALL\n".join(
    f"    SELECT file_name, '{c}' AS subject FROM export_rows GROUP BY file_name "
    f"HAVING count({c}) = 0" for c in config.REQUIRED_EXPORT_COLUMNS) + """
)
SELECT file_name, 'required_columns' AS "check", subject, CAST(0 AS BIGINT) AS n,
       CAST(NULL AS DOUBLE) AS rate_pct, CAST(NULL AS DOUBLE) AS threshold, 'fail' AS status
FROM missing
UNION ALL
SELECT DISTINCT file_name, 'required_columns', '', CAST(0 AS BIGINT), CAST(NULL AS DOUBLE),
       CAST(NULL AS DOUBLE), 'ok'
FROM export_rows WHERE file_name NOT IN (SELECT file_name FROM missing)
"""

DUPLICATE_LINK_RATE_SQL = _sql_rate_check("duplicate_link_rate", "dupes",
                                          config.MAX_DUPLICATE_RATE_PCT, "fail")
GARBAGE_TITLE_RATE_SQL = _sql_rate_check("garbage_title_rate", "garbage",
                                         config.MAX_GARBAGE_RATE_PCT, "fail")
LOCATION_COVERAGE_SQL = _sql_rate_check("location_coverage", "no_location",
                                        config.MAX_MISSING_LOCATION_PCT, "warn")
DATE_COVERAGE_SQL = _sql_rate_check("date_coverage", "no_date", config.MAX_MISSING_DATE_PCT, "warn")
SENIORITY_COVERAGE_SQL = _sql_rate_check("seniority_coverage", "unknown_seniority",
                                         config.MAX_UNKNOWN_SENIORITY_PCT, "warn")
LIFECYCLE_COVERAGE_SQL = _sql_rate_check("lifecycle_coverage", "no_first_seen", 0.0, "any")
HIGH_RELEVANCY_COUNT_SQL = _sql_plain_check("high_relevancy_count", "high_relevancy",
                                            str(config.DEFAULT_MARKET.high_relevancy), "'info'")
SPAM_LINK_COUNT_SQL = _sql_plain_check("spam_link_count", "spam", "0.0",
                                       "CASE WHEN spam > 0 THEN 'warn' ELSE 'ok' END")

COMPANY_VOLUME_ALERTS_SQL = f"""
WITH counted AS (
    SELECT file_name, coalesce(company, '') AS company, count(*) AS n
    FROM export_rows GROUP BY file_name, coalesce(company, '')
), over AS (
    SELECT c.file_name, c.company, c.n, coalesce(s.validation_cap, {config.DEFAULT_COMPANY_CAP}) AS cap
    FROM counted c LEFT JOIN sources s ON s.company = c.company
    WHERE c.n > coalesce(s.validation_cap, {config.DEFAULT_COMPANY_CAP})
)
SELECT file_name, 'company_volume_alerts' AS "check", company AS subject, CAST(n AS BIGINT) AS n,
       CAST(NULL AS DOUBLE) AS rate_pct, CAST(cap AS DOUBLE) AS threshold, 'warn' AS status
FROM over
UNION ALL
SELECT DISTINCT file_name, 'company_volume_alerts', '', CAST(0 AS BIGINT), CAST(NULL AS DOUBLE),
       CAST(NULL AS DOUBLE), 'ok'
FROM export_rows WHERE file_name NOT IN (SELECT file_name FROM over)
"""

TOP_COMPANIES_SQL = f"""
SELECT file_name, CAST(rank AS INTEGER) AS rank, company, n, n > {config.TOP_COMPANY_FLAG} AS over_240
FROM (SELECT file_name, company, n,
             row_number() OVER (PARTITION BY file_name ORDER BY n DESC, company) AS rank
      FROM (SELECT file_name, coalesce(company, '') AS company, count(*) AS n
            FROM export_rows GROUP BY file_name, coalesce(company, '')))
WHERE rank <= {config.TOP_COMPANIES}
"""

GARBAGE_TITLE_SAMPLE_SQL = f"""
SELECT file_name, CAST(sample_no AS INTEGER) AS sample_no, line_no, company, title
FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS sample_no
      FROM export_rows WHERE {_SQL_GARBAGE})
WHERE sample_no <= {config.GARBAGE_SAMPLE_SIZE}
"""

VALIDATE_SQL = f"""
WITH req AS (SELECT * FROM ({REQUIRED_COLUMNS_SQL})),
failed AS (SELECT DISTINCT file_name FROM req WHERE status = 'fail'),
counted AS (
    SELECT * FROM ({DATASET_SUMMARY_SQL})
    UNION ALL SELECT * FROM ({DUPLICATE_LINK_RATE_SQL})
    UNION ALL SELECT * FROM ({GARBAGE_TITLE_RATE_SQL})
    UNION ALL SELECT * FROM ({LOCATION_COVERAGE_SQL})
    UNION ALL SELECT * FROM ({DATE_COVERAGE_SQL})
    UNION ALL SELECT * FROM ({SENIORITY_COVERAGE_SQL})
    UNION ALL SELECT * FROM ({LIFECYCLE_COVERAGE_SQL})
    UNION ALL SELECT * FROM ({HIGH_RELEVANCY_COUNT_SQL})
    UNION ALL SELECT * FROM ({SPAM_LINK_COUNT_SQL})
    UNION ALL SELECT * FROM ({COMPANY_VOLUME_ALERTS_SQL})
),
report AS (
    SELECT * FROM req
    UNION ALL
    SELECT * FROM counted WHERE file_name NOT IN (SELECT file_name FROM failed)
)
SELECT * FROM report
UNION ALL
SELECT file_name, 'verdict', '', CAST(count(*) FILTER (WHERE status = 'fail') AS BIGINT),
       CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE),
       CASE WHEN bool_or(status = 'fail') THEN 'fail' WHEN bool_or(status = 'warn') THEN 'warn'
            ELSE 'ok' END
FROM report GROUP BY file_name
"""

RUN_QUALITY_HISTORY_SQL = f"""
SELECT CAST(regexp_extract(file_name, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE) AS run_date,
       "check", subject, count(DISTINCT file_name) AS files, CAST(sum(n) AS BIGINT) AS n,
       CASE max(CASE status WHEN 'fail' THEN 3 WHEN 'warn' THEN 2 WHEN 'info' THEN 1 ELSE 0 END)
            WHEN 3 THEN 'fail' WHEN 2 THEN 'warn' WHEN 1 THEN 'info' ELSE 'ok' END AS worst
FROM ({VALIDATE_SQL})
GROUP BY ALL
"""

REFERENCE_SQL = {
    "dataset_summary": DATASET_SUMMARY_SQL,
    "required_columns": REQUIRED_COLUMNS_SQL,
    "duplicate_link_rate": DUPLICATE_LINK_RATE_SQL,
    "garbage_title_rate": GARBAGE_TITLE_RATE_SQL,
    "location_coverage": LOCATION_COVERAGE_SQL,
    "date_coverage": DATE_COVERAGE_SQL,
    "seniority_coverage": SENIORITY_COVERAGE_SQL,
    "lifecycle_coverage": LIFECYCLE_COVERAGE_SQL,
    "high_relevancy_count": HIGH_RELEVANCY_COUNT_SQL,
    "spam_link_count": SPAM_LINK_COUNT_SQL,
    "company_volume_alerts": COMPANY_VOLUME_ALERTS_SQL,
    "top_companies": TOP_COMPANIES_SQL,
    "garbage_title_sample": GARBAGE_TITLE_SAMPLE_SQL,
    "validate": VALIDATE_SQL,
    "run_quality_history": RUN_QUALITY_HISTORY_SQL,
}
