"""What companies begin to ask for: skills new to a company, and terms new to all postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobintel import config
from jobintel.functions.classify import skills
from jobintel.operators.lifecycle import company_display, company_key

# Letters, marks and digits of any script, and the signs in names such as C++, C#, Node.js and scikit-learn.
TERM_RE = r"[\p{L}\p{M}\p{Nd}+#.\-]+"
RECENT_RUNS = 8


def skill_adoption(snapshot: DataFrame) -> DataFrame:
    """When each company first and last asked for each canonical skill.

    ``snapshot`` has one row per run and posting. ``runs_before`` and ``runs_after`` count the company's own
    runs before the first and after the last one with the skill; runs in which it has no posting don't count.
    """
    rows = snapshot.withColumn("ckey", company_key()).where(F.col("ckey") != "")
    by_date = Window.partitionBy("ckey").orderBy("run_date")
    runs = rows.select("ckey", "run_date").distinct().select(
        "ckey", "run_date", (F.row_number().over(by_date) - 1).cast("long").alias("runs_before"),
        (F.row_number().over(Window.partitionBy("ckey").orderBy(F.desc("run_date"))) - 1).cast("long").alias("runs_after"))
    asked = (rows.select("ckey", "run_date", "url_key", F.explode(skills("title", "description")).alias("skill"))
             .groupBy("ckey", "skill").agg(
                 F.min("run_date").alias("first_run"), F.max("run_date").alias("last_run"),
                 F.count_distinct("run_date").alias("runs"), F.count_distinct("url_key").alias("postings")))
    return (asked.join(company_display(rows, []), "ckey")
            .join(runs.select("ckey", F.col("run_date").alias("first_run"), "runs_before"), ["ckey", "first_run"])
            .join(runs.select("ckey", F.col("run_date").alias("last_run"), "runs_after"), ["ckey", "last_run"])
            .select("company", "skill", "first_run", "last_run", "runs", "postings", "runs_before", "runs_after"))


def rising_terms(records: DataFrame, recent_runs: int = RECENT_RUNS) -> DataFrame:
    """Terms that a larger share of recent postings uses than of earlier ones, with the z-score of the rise.

    Each posting counts once, with the text of its first run; it is recent if that run is among the last
    ``recent_runs``. Known aliases of skills and terms without a letter are left out. Without recent or
    without earlier postings there is nothing to compare, and no row.
    """
    records = records.where(F.col("url_key").isNotNull() & F.col("run_date").isNotNull())
    dates = [row["run_date"] for row in records.select("run_date").distinct().orderBy(F.desc("run_date"))
             .limit(recent_runs).collect()]
    recent = F.col("run_date") >= F.lit(min(dates, default=None))
    n, m = records.groupBy("url_key").agg(F.min("run_date").alias("run_date")).agg(
        F.count_if(recent), F.count_if(~recent)).first()
    first = F.min(F.struct("run_date", F.col("posted_date").isNull(), "file_name", "line_no", "title", "description"))
    text = F.concat_ws(" ", "first.title", "first.description")
    found = F.transform(F.regexp_extract_all(F.lower(text), F.lit(TERM_RE), F.lit(0)), lambda term: F.btrim(term, F.lit(".-")))
    terms = (records.groupBy("url_key").agg(first.alias("first"))
             .select("first.run_date", F.explode(F.array_distinct(found)).alias("term"))
             .where(F.col("term").rlike(r"\p{L}") & ~F.col("term").isin(list(config.SKILL_ALIASES)))
             .groupBy("term").agg(F.count_if(recent).alias("recent_postings"), F.count_if(~recent).alias("earlier_postings")))
    if not n or not m:
        terms = terms.limit(0)
    share = (F.col("recent_postings") + F.col("earlier_postings")) / F.lit(float(n + m))
    spread = F.sqrt(share * (1 - share) * F.lit(1 / max(n, 1) + 1 / max(m, 1)))
    rise = F.col("recent_share") - F.col("earlier_share")
    return (terms.withColumns({"recent_share": F.col("recent_postings") / F.lit(float(max(n, 1))),
                               "earlier_share": F.col("earlier_postings") / F.lit(float(max(m, 1)))})
            .where(rise > 0).withColumn("z", rise / spread)
            .select("term", "recent_postings", "earlier_postings", "recent_share", "earlier_share", "z"))
