"""Posting lifecycle: one row per canonical URL and run, with first- and last-seen dates.

A key's first-seen date is carried from run to run while it stays listed and starts again when
it is absent from a run. Carrying it is a gaps-and-islands problem over each key's runs, so it
is computed for every run at once with windows partitioned by ``url_key`` (a key has at most one
row per run) instead of a loop over runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobintel.functions.classify import round_to
from jobintel.functions.text import pystrip

PAYLOAD = ["company", "title", "link", "location", "posted_date", "description"]


def canonical_dedup(records: DataFrame, payload: list[str] = PAYLOAD) -> DataFrame:
    """One row per (run_date, url_key): the first dated record by (file_name, line_no), else the
    first record. Records without a key are dropped.

    The winner is chosen with ``min`` over a struct, which aggregates map-side before the
    shuffle, so a key shared by a large share of a run's records does not gather in one task.
    ``first_file``/``first_line`` give the key's first position, used to order the snapshot.
    """
    keep = [c for c in payload if c in records.columns]
    winner = F.min(F.struct(F.col("posted_date").isNull().alias("undated"),
                            "file_name", "line_no", *keep)).alias("w")
    first = F.min(F.struct("file_name", "line_no")).alias("f")
    return (records.where(F.col("url_key").isNotNull())
            .groupBy("run_date", "url_key").agg(winner, first)
            .select("run_date", "url_key", "w.file_name", "w.line_no",
                    *[F.col("w." + c).alias(c) for c in keep],
                    F.col("f.file_name").alias("first_file"), F.col("f.line_no").alias("first_line")))


def _run_index(runs: DataFrame) -> DataFrame:
    """Dense index of run dates. The input is one row per run date, a few thousand at most."""
    return runs.select("run_date", F.dense_rank().over(Window.orderBy("run_date")).alias("run_idx"))


def carry_first_seen(snapshot: DataFrame, seed: DataFrame | None = None) -> DataFrame:
    """Add first_seen, last_seen and age_days to deduplicated rows of any number of runs.

    first_seen is the run date that starts the key's current streak of consecutive runs (runs
    counted among those that have rows). ``seed`` optionally gives an earlier run's finished
    rows (run_date, url_key, first_seen): a streak that continues from it keeps its date.
    """
    rows = snapshot.withColumn("_seed_first", F.lit(None).cast("date"))
    if seed is not None:
        seed_rows = seed.select("run_date", "url_key", F.col("first_seen").alias("_seed_first"))
        rows = rows.unionByName(seed_rows, allowMissingColumns=True)
    runs = _run_index(rows.select("run_date").distinct())
    rows = rows.join(F.broadcast(runs), "run_date")
    by_key = Window.partitionBy("url_key").orderBy("run_idx")
    rows = rows.withColumn("_island", F.col("run_idx") - F.row_number().over(by_key))
    island = Window.partitionBy("url_key", "_island").orderBy("run_idx")
    start = F.coalesce(F.col("_seed_first"), F.col("run_date"))
    rows = rows.withColumn("first_seen", F.first(start).over(island))
    out = rows.where(F.col("_seed_first").isNull()) if seed is not None else rows
    return (out.drop("_seed_first", "_island", "run_idx")
            .withColumn("last_seen", F.col("run_date"))
            .withColumn("age_days", F.datediff("run_date", "posted_date")))


def backfill(records: DataFrame, seed: DataFrame | None = None) -> DataFrame:
    """Rebuild every run's lifecycle from typed records that carry ``url_key``."""
    return carry_first_seen(canonical_dedup(records), seed)


BACKFILL_COLUMNS = ["run_date", "url_key", "company", "title", "link", "posted_date", "age_days",
                    "first_seen", "last_seen"]


def first_seen_from_stored(snapshot: DataFrame, stored: DataFrame) -> DataFrame:
    """first_seen of each deduplicated row from the stored snapshot of the closest earlier run.

    Stored rows with a blank key or an invalid first_seen are ignored; for a key repeated there
    the earliest first_seen is used. Without one, first_seen is the run date.
    """
    runs = stored.select("run_date").distinct()
    w = Window.orderBy("run_date")
    prev_of = runs.select(F.col("run_date"), F.lag("run_date").over(w).alias("prev_run"))
    prev = (stored.where(F.col("url_key").isNotNull() & F.col("first_seen").isNotNull())
            .groupBy(F.col("run_date").alias("prev_run"), "url_key")
            .agg(F.min("first_seen").alias("prev_first_seen")))
    out = (snapshot.join(F.broadcast(prev_of), "run_date", "left")
           .join(prev, ["prev_run", "url_key"], "left"))
    return out.select("run_date", "url_key",
                      F.coalesce("prev_first_seen", "run_date").alias("first_seen"),
                      F.col("run_date").alias("last_seen"))


_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's index in its partition here


def row_numbers(df: DataFrame, group: str, order: list, name: str = "row_no") -> DataFrame:
    """``df`` with ``name`` numbering rows from 1 within each ``group`` value in ``order``.

    Unlike a window partitioned by ``group``, a large group never sits in one task: rows are
    range-partitioned on (group, order) and sorted within partitions, so a group spans as many
    tasks as its size needs. Each row's index inside its partition comes from
    ``monotonically_increasing_id``; per (partition, group) first index and count form a small
    table whose prefix sums give each partition's offset within the group. ``order`` must be a
    total order inside a group. The numbered rows are checkpointed so both branches read the
    same ids even when a task is recomputed.
    """
    from jobintel.sources.tables import checkpointed

    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(group), *[F.col(c) if isinstance(c, str) else c for c in order]]
    ranged = (df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
              .withColumn("_id", F.monotonically_increasing_id()))
    ranged = checkpointed(ranged.withColumns({
        "_pid": F.shiftright("_id", _LOCAL_BITS),
        "_idx": F.col("_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))}).drop("_id"))
    counts = ranged.groupBy(group, "_pid").agg(F.min("_idx").alias("_first"),
                                               F.count("*").alias("_n"))
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    out = ranged.join(F.broadcast(counts.select(group, "_pid", "_first", "_offset")),
                      [group, "_pid"])
    return out.withColumn(name, (F.col("_offset") + F.col("_idx") - F.col("_first") + 1).cast("int")) \
        .drop("_pid", "_idx", "_first", "_offset")


def snapshot_order(snapshot: DataFrame) -> DataFrame:
    """Number each run's rows by lower-cased company, lower-cased title, then first position.

    Only the sort keys are numbered; the caller joins the number back.
    """
    keys = snapshot.select("run_date", "url_key",
                           F.lower(F.coalesce("company", F.lit(""))).alias("_company"),
                           F.lower(F.coalesce("title", F.lit(""))).alias("_title"),
                           "first_file", "first_line")
    numbered = row_numbers(keys, "run_date", ["_company", "_title", "first_file", "first_line",
                                              "url_key"])
    return numbered.select("run_date", "url_key", "row_no")


def new_and_removed(snapshot: DataFrame) -> DataFrame:
    """Keys that appeared in, or disappeared from, each run since the closest earlier run.

    Each run is paired with its predecessor through a small table of run dates, so the earliest
    run (which has none) yields no rows.
    """
    runs = snapshot.select("run_date").distinct()
    w = Window.orderBy("run_date")
    pairs = F.broadcast(runs.select(F.lag("run_date").over(w).alias("prev_run"),
                                    F.col("run_date").alias("next_run"))
                        .where(F.col("prev_run").isNotNull()))
    cur = (snapshot.join(pairs, F.col("run_date") == F.col("next_run"))
           .select("run_date", "url_key", "company", "title", F.lit(True).alias("_now")))
    prev = (snapshot.join(pairs, F.col("run_date") == F.col("prev_run"))
            .select(F.col("next_run").alias("run_date"), "url_key",
                    F.col("company").alias("p_company"), F.col("title").alias("p_title"),
                    F.lit(True).alias("_before")))
    j = (cur.join(prev, ["run_date", "url_key"], "full_outer")
         .where(F.col("_now").isNull() | F.col("_before").isNull()))
    is_new = F.col("_now").isNotNull()
    return j.select("run_date", "url_key",
                    F.when(is_new, F.lit("new")).otherwise(F.lit("removed")).alias("change"),
                    F.when(is_new, F.col("company")).otherwise(F.col("p_company")).alias("company"),
                    F.when(is_new, F.col("title")).otherwise(F.col("p_title")).alias("title"))


def company_key(c="company"):
    """Grouping key of a company: trimmed and lower-cased, blank as ''."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(pystrip(F.coalesce(col, F.lit(""))))


def company_display(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Most frequent trimmed spelling per ``keys`` + company key, ties by code point order."""
    counted = (rows.select(*keys, company_key().alias("ckey"),
                           pystrip(F.coalesce("company", F.lit(""))).alias("spelling"))
               .groupBy(*keys, "ckey", "spelling").count())
    best = F.min(F.struct((-F.col("count")).alias("neg"), "spelling")).alias("b")
    return counted.groupBy(*keys, "ckey").agg(best).select(*keys, "ckey",
                                                            F.col("b.spelling").alias("company"))


def posting_lifetimes(snapshot: DataFrame) -> DataFrame:
    """Per company: spells (maximal runs of a key with one first_seen), closed spells, and the
    lower median and mean length in days of closed spells.

    The median comes from a histogram of lengths per company, so no company's spells are ever
    gathered into one list.
    """
    latest = snapshot.agg(F.max("run_date")).first()[0]
    spells = (snapshot.withColumn("ckey", company_key())
              .groupBy("url_key", "first_seen")
              .agg(F.max("run_date").alias("last_run"),
                   F.min(F.struct("run_date", "ckey")).alias("start"))
              .select("url_key", "first_seen", F.col("start.ckey").alias("ckey"),
                      F.datediff("last_run", "first_seen").alias("days"),
                      (F.col("last_run") == F.lit(latest)).alias("open")))
    totals = spells.groupBy("ckey").agg(
        F.count("*").alias("spells"),
        F.count_if(~F.col("open")).alias("closed_spells"),
        F.avg(F.when(~F.col("open"), F.col("days"))).alias("mean"))
    hist = spells.where(~F.col("open")).groupBy("ckey", "days").count()
    w = Window.partitionBy("ckey").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("cum", F.sum("count").over(w))
    medians = (hist.join(totals.select("ckey", "closed_spells"), "ckey")
               .where(F.col("cum") >= F.floor((F.col("closed_spells") + 1) / 2))
               .groupBy("ckey").agg(F.min("days").alias("median_days")))
    names = company_display(snapshot.withColumn("_one", F.lit(1)), ["_one"]).drop("_one")
    return (totals.join(medians, "ckey", "left").join(names, "ckey", "left")
            .select(F.coalesce("company", F.lit("")).alias("company"), "spells", "closed_spells",
                    F.col("median_days").cast("int").alias("median_days"),
                    round_to("mean", 2).alias("mean_days")))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the view ``snapshot_rows``; tests compare the jobs with it.
# ---------------------------------------------------------------------------------------------

def _reference_sql() -> dict:
    from jobintel.functions.urls import url_key_sql
    from jobintel.sources.snapshots import SNAPSHOT_CSV_IMPORT_SQL

    records = f"SELECT *, {url_key_sql('link')} AS url_key FROM ({SNAPSHOT_CSV_IMPORT_SQL})"
    winners = f"""
        SELECT * FROM ({records}) WHERE url_key IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY run_date, url_key
                                   ORDER BY posted_date IS NULL, file_name, line_no) = 1"""
    firsts = f"""
        SELECT run_date, url_key, file_name AS first_file, line_no AS first_line
        FROM ({records}) WHERE url_key IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY run_date, url_key ORDER BY file_name, line_no) = 1"""
    dedup = f"SELECT * FROM ({winners}) w JOIN ({firsts}) f USING (run_date, url_key)"
    backfill = f"""
        WITH d AS ({dedup}),
        runs AS (SELECT run_date, dense_rank() OVER (ORDER BY run_date) AS run_idx
                 FROM (SELECT DISTINCT run_date FROM d)),
        islands AS (SELECT d.*, r.run_idx,
                           r.run_idx - row_number() OVER (PARTITION BY url_key ORDER BY r.run_idx) AS island
                    FROM d JOIN runs r USING (run_date))
        SELECT * EXCLUDE (first_seen, last_seen, age_days),
               min(run_date) OVER (PARTITION BY url_key, island) AS first_seen,
               run_date AS last_seen, CAST(run_date - posted_date AS INTEGER) AS age_days2
        FROM islands"""
    canonical_dedup = f"""
        SELECT run_date, url_key, file_name, line_no, first_file, first_line FROM ({dedup})"""
    snapshot_backfill = f"""
        SELECT run_date, url_key, company, title, link, posted_date, age_days2 AS age_days,
               first_seen, last_seen FROM ({backfill})"""
    snapshot_order = f"""
        SELECT run_date, CAST(row_number() OVER (
                   PARTITION BY run_date ORDER BY lower(coalesce(company, '')),
                   lower(coalesce(title, '')), first_file, first_line) AS INTEGER) AS row_no, url_key
        FROM ({backfill})"""
    first_seen_carry = f"""
        WITH rec AS ({records}),
        runs AS (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS prev_run
                 FROM (SELECT DISTINCT run_date FROM rec)),
        prev AS (SELECT run_date AS prev_run, url_key, min(first_seen) AS prev_first
                 FROM rec WHERE url_key IS NOT NULL AND first_seen IS NOT NULL GROUP BY ALL)
        SELECT d.run_date, d.url_key, coalesce(p.prev_first, d.run_date) AS first_seen,
               d.run_date AS last_seen
        FROM ({dedup}) d JOIN runs r USING (run_date)
        LEFT JOIN prev p ON p.prev_run = r.prev_run AND p.url_key = d.url_key"""
    new_and_removed = f"""
        WITH b AS ({backfill}),
        pairs AS (SELECT lag(run_date) OVER (ORDER BY run_date) AS prev_run, run_date AS next_run
                  FROM (SELECT DISTINCT run_date FROM b))
        SELECT p.next_run AS run_date, cur.url_key, 'new' AS change, cur.company, cur.title
        FROM pairs p JOIN b cur ON cur.run_date = p.next_run
        WHERE p.prev_run IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM b o WHERE o.run_date = p.prev_run AND o.url_key = cur.url_key)
        UNION ALL
        SELECT p.next_run, old.url_key, 'removed', old.company, old.title
        FROM pairs p JOIN b old ON old.run_date = p.prev_run
        WHERE NOT EXISTS (
            SELECT 1 FROM b c WHERE c.run_date = p.next_run AND c.url_key = old.url_key)"""
    return {"canonical_dedup": canonical_dedup, "snapshot_backfill": snapshot_backfill,
            "snapshot_order": snapshot_order, "first_seen_carry": first_seen_carry,
            "new_and_removed_postings": new_and_removed}


REFERENCE_SQL = _reference_sql()
