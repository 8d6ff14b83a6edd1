"""Comparing two harvests of the same runs, posting by posting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobintel.functions.text import collapse_ws

COMPARED = ["company", "title", "location", "posted_date", "description"]


def _comparable(side: str, name: str) -> Column:
    """A value as it is compared: white space and blanks don't count, nor the case of a company."""
    value = F.col(f"{side}.{name}")
    if name == "posted_date":
        return value
    text = F.nullif(collapse_ws(value), F.lit(""))
    return F.lower(text) if name == "company" else text


def harvest_parity(new: DataFrame, old: DataFrame) -> DataFrame:
    """One row per posting of either side, for the runs that both sides have.

    ``status`` is same, changed, only_new or only_old; ``differs`` names the columns that changed. Both sides
    have one row per ``run_date`` and ``url_key``.
    """
    both = F.broadcast(new.select("run_date").distinct().join(old.select("run_date").distinct(), "run_date"))
    columns = ["run_date", "url_key", *COMPARED]
    new, old = (rows.select(*columns, F.lit(True).alias("present")).join(both, "run_date") for rows in (new, old))
    pairs = new.alias("new").join(old.alias("old"), ["run_date", "url_key"], "full")
    no_names = F.array().cast("array<string>")
    differs = F.array_compact(F.array(*[
        F.when(~_comparable("new", name).eqNullSafe(_comparable("old", name)), name) for name in COMPARED]))
    in_new, in_old = F.col("new.present").isNotNull(), F.col("old.present").isNotNull()
    rows = pairs.select("run_date", "url_key",
                        F.when(in_new, F.col("new.company")).otherwise(F.col("old.company")).alias("company"),
                        F.when(~in_old, "only_new").when(~in_new, "only_old").alias("missing"),
                        F.when(in_new & in_old, differs).otherwise(no_names).alias("differs"))
    status = F.coalesce("missing", F.when(F.size("differs") > 0, "changed").otherwise("same"))
    return rows.select("run_date", "url_key", "company", status.alias("status"), "differs")
