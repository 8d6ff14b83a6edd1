"""Adding runs to a stored lifecycle table with one ``run_date`` partition for each run.

The table itself is the state: a run in date order needs only the partition of the run before it, so its cost
does not grow with the history. A run that comes late also needs the keys of the runs after it.
"""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobintel.operators.lifecycle import carry_first_seen
from jobintel.sources.tables import checkpointed


def stored_runs(table: DataFrame) -> list[date]:
    """The run dates of a table partitioned by ``run_date``, in order, from its file names alone."""
    found = {match[1] for name in table.inputFiles() if (match := re.search(r"/run_date=([0-9-]{10})/", name))}
    return sorted(map(date.fromisoformat, found))


def rows_to_write(fresh: DataFrame, dates: list[date], stored: DataFrame) -> DataFrame:
    """The finished rows of every run that changes when the runs ``dates`` join ``stored`` or replace runs there.

    ``fresh`` holds their deduplicated postings without lifecycle dates. Of stored runs after the first of them,
    only narrow keys are read, and only runs in which a first-seen date changes are returned as well.
    """
    others = [run for run in stored_runs(stored) if run not in dates]
    before = [run for run in others if run < min(dates)]
    after = [run for run in others if run > min(dates)]
    seed = stored.where(F.col("run_date") == before[-1]) if before else None
    if not after:
        return carry_first_seen(fresh, seed)
    fresh, later = checkpointed(fresh), stored.where(F.col("run_date").isin(after))
    keys = ["run_date", "url_key", "posted_date"]
    carried = checkpointed(carry_first_seen(fresh.select(*keys).unionByName(later.select(*keys)), seed)
                           .drop("posted_date"))
    moved = [row["run_date"] for row in later.select("run_date", "url_key", "first_seen").alias("old").join(
        carried.alias("new"), ["run_date", "url_key"]).where("old.first_seen <> new.first_seen")
        .select("run_date").distinct().collect()]
    corrected = later.where(F.col("run_date").isin(moved)).select(*fresh.columns)
    return fresh.unionByName(corrected).join(carried, ["run_date", "url_key"])
