"""Reference SQL of the jobs whose results plain SQL can state, keyed by job name.

Each statement reads the input tables as views named after them (``snapshot_rows``,
``export_rows``, ``sources``, ...) and returns the job's columns. The statements are defined
beside the operators they check; this module only gathers them.
"""

from __future__ import annotations


def oracle_queries() -> dict[str, str]:
    from jobintel.functions import classify, text, urls
    from jobintel.operators import captures, feeds, lifecycle, quality
    from jobintel.sources import snapshots

    out: dict[str, str] = {}
    for module in (classify, text, urls, snapshots, lifecycle, quality, captures, feeds):
        out.update(getattr(module, "REFERENCE_SQL", {}))
    return out
