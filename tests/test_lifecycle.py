"""Lifecycle jobs against a brute-force version that walks the runs one by one in Python.

The odd tables carry blank keys, repeated links, undated rows and keys that skip a run.
"""

from __future__ import annotations

import datetime as dt

import pytest

from jobintel import jobs


@pytest.fixture(scope="module")
def records(spark, odd_dir):
    return jobs.snapshot_records(spark, odd_dir).toPandas()


def _brute_backfill(records):
    rec = records[records["url_key"].notna()].copy()
    rec["undated"] = rec["posted_date"].isna()
    out, prev = {}, {}
    for run in sorted(rec["run_date"].unique()):
        rows = rec[rec["run_date"] == run]
        cur = {}
        for key, grp in rows.groupby("url_key"):
            win = grp.sort_values(["undated", "file_name", "line_no"]).iloc[0]
            first = grp.sort_values(["file_name", "line_no"]).iloc[0]
            first_seen = prev.get(key, run)
            age = None if win["posted_date"] is None or win["posted_date"] != win["posted_date"] \
                else (run - win["posted_date"]).days
            cur[key] = first_seen
            out[(run, key)] = dict(company=win["company"], title=win["title"], link=win["link"],
                                   posted_date=win["posted_date"], age_days=age,
                                   first_seen=first_seen, last_seen=run,
                                   first=(first["file_name"], first["line_no"]))
        prev = cur
    return out


@pytest.fixture(scope="module")
def brute(records):
    return _brute_backfill(records)


def _none(v):
    return None if v is None or v != v else v


def test_snapshot_backfill_matches_brute_force(spark, odd_dir, brute):
    got = jobs.snapshot_backfill(spark, odd_dir).collect()
    assert len(got) == len(brute)
    for r in got:
        want = brute[(r["run_date"], r["url_key"])]
        for c in ["company", "title", "link", "posted_date", "age_days", "first_seen", "last_seen"]:
            assert _none(r[c]) == _none(want[c]), (r["run_date"], r["url_key"], c)


def test_snapshot_backfill_carries_streaks(brute):
    # At least one key must have carried its first-seen date over an earlier run.
    assert any(v["first_seen"] < k[0] for k, v in brute.items())


def test_snapshot_order_matches_brute_force(spark, odd_dir, brute):
    got = jobs.snapshot_order(spark, odd_dir).collect()
    by_run = {}
    for (run, key), v in brute.items():
        by_run.setdefault(run, []).append(((v["company"] or "").lower(), (v["title"] or "").lower(),
                                           v["first"], key))
    want = {}
    for run, rows in by_run.items():
        for i, row in enumerate(sorted(rows), start=1):
            want[(run, i)] = row[3]
    assert {(r["run_date"], r["row_no"]): r["url_key"] for r in got} == want


def test_new_and_removed_matches_brute_force(spark, odd_dir, brute):
    runs = sorted({k[0] for k in brute})
    keys = {run: {k[1] for k in brute if k[0] == run} for run in runs}
    want = set()
    for prev, cur in zip(runs, runs[1:]):
        want |= {(cur, k, "new") for k in keys[cur] - keys[prev]}
        want |= {(cur, k, "removed") for k in keys[prev] - keys[cur]}
    got = jobs.new_and_removed_postings(spark, odd_dir).collect()
    assert {(r["run_date"], r["url_key"], r["change"]) for r in got} == want
    for r in got:
        src = r["run_date"] if r["change"] == "new" else runs[runs.index(r["run_date"]) - 1]
        assert r["title"] == brute[(src, r["url_key"])]["title"]


def test_posting_lifetimes_matches_brute_force(spark, odd_dir, brute):
    latest = max(k[0] for k in brute)
    spells = {}
    for (run, key), v in brute.items():
        s = spells.setdefault((key, v["first_seen"]), {"last": run, "start": run, "company": v["company"]})
        if run > s["last"]:
            s["last"] = run
        if run < s["start"]:
            s["start"], s["company"] = run, v["company"]
    per = {}
    for (key, first_seen), s in spells.items():
        ckey = (s["company"] or "").strip().lower()
        per.setdefault(ckey, []).append(((s["last"] - first_seen).days, s["last"] == latest))
    got = {r["company"].strip().lower(): r for r in jobs.posting_lifetimes(spark, odd_dir).collect()}
    assert set(got) == set(per)
    for ckey, rows in per.items():
        closed = sorted(d for d, is_open in rows if not is_open)
        r = got[ckey]
        assert r["spells"] == len(rows) and r["closed_spells"] == len(closed)
        if closed:
            assert r["median_days"] == closed[(len(closed) - 1) // 2]
            assert r["mean_days"] == pytest.approx(round(sum(closed) / len(closed), 2))
        else:
            assert r["median_days"] is None and r["mean_days"] is None


def test_first_seen_carry_reads_stored_previous_snapshot(spark, odd_dir, records):
    got = {(r["run_date"], r["url_key"]): r["first_seen"]
           for r in jobs.first_seen_carry(spark, odd_dir).collect()}
    runs = sorted(records["run_date"].unique())
    stored = records[records["url_key"].notna() & records["first_seen"].notna()]
    for (run, key), first_seen in got.items():
        i = runs.index(run)
        if i == 0:
            assert first_seen == run
            continue
        prev = stored[(stored["run_date"] == runs[i - 1]) & (stored["url_key"] == key)]
        want = min(prev["first_seen"]) if len(prev) else run
        assert first_seen == want


def test_canonical_dedup_one_row_per_key(spark, odd_dir, brute):
    got = jobs.canonical_dedup(spark, odd_dir).collect()
    assert len(got) == len(brute)
    for r in got:
        assert (r["first_file"], r["first_line"]) == brute[(r["run_date"], r["url_key"])]["first"]
    assert all(isinstance(r["run_date"], dt.date) for r in got)


def test_row_numbers_split_a_hot_group_and_match_a_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from jobintel.operators.lifecycle import row_numbers

    # One group holds nine tenths of the rows, so it spans several range partitions.
    df = spark.range(5000).select(F.when(F.col("id") % 10 == 0, F.col("id") % 7).otherwise(99)
                                  .alias("g"), (F.col("id") * 7919 % 5003).alias("k"))
    got = {(r["g"], r["k"]): r["row_no"] for r in row_numbers(df, "g", ["k"]).collect()}
    w = Window.partitionBy("g").orderBy("k")
    want = {(r["g"], r["k"]): r["n"] for r in df.withColumn("n", F.row_number().over(w)).collect()}
    assert got == want
