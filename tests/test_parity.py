"""Comparing harvests, and details taken from earlier runs, on made-up postings."""

from __future__ import annotations

from datetime import date, datetime

from jobintel.operators import details, parity

RUNS = [date(2026, 1, 5), date(2026, 1, 12), date(2026, 1, 19)]


def test_harvests_compare_posting_by_posting(spark):
    columns = "run_date date, url_key string, company string, title string, location string, posted_date date, description string"
    new = spark.createDataFrame([
        (RUNS[0], "same", "ACME", "Data  Engineer\n", " ", None, "a\tb"), (RUNS[0], "new", "N", "T", None, None, None),
        (RUNS[0], "moved", "Acme", "dev", "Oslo", RUNS[0], ""), (RUNS[1], "one side", "N", "T", None, None, None)], columns)
    old = spark.createDataFrame([
        (RUNS[0], "same", " acme", "Data Engineer", None, None, "a b"), (RUNS[0], "old", "O", "T", None, None, None),
        (RUNS[0], "moved", "Bolt", "Dev", None, None, None), (RUNS[2], "one side", "N", "T", None, None, None)], columns)
    found = {row["url_key"]: (row["company"], row["status"], row["differs"]) for row in parity.harvest_parity(new, old).collect()}
    assert found == {"same": ("ACME", "same", []), "new": ("N", "only_new", []), "old": ("O", "only_old", []),
                     "moved": ("Acme", "changed", ["company", "title", "location", "posted_date"])}
    swapped = {row["url_key"]: row["status"] for row in parity.harvest_parity(old, new).collect()}
    assert swapped == {"same": "same", "new": "only_old", "old": "only_new", "moved": "changed"}


def test_blank_details_come_from_the_latest_earlier_page(spark):
    def page(number, run, link="u", company="A", hour=1, place=None, ld_place=None, day=None, ld_day=None, text=None):
        return number, RUNS[run], company, link, datetime(2026, 2, 1, hour), place, ld_place, day, ld_day, text
    pages = spark.createDataFrame([
        page(1, 0, place="Oslo", day=RUNS[0], text="old"), page(2, 0, ld_place="Bergen", text=" ", hour=2),
        page(3, 1, ld_day=RUNS[1], day=RUNS[0], text=""), page(4, 2, place="Rome", text="later"),
        page(5, 0, company="B", place="Paris")],
        "capture_id long, run_date date, company string, link string, fetched_at timestamp, page_location string, "
        "jsonld_location string, page_date date, jsonld_date date, description string")
    rows = spark.createDataFrame([
        (10, 0, RUNS[2], "A", "u", None, None, ""), (10, 1, RUNS[2], "A", "u", "Here", None, "own"),
        (11, 0, RUNS[1], "A", "u", " ", RUNS[2], None), (12, 0, RUNS[0], "A", "u", None, None, ""),
        (13, 0, RUNS[2], "A", None, None, None, None), (14, 0, RUNS[2], "C", "u", None, None, None)],
        "capture_id long, item_pos int, run_date date, company string, link string, location string, posted_date date, "
        "description string")
    found = {(row["capture_id"], row["item_pos"]): (row["location"], row["posted_date"], row["description"], row["filled"])
             for row in details.fill_from_history(rows, pages).collect()}
    assert found == {
        (10, 0): ("Bergen", RUNS[1], "old", ["location", "posted_date", "description"]),
        (10, 1): ("Here", RUNS[1], "own", ["posted_date"]),
        (11, 0): ("Bergen", RUNS[2], "old", ["location", "description"]),
        (12, 0): (None, None, "", []), (13, 0): (None, None, None, []), (14, 0): (None, None, None, [])}
