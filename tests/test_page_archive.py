"""The page archive gives every capture back and stores each body once."""

from __future__ import annotations

from datetime import date, datetime

from jobintel.plans import page_archive
from jobintel.sources import tables


def test_bodies_are_stored_once_and_given_back(spark):
    def capture(number, body, day, url="u", ok=True, minute=0):
        return (number, date(2026, 1, day), "A", "seed", url, "listing", 0, ok, datetime(2026, 1, day, 1, minute), body)
    first = [capture(5, "one", 5), capture(5, "one", 5), capture(2, "one", 5, url="v"), capture(3, "", 5, url="w"),
             capture(4, None, 5, url="x", ok=False)]
    later = [capture(6, "one", 12), capture(7, "down", 13, ok=False), capture(8, None, 14), capture(9, "two", 19),
             capture(1, "down", 19, url="v", minute=5)]
    store = tables.scratch_dir(spark, "archive")
    for delivery in (first, first + later, later):
        page_archive.add(spark.createDataFrame(delivery, tables.CAPTURES_SCHEMA), store)
    restored = list(map(tuple, page_archive.restore(spark, store).collect()))
    assert sorted(restored, key=str) == sorted(set(first + later), key=str)
    bodies = [row["body"] for row in spark.read.parquet(f"{store}/bodies").collect()]
    assert sorted(bodies) == ["", "down", "one", "two"]
    found = {row["capture_id"]: (row["body_of"], row["changed"])
             for row in page_archive.page_changes(page_archive.entries(spark, store)).collect()}
    assert found == {5: (2, True), 2: (2, True), 3: (3, True), 4: (None, None), 6: (2, False), 7: (7, None),
                     8: (None, None), 9: (9, True), 1: (7, True)}
