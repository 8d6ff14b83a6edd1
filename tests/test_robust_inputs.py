"""Feeds, dates and pages that are unusual but valid."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F
from jobintel.functions.dates import epoch_ms_date, utc_date
from jobintel.operators.captures import is_valid_json


def test_json_validity_reads_one_whole_value(spark):
    bodies = {'{"jobs":[],"jobs":[1]}': True, ' [{"a": "}"}] ': True, '{"a":1} x}': False,
              '{"a":1},{"b":2}': False, '{"jobs":[{"a":1}': False, '{"jobs":[{"a":}]}': False,
              "text": False, "": False, None: False}
    rows = spark.createDataFrame([(body,) for body in bodies], "body string")
    found = {row["body"]: row["valid"] for row in
             rows.select("body", is_valid_json("body").alias("valid")).collect()}
    assert found == bodies


def test_dates_are_utc_in_any_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    moment = 1_767_225_600_000  # 2026-01-01T00:00:00Z
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = spark.range(1).select(
            epoch_ms_date(F.lit(moment)).alias("a"),
            utc_date(F.timestamp_millis(F.lit(moment))).alias("b")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row["a"] == row["b"] == datetime.date(2026, 1, 1)
