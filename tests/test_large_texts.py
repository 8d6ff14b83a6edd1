"""Work on texts and pages stays in proportion to them."""

from __future__ import annotations

import time

import pyarrow as pa
from pyspark.sql import functions as F

from jobintel.functions.text import lstrip, pystrip
from jobintel.sources import tables


def test_trimming_takes_white_space_of_every_kind_and_no_longer_than_the_text(spark):
    wide = "a" + " " * 200_000 + "b"
    texts = [f"{chr(code)}x {chr(code)}y{chr(code)} \n" for code in range(0x3001) if chr(code).isspace()]
    texts += ["\u200bx\u200b", " \t \x1f", "", None, f"\u3000{wide}\r\n"]
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    started = time.monotonic()
    found = rows.select("text", pystrip("text").alias("both"), lstrip("text").alias("left")).collect()
    assert time.monotonic() - started < 20
    assert len(found) == len(texts)
    for text, both, left in found:
        assert both == (None if text is None else text.strip())
        assert left == (None if text is None else text.lstrip())


def test_python_workers_get_few_rows_at_once(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": pa.array([batch.num_rows], pa.int64())})

    before = spark.conf.get(tables.BATCH_ROWS)
    got = tables.checkpointed(spark.range(0, 3000, 1, 1).mapInArrow(sizes, "rows long"))
    total, most = got.agg(F.sum("rows"), F.max("rows")).first()
    assert (total, most) == (3000, tables.ROWS_AT_ONCE)
    assert spark.conf.get(tables.BATCH_ROWS) == before
