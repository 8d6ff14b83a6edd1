"""CSV files of snapshots and enriched exports.

Files are UTF-8 with a header, fields quoted only when needed, quotes doubled, and NULL or ''
written as an empty field. Leading and trailing spaces are kept, so a value read back is the
value written, including commas, quotes and line breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "emptyValue": "", "nullValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8", "partitionOverwriteMode": "dynamic",
}
READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                "mode": "PERMISSIVE"}


def write_csv_per_key(rows: DataFrame, key: str, order: list[str], columns: list[str],
                      path: str) -> None:
    """Write ``columns`` of ``rows`` as one CSV file per value of ``key`` under ``path``
    (``path/<key>=<value>/part-*.csv``), rows in ``order``; a key's file is replaced, others
    are left alone.

    One file per key means one writer per key; the rows of one key are a run's snapshot, which
    is bounded by the postings live in that run.
    """
    (rows.repartition(key).sortWithinPartitions(key, *order)
     .select(key, *columns)
     .write.mode("overwrite").options(**WRITE_OPTIONS).partitionBy(key).csv(path))


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read CSV files written by this module (or by the older tool) with every column as text."""
    reader = spark.read.options(**READ_OPTIONS)
    if schema:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_postings_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read snapshot or enriched CSV files by header name into ``file_name`` plus ``columns``.

    Every column is text. A column missing from the files becomes NULL and extra columns are
    ignored, so files written before a column was added still load; typing (including the
    'Unknown' default of a missing seniority) is left to ``import_snapshot_records``.
    ``line_no`` is NULL: a CSV reader splits records, not physical lines. In a file whose
    records end in CR LF, a CR LF inside a quoted field reads back as LF (the parser normalizes
    the record separator inside quotes); files written by ``write_csv_per_key`` end records in
    LF and keep every CR LF.
    """
    from pyspark.sql import functions as F

    raw = read_csv(spark, path)
    present = set(raw.columns)
    return raw.select(
        F.input_file_name().alias("file_name"), F.lit(None).cast("int").alias("line_no"),
        *[(F.col(c) if c in present else F.lit(None)).cast("string").alias(c) for c in columns])
