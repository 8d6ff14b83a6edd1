"""Small pieces that several corpus operators share: word counts, numbering and staged tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobintel.operators.pages import ship_package
from jobintel.sources.tables import scratch_dir

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
# Rows of one group are numbered in this many parts, so no group has to fit one task.
PARTS = 1024
# This many keys that hold the most rows are looked up without a shuffle.
HOT_KEYS = 50_000
# Spark's setting that removes a query's shuffle files when the query ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def word_count(text: Column) -> Column:
    """Number of words of ``text``; NULL counts as no word."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def running_total(sums: DataFrame, group: list[str], order: str, value: str, name: str) -> DataFrame:
    """``sums`` with ``name``: the total of ``value`` over the rows of the group before this one.

    Meant for tables that were aggregated before; a group has a bounded number of rows there.
    """
    before = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return sums.withColumn(name, F.coalesce(F.sum(value).over(before), F.lit(0)))


def same(left: str, right: str, columns: list[str]) -> Column:
    """Join condition: ``columns`` of the aliases ``left`` and ``right`` agree, NULL with NULL."""
    condition = F.lit(True)
    for name in columns:
        condition = condition & F.col(f"{left}.{name}").eqNullSafe(F.col(f"{right}.{name}"))
    return condition


def numbered(df: DataFrame, group: list[str], key: list[str], name: str) -> DataFrame:
    """``df`` with ``name``: 0, 1, 2... without gaps within each group of ``group``.

    The order within a group is arbitrary but fixed by ``key``, so a rerun or a retried task gives
    the same numbers. Rows that agree in all of ``key`` are interchangeable. Each group is
    split by a hash of the key into ``PARTS`` parts: their sizes are counted first, then rows are
    numbered within their part from where the parts before it end.
    """
    parted = df.withColumn("_part", F.pmod(F.xxhash64(*key), F.lit(PARTS)))
    sizes = parted.groupBy(*group, "_part").agg(F.count(F.lit(1)).alias("_size"))
    starts = running_total(sizes, group, "_part", "_size", "_start").drop("_size")
    place = F.row_number().over(Window.partitionBy(*group, "_part").orderBy(*key)) - 1
    joined = parted.alias("rows").join(starts.alias("parts"), same("rows", "parts", [*group, "_part"]))
    return (joined.select("rows.*", "parts._start")
            .withColumn(name, F.col("_start") + place).drop("_part", "_start"))


def numbered_top(df: DataFrame, group: list[str], order: list[Column], top: int, name: str) -> DataFrame:
    """The first ``top`` rows of each group in ``order``, numbered from 1 as ``name``.

    Parts of a group are cut to their own first rows before one task sees what is left of the group.
    """
    part = F.pmod(F.xxhash64(*df.columns), F.lit(PARTS))
    within = F.row_number().over(Window.partitionBy(*group, "_part").orderBy(*order))
    overall = F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("long")
    return (df.withColumn("_part", part).withColumn(name, within).where(F.col(name) <= top)
            .drop("_part").withColumn(name, overall).where(F.col(name) <= top))


def looked_up(rows: DataFrame, table: DataFrame, key: list[str], weight: str) -> DataFrame:
    """``rows`` with the columns of the row of ``table`` that has the same ``key``; others go.

    For keys that occur about as often as ``weight`` says, so that a few may hold much of ``rows``.
    Those ``HOT_KEYS`` are looked up where the rows are, and only rows of the others are shuffled.
    Both tables are read twice: write costly ones first.
    """
    hot = F.broadcast(table.orderBy(F.desc(weight), *key).limit(HOT_KEYS))
    return rows.join(hot, key).unionByName(
        rows.join(hot.select(*key), key, "left_anti").join(table, key))


def staged(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read back.

    Cuts the lineage where several steps read the same costly rows; later readers fetch only the
    columns they need, and a lost executor does not lose the rows. The shuffle files behind the
    table are of no more use once it is written, so they go at once.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.option("compression", compression).parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package importable in the workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(work, schema)
