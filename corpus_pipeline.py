"""From raw documents to training sequences: filter, de-duplicate, mix and pack.

``run(spark, folder)`` applies ``STAGES`` in order to the ``documents`` table of a folder. Each stage
gets what the one before it kept and is written as Parquet before the next begins, so a failure
repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobintel.llm.common import staged
from jobintel.llm.curriculum import in_training_order, mix_documents
from jobintel.llm.jobs import documents
from jobintel.llm.near_duplicates import grouped_texts
from jobintel.llm.outliers import judge_documents
from jobintel.llm.packing import pack_documents
from jobintel.llm.passages import remove_repeated_passages
from jobintel.llm.tokenizing import read_vocabulary

# Documents with this share of their word shingles in common, or more, count as copies.
LEAST_PERCENT = 80
# What tells rows apart once near-duplicates are gone, also where ids are missing or repeated.
ROW = ("doc_id", "row_key")


def without(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """``docs`` less the rows whose ``doc_id`` and ``text_hash`` are in ``texts``."""
    return (docs.withColumn("_text_hash", F.xxhash64("text")).alias("docs")
            .join(texts.alias("texts"), F.col("docs.doc_id").eqNullSafe(F.col("texts.doc_id"))
                  & (F.col("docs._text_hash") == F.col("texts.text_hash")), "left_anti").drop("_text_hash"))


def drop_outliers(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return without(docs, judge_documents(docs).where(~F.col("kept")).select("doc_id", "text_hash"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, with a ``row_key`` of its own.

    Of rows with the same id and text one stays, so id and key together tell all rows apart. An earlier
    column ``row_key`` is replaced.
    """
    found = staged(grouped_texts(docs, LEAST_PERCENT).groupBy("doc_id", "text_hash", "kept")
                   .agg(F.count(F.lit(1)).alias("rows")), "groups")
    repeated = found.where("kept AND rows > 1").select("doc_id", "text_hash")
    keyed = docs.withColumn("row_key", F.xxhash64("text"))
    once = without(keyed, found.where("NOT kept OR rows > 1").select("doc_id", "text_hash"))
    again = keyed.alias("docs").join(
        repeated.alias("texts"), F.col("docs.doc_id").eqNullSafe(F.col("texts.doc_id"))
        & (F.col("docs.row_key") == F.col("texts.text_hash")), "left_semi")
    return once.union(again.dropDuplicates(["doc_id", "row_key"]))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that earlier ones have; those with nothing left go."""
    cut = remove_repeated_passages(docs).where((F.col("removed_chars") == 0)
                                               | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    counted = cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns \
        else cut
    return counted.select(*[f"`{c}`" for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the curriculum takes them, in training order."""
    return in_training_order(docs, mix_documents(docs, keys=ROW), ROW)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document's pieces with their places in sequences of 2048 tokens.

    Sequences are numbered in training order.
    """
    return pack_documents(docs, read_vocabulary("byte_bpe_50k.json"), with_ids=True, position="position")


STAGES = [
    ("quality rules", drop_outliers),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences from the ``documents`` table of ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
