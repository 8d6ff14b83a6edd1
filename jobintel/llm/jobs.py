"""Corpus jobs over the tables of a folder: each takes the session and the folder's path."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobintel.llm import (
    alignment,
    curriculum,
    fingerprints,
    near_duplicates,
    outliers,
    packing,
    passages,
    phrases,
    sharding,
    text_scores,
    token_files,
    web_archives,
)
from jobintel.llm.tokenizing import read_piece_model, read_vocabulary
from jobintel.sources.tables import read_table, scratch_dir

SHARDS = 8


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight equal shards by document id, and where each document would go with a ninth."""
    placed = sharding.shard_documents(documents(spark, folder), [1.0] * SHARDS,
                                      [1.0] * (SHARDS + 1))
    return placed.withColumn("law", F.lit("key"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often and when a curriculum over all sources takes each document."""
    return curriculum.mix_documents(documents(spark, folder))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their places in training sequences of 2048 tokens."""
    return packing.pack_documents(documents(spark, folder), read_vocabulary("byte_bpe_50k.json"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and report what reading them back gives."""
    path = scratch_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, folder), path,
                                  read_vocabulary("word_bpe_49k.json"))
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("token_bytes").alias("ids_crc32"))


def statistical_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return outliers.judge_documents(documents(spark, folder))


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Order-sensitive fingerprints of every text, compared with an edited text and a neighbour."""
    return fingerprints.compare_with_edits(documents(spark, folder))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents and the one of each that stays."""
    return near_duplicates.near_duplicates(documents(spark, folder), 85)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is under models learned from the others."""
    return text_scores.score_documents(documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that earlier documents have."""
    return passages.remove_repeated_passages(documents(spark, folder)).select(
        "doc_id", "text", "kept_spans", "removed_chars")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary line up in every document."""
    return alignment.align_documents(documents(spark, folder), read_vocabulary("byte_bpe_50k.json"),
                                     read_piece_model("piece_bpe_32k.model"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to packaged web archives and report what reading them back gives."""
    path = scratch_dir(spark, "web-archives")
    web_archives.write_archives(read_table(spark, folder, "pages"), path)
    records = web_archives.read_records(web_archives.read_index(spark, path))

    def page_id(name: str) -> Column:
        return F.nullif(F.regexp_extract(name, "^urn:page:(.*)", 1), F.lit("")).cast("long")

    return records.select(page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", page_id("refers_to").alias("refers_to"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(documents(spark, folder))
