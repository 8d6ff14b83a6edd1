"""Weighted rendezvous hashing: which shard a record belongs to, from its key alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobintel.llm.common import numbered


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, 0 to ``len(weights) - 1``, of a record with this key.

    Every shard draws a number in (0, 1) from a hash of the key and its own position, and the
    largest ``ln(draw) / weight`` wins. A shard therefore gets records in proportion to its weight,
    and a shard added at the end takes records only into itself: the other draws do not change.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    bids = []
    for shard, weight in enumerate(weights):
        draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
        bids.append(F.struct((F.ln(draw) / F.lit(float(weight))).alias("bid"),
                             F.lit(shard).alias("shard")))
    winner = F.greatest(*bids) if len(bids) > 1 else bids[0]
    return winner["shard"]


def shard_documents(docs: DataFrame, weights: Sequence[float],
                    grown_weights: Sequence[float] | None = None) -> DataFrame:
    """One row per document with its shard and its slot there.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``, ``shard``,
    ``slot`` (0, 1, 2... without gaps in each shard) and ``grown_shard``, the shard under
    ``grown_weights`` (NULL without them). A NULL text has no bytes. A document without an id is
    placed by its text. Rows repeated in full get slots of their own. Other columns are ignored.
    """
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    key = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    placed = docs.select(
        "doc_id", (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        rendezvous_shard(key, weights).alias("shard"),
        (rendezvous_shard(key, grown_weights) if grown_weights else F.lit(None).cast("int"))
        .alias("grown_shard"))
    return numbered(placed, ["shard"], ["doc_id", "text_crc32", "size"], "slot")
