"""Removing passages that other documents have already: line and sentence hashing.

Texts are cut into units, at line ends and after sentences. A unit's digest ignores case and white
space. Of equal units in the whole corpus the earliest stays, by document id and then by place, and
the others are cut out; what stays keeps its offsets in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobintel.llm.common import map_batches, same

UNIT_END = re.compile(r"\n|[.!?][^\w\s]*\s+")
# Short sentences recur by chance. One with fewer words is compared together with the words before
# it, or at the start of a text with those after it, so it only goes when they are repeated as well.
LEAST_WORDS = 8


def text_units(text: str, least_words: int = LEAST_WORDS) -> list[tuple[int, int, bytes]]:
    """Start, end and 128-bit digest of every unit with a word.

    At least ``least_words`` words are compared, or the whole text if it has fewer. With 1, every unit
    is compared by its own words alone.
    """
    units, words, early, seen, start = [], [], [], 0, 0
    ends = [match.end() for match in UNIT_END.finditer(text)]
    for end in [*ends, len(text)] if not ends or ends[-1] < len(text) else ends:
        own = text[start:end].lower().split()
        words = [*words[-least_words:], *own]
        seen += len(own)
        if own and seen < least_words:
            early.append((start, end, seen))
        elif own:
            if early:
                units, early = opening_units(early, words[:least_words]), []
            compared = words[-max(len(own), least_words):]
            units.append((start, end, xxhash.xxh3_128_digest(" ".join(compared))))
        start = end
    return units or opening_units(early, words)


def opening_units(early: list[tuple[int, int, int]], words: list[str]) -> list[tuple[int, int, bytes]]:
    """Units of a text's first few words; their place among ``words`` tells them apart."""
    return [(start, end, xxhash.xxh3_128_digest(f"{seen}\n{' '.join(words)}")) for start, end, seen in early]


def repeated_units(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id, text_hash, start, end`` of every unit that an earlier place has too."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                found = [text_units(text or "", least_words) for text in part.column(2).to_pylist()]
                owner = pa.array(np.repeat(np.arange(part.num_rows), [len(own) for own in found]))
                units = [unit for own in found for unit in own]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(owner), part.column(1).take(owner),
                     pa.array([unit[0] for unit in units], pa.int32()),
                     pa.array([unit[1] for unit in units], pa.int32()),
                     pa.array([unit[2] for unit in units], pa.binary())],
                    names=["doc_id", "text_hash", "start", "end", "digest"])

    units = map_batches(
        docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"),
        rows, "doc_id long, text_hash long, start int, end int, digest binary")
    place = F.struct("doc_id", "text_hash", "start")
    first = (units.groupBy("digest").agg(F.count(F.lit(1)).alias("times"), F.min(place).alias("first"))
             .where("times > 1").select("digest", "first"))
    return (units.join(first, "digest").where(~place.eqNullSafe(F.col("first")))
            .select("doc_id", "text_hash", "start", "end"))


def remove_repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """All columns of ``docs`` with ``text`` cut, plus ``kept_spans`` and ``removed_chars``.

    ``kept_spans`` has the start and end of each part that stays, in characters of the original
    text; ``text`` is those parts back to back. An untouched document has one span. A text that is
    NULL stays NULL without spans. Units of fewer than ``least_words`` words go only together with
    the words beside them; with 1, every repeated line goes. Rows repeated in full count as one document and are cut alike.
    Should ``docs`` have columns of the two new names, these are replaced.
    """
    spans = (repeated_units(docs, least_words).groupBy("doc_id", "text_hash")
             .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")))
    kept_columns = [c for c in docs.columns if c not in ("kept_spans", "removed_chars")]
    joined = (docs.withColumns({"doc_id": F.col("doc_id").cast("long")}).alias("docs")
              .join(spans.alias("cut"), F.col("docs.doc_id").eqNullSafe(F.col("cut.doc_id"))
                    & (F.xxhash64("docs.text") == F.col("cut.text_hash")), "left"))
    text, cut = F.col("docs.text"), F.coalesce("cut.spans", F.array().cast(
        "array<struct<start:int,end:int>>"))
    edge = F.struct(F.length(text).alias("start"), F.length(text).alias("end"))
    parts = F.filter(F.transform(F.concat(cut, F.array(edge)), lambda gone, at: F.struct(
        F.when(at == 0, 0).otherwise(F.get(cut, at - 1)["end"]).alias("start"),
        gone["start"].alias("end"))), lambda part: part["start"] < part["end"])
    left = F.when(F.size(cut) == 0, text).otherwise(F.array_join(F.transform(
        parts, lambda part: text.substr(part["start"] + 1, part["end"] - part["start"])), ""))
    return joined.select(
        *[(left.alias(c) if c == "text" else F.col(f"docs.`{c}`")) for c in kept_columns],
        F.when(text.isNotNull(), parts).alias("kept_spans"),
        F.coalesce(F.aggregate(cut, F.lit(0), lambda sum_, gone: sum_ + gone["end"] - gone["start"]),
                   F.lit(0)).cast("long").alias("removed_chars"))
