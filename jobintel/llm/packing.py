"""Best-fit packing of tokenized documents into sequences of a fixed length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobintel.llm.common import map_batches, numbered, running_total, staged
from jobintel.llm.tokenizing import byte_level_tokenizer

SEQUENCE_LENGTH = 2048
END_ID = 0
PIECES = ("row long, doc_id long, piece int, start long, length long, ids_crc32 long, "
          "token_ids binary, position double")
# Documents in training order are packed stretch by stretch. A stretch has at least the first number of
# sequences, so that little room is lost at its end, and about the second at most. In between, there
# are as many stretches as the third number says.
LEAST_SEQUENCES, MOST_SEQUENCES, STRETCHES = 64, 2048, 48


def cut_into_pieces(docs: DataFrame, tokenizer_json: str, length: int = SEQUENCE_LENGTH,
                    end_id: int = END_ID, with_ids: bool = False, position: str | None = None) -> DataFrame:
    """Tokenized documents as pieces of at most ``length`` tokens, one row per piece.

    Each document ends with ``end_id``. Only longer documents are cut: the first piece takes what
    is left over, all others are full. ``row`` numbers the pieces, with gaps. ``token_ids`` holds
    little-endian unsigned integers of two bytes, or of four if the vocabulary needs them; it is
    NULL unless ``with_ids`` is set. ``tokenizer_json`` is the content of a byte-level tokenizer file. A NULL
    text is an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_level_tokenizer(shared.value, special=True)
        end = np.array([end_id], dtype="<u4").tobytes()
        kind = "<u2" if max(end_id, len(tokenizer.token_bytes) - 1) < 1 << 16 else "<u4"
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows: list[tuple] = []
                for doc_id, text, place in zip(*(column.to_pylist() for column in part.columns)):
                    ids = np.array(tokenizer.encode(text or ""), "<u4").tobytes() + end
                    count = len(ids) // 4
                    stops = range((count - 1) % length + 1, count + 1, length)
                    for piece, stop in enumerate(stops):
                        start = max(0, stop - length) if piece else 0
                        own = ids[4 * start:4 * stop]
                        rows.append((row, doc_id, piece, start, stop - start, zlib.crc32(own),
                                     np.frombuffer(own, "<u4").astype(kind).tobytes()
                                     if with_ids else None, place))
                        row += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), (
                        pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(),
                        pa.binary(), pa.float64()))],
                    names=["row", "doc_id", "piece", "start", "length", "ids_crc32", "token_ids",
                           "position"])

    place = (F.col(position) if position else F.lit(None)).cast("double").alias("position")
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text", place), pieces, PIECES)


def fullest_combination(counts: dict[int, int], room: int) -> dict[int, int]:
    """Lengths, with their numbers of copies, that fill ``room`` as far as ``counts`` allow.

    Subset sums as a bit set: bit ``s`` is on when some choice of the lengths seen so far sums to
    ``s``. Long pieces come first, and the search ends as soon as ``room`` can be met exactly.
    """
    sums, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for length in sorted((size for size in counts if size <= room), reverse=True):
        left, copies = min(counts[length], room // length), 1
        while left:
            copies = min(copies, left)
            steps.append((length, copies, sums))
            sums |= (sums << (length * copies)) & mask
            left -= copies
            copies *= 2
        if sums >> room:
            break
    total, chosen = sums.bit_length() - 1, {}
    for length, copies, before in reversed(steps):
        if not (before >> total) & 1:
            chosen[length] = chosen.get(length, 0) + copies
            total -= length * copies
    return chosen


def plan_sequences(counts: dict[int, int], length: int) -> list[tuple[int, int, int, int, int]]:
    """Slots for every piece: ``(length, first rank, ranks, first sequence, offset)``.

    Minimum bin slack: the longest piece left opens a sequence, and the fullest feasible
    combination of the others completes it. That combination is removed as often as pieces last,
    so the work depends on the number of different lengths, not on the number of documents.
    """
    counts, used = dict(counts), dict.fromkeys(counts, 0)
    slots, sequence = [], 0
    while counts:
        longest = max(counts)
        rest = {size: n - (size == longest) for size, n in counts.items() if n > (size == longest)}
        chosen = fullest_combination(rest, length - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(counts[size] // copies for size, copies in chosen.items())
        offset = 0
        for size, copies in sorted(chosen.items(), reverse=True):
            for _ in range(copies):
                slots.append((size, used[size], times, sequence, offset))
                used[size] += times
                offset += size
            counts[size] -= copies * times
            if not counts[size]:
                del counts[size]
        sequence += times
    return slots


def pack_stretch(length: int, lengths: np.ndarray, positions: np.ndarray,
                 rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece of a stretch; sequences follow their tokens' mean position."""
    order = np.lexsort((rows, positions, lengths))
    sizes, first, counts = np.unique(lengths[order], return_index=True, return_counts=True)
    start = dict(zip(sizes.tolist(), first.tolist()))
    sequence, offset = np.empty(len(rows), np.int64), np.empty(len(rows), np.int64)
    for size, rank, ranks, number, at in plan_sequences(
            dict(zip(sizes.tolist(), counts.tolist())), length):
        own = order[start[size] + rank:start[size] + rank + ranks]
        sequence[own], offset[own] = number + np.arange(ranks), at
    mean = np.bincount(sequence, positions * lengths) / np.bincount(sequence, lengths)
    return np.argsort(np.argsort(mean, kind="stable"))[sequence], offset


def places_in_order(pieces: DataFrame, length: int) -> DataFrame:
    """``row, sequence_id, offset`` of pieces packed within successive stretches of ``position``."""
    sequences = (pieces.agg(F.sum("length")).first()[0] or 0) // length
    stretches = max(1, sequences // MOST_SEQUENCES, min(STRETCHES, sequences // LEAST_SEQUENCES))

    def pack(stretch: pa.Table) -> pa.Table:
        rows, lengths, positions, numbers = (column.to_numpy() for column in stretch.columns)
        sequence, offset = pack_stretch(length, lengths, positions, rows)
        return pa.table({"row": rows, "stretch": numbers, "sequence": sequence, "offset": offset})

    stretch = F.least(F.floor(F.col("position") * stretches), F.lit(stretches - 1)).cast("long")
    packed = staged(pieces.select("row", "length", "position", stretch.alias("stretch"))
                    .groupBy("stretch").applyInArrow(
                        pack, "row long, stretch long, sequence long, offset long"), "stretches")
    sizes = packed.groupBy("stretch").agg((F.max("sequence") + 1).alias("sequences"))
    starts = running_total(sizes, [], "stretch", "sequences", "before")
    return packed.join(F.broadcast(starts), "stretch").select(
        "row", (F.col("before") + F.col("sequence")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer_json: str, length: int = SEQUENCE_LENGTH,
                   end_id: int = END_ID, with_ids: bool = False, position: str | None = None) -> DataFrame:
    """Pieces of all documents with their places: ``sequence_id`` and ``offset``.

    Columns are those of ``cut_into_pieces`` plus the place; offsets in a sequence have no gaps.
    Only the number of pieces of each length, at most ``length`` figures, reaches the driver.
    Pieces of equal length are interchangeable, so they are numbered where they are and look
    up their slot in the plan, whose size the sequence length bounds. Repeated rows are packed
    as often as they occur. An empty table gives no rows.

    With ``position``, a column from 0 to 1, sequences follow that order: pieces are packed within
    short stretches of it, each planned by a task of its own.
    """
    spark = docs.sparkSession
    pieces = staged(cut_into_pieces(docs, tokenizer_json, length, end_id, with_ids, position), "pieces")
    kept = pieces.drop("position") if with_ids else pieces.drop("position", "token_ids")
    if position:
        return kept.join(places_in_order(pieces, length), "row").drop("row")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(
        plan_sequences(counts, length),
        "length long, first_rank long, ranks long, first_sequence long, offset long")
    ranked = numbered(pieces.select("row", "length"), ["length"], ["row"], "rank")
    place = ((F.col("ranked.length") == F.col("plan.length"))
             & (F.col("rank") >= F.col("first_rank"))
             & (F.col("rank") < F.col("first_rank") + F.col("ranks")))
    # Places are found without the tokens, which then move once.
    places = (ranked.alias("ranked").join(F.broadcast(plan).alias("plan"), place).select(
        "row", (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"),
        "offset"))
    return kept.join(places, "row").drop("row")
