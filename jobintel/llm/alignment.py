"""Which tokens of two tokenizers cover the same bytes of a text, and how often they do in a corpus.

Both tokenizers encode the whole text. Where a token of each ends and a space follows, the text can be cut
without cutting a token. The windows between such anchors are mostly single words, so their alignments
repeat; each worker remembers them by the token ids of both sides.
"""

from __future__ import annotations

import functools
import hashlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobintel.llm.common import looked_up, map_batches, staged
from jobintel.llm.tokenizing import ByteLevelTokenizer, Remembered

# Windows of more ids are aligned each time; they hardly repeat.
LONGEST_REMEMBERED = 64
REMEMBERED = 200_000
# Marks the ids of the second tokenizer in the key of a window.
SECOND = 1 << 31
SPACE = ord(" ")
ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "pairs array<long>, times array<int>")


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece stands for; none for those that no text contains."""
    pieces = ((number, model.id_to_piece(number)) for number in range(model.get_piece_size()))
    return [b"" if model.is_control(number) or model.is_unknown(number)
            else bytes([int(piece[3:5], 16)]) if model.is_byte(number)
            else piece.replace("▁", " ").encode() for number, piece in pieces]


class Windows(Remembered):
    """Alignments of windows by their ids: groups as text, number of groups, and linked ids.

    A group is the shortest run of tokens of both sides that covers the same bytes. Two tokens are linked
    if they share a byte; a link is the first id times 2**32 plus the second.
    """

    def __init__(self, first_lengths: list[int], second_lengths: list[int]) -> None:
        super().__init__(self.align, REMEMBERED)
        self.lengths = first_lengths, second_lengths

    def __missing__(self, key: bytes) -> tuple[str, int, bytes]:
        return super().__missing__(key) if len(key) <= 4 * LONGEST_REMEMBERED else self.align(key)

    def align(self, key: bytes) -> tuple[str, int, bytes]:
        ids = array("I", key)
        first, second = [own for own in ids if own < SECOND], [own - SECOND for own in ids if own >= SECOND]
        lengths, others = ([own[number] for number in side]
                           for own, side in zip(self.lengths, (first, second)))
        groups, links = [], array("q")
        a = b = begun = other_begun = 0
        left, right = lengths[0], others[0]
        while True:
            # What is left of both tokens tells which side goes on; where both end, so does a group.
            links.append(first[a] << 32 | second[b])
            if left < right:
                a, right = a + 1, right - left
                left = lengths[a]
            elif left > right:
                b, left = b + 1, left - right
                right = others[b]
            else:
                a, b = a + 1, b + 1
                groups.append(f"{first[begun]}|{second[other_begun]}" if a - begun == b - other_begun == 1 else
                              ",".join(map(str, first[begun:a])) + "|" + ",".join(map(str, second[other_begun:b])))
                if a == len(first):
                    return ";".join(groups), len(groups), links.tobytes()
                begun, other_begun, left, right = a, b, lengths[a], others[b]


def encoded(ids: list[int], names: list[bytes], whole: bytes) -> np.ndarray | None:
    """``ids`` as an array if their tokens make up ``whole``, else None."""
    return np.array(ids, np.uint32) if b"".join(map(names.__getitem__, ids)) == whole else None


class Aligner:
    """Aligns the tokens of a byte-level tokenizer with those of a sentencepiece model."""

    def __init__(self, tokenizer_json: str, piece_model: bytes) -> None:
        self.first = ByteLevelTokenizer(tokenizer_json)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.names = self.first.token_bytes, piece_bytes(self.second)
        lengths = [list(map(len, names)) for names in self.names]
        self.lengths = [np.array(own) for own in lengths]
        self.windows = Windows(*lengths)

    def align_all(self, texts: list[str | None]) -> Iterator[tuple]:
        """Counts, hash of the groups, linked pairs and how often each pair is linked, text by text.

        Everything is 0 or empty for a text that either tokenizer does not give back byte by byte. Each
        tokenizer encodes all texts in turn, because taking turns would empty the processor's caches.
        """
        whole = [b" " + (text or "").encode() for text in texts]
        sides = [[encoded(encode(start + text) if text else [], names, own) for text, own in zip(texts, whole)]
                 for encode, start, names in ((self.first.encode, " ", self.names[0]),
                                              (self.second.encode, "", self.names[1]))]
        return map(self.align, whole, *sides)

    def align(self, whole: bytes, first: np.ndarray | None, second: np.ndarray | None) -> tuple:
        if first is None or second is None:
            return 0, 0, 0, 0, "", [], []
        ends, others = self.lengths[0][first].cumsum(), self.lengths[1][second].cumsum()
        at = np.searchsorted(others, ends)
        follows = np.frombuffer(whole + b" ", np.uint8)[ends]
        anchors = np.flatnonzero((others[at] == ends) & (follows == SPACE))
        stops, other_stops = anchors + 1, at[anchors] + 1
        # The ids of both sides, window by window.
        sizes, other_sizes = np.diff(stops, prepend=0), np.diff(other_stops, prepend=0)
        ids = np.empty(len(first) + len(second), np.uint32)
        ids[np.arange(len(first)) + np.repeat(other_stops - other_sizes, sizes)] = first
        ids[np.arange(len(second)) + np.repeat(stops, other_sizes)] = second | np.uint32(SECOND)
        cuts = (4 * (stops + other_stops)).tolist()
        keys = map(ids.tobytes().__getitem__, map(slice, [0, *cuts], cuts))
        groups, numbers, links = zip(*map(self.windows.__getitem__, keys))
        links = np.frombuffer(b"".join(links), np.int64)
        pairs, times = np.unique(links, return_counts=True)
        return (len(first), len(second), sum(numbers), len(links),
                hashlib.sha256(";".join(groups).encode()).hexdigest(), pairs, times)


@functools.lru_cache(maxsize=1)
def aligner(tokenizer_json: str, piece_model: bytes) -> Aligner:
    """One aligner per worker process, so that later tasks find the windows of earlier ones."""
    return Aligner(tokenizer_json, piece_model)


def align_documents(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """Alignment figures of every text, and how common its linked token pairs are in all of ``docs``.

    A pair counts as many documents as have it linked. ``n_best`` counts the links whose pair is the
    most common one of its first token, ``count_sum`` adds up the counts over all links. NULL and
    empty texts, and those that a tokenizer alters, have zeros and an empty hash. Repeated rows count and
    return as often as they occur, also without a ``doc_id``.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, piece_model))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(*shared.value)
        kinds = [*[pa.int64()] * 5, pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32())]
        names = [field.split()[0] for field in ALIGNED.split(", ")]
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                rows = zip(part.column(0).to_pylist(), own.align_all(part.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in
                     zip(zip(*((doc_id, *found) for doc_id, found in rows)), kinds)], names=names)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = staged(map_batches(texts, aligned, ALIGNED).withColumn("row", F.monotonically_increasing_id()),
                   "aligned-tokens", "zstd")
    links = found.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    counted = links.groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
    # A token has no more partners than the other vocabulary has ids.
    highest = F.max("documents").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = staged(counted.withColumn("best", F.col("documents") == highest), "token-pairs")
    sums = looked_up(links, counts, ["pair"], "documents").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    return found.drop("pairs", "times").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_best", "count_sum")],
        "groups_sha256")
