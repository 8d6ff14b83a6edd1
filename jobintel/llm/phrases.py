"""Phrases: words that occur together far more often than chance would have them.

Phrases are counted with a weighted de Bruijn graph. From every word on, the longest run of words up to
``MOST_WORDS`` is an edge, which leads from its first words to its last ones; equal edges are added up.
A shorter phrase occurs as often as the edges that leave its node say, plus the runs that stop there
because their piece of text ends. So texts are read for the longest phrases only, and each length is
counted from the one above it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobintel.llm.common import looked_up, map_batches, numbered_top, staged
from jobintel.llm.shingles import mixed

MOST_WORDS = 5
LEAST_COUNT = 100
TOP = 2000
# Neighbouring words share this many counters, as a power of two. Runs of words stop where the counter
# shows that two neighbours are too rare for any phrase, which keeps rare runs out of the shuffle. Once a
# corpus has many more different pairs than counters, fewer runs stop early; counts stay exact.
PAIR_BITS = 27
BLOCK_BITS = 15
# Texts are counted in chunks of about this many bytes before anything is shuffled.
CHUNK_BYTES = 8_000_000

# Bytes after lower-casing A-Z: marks and line ends part pieces, a tab parts words as a space does.
_CLEANED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r",
                           b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)


class Numbers(dict):
    """Words numbered from 1 as they are first asked for; 0 is the end of a piece, -1 nothing."""

    def __init__(self) -> None:
        super().__init__({b"": -1, b"\n": 0})

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self) - 1
        return number


def word_numbers(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """Distinct words of some texts, from place 1 on, and the place of each word in turn.

    Every piece, and with it every text, is followed by a 0.
    """
    numbers = Numbers()
    tokens = b"\n".join(texts).translate(_CLEANED).replace(b"\n", b" \n ").split(b" ")
    places = np.fromiter(map(numbers.__getitem__, tokens), np.int64, len(tokens))
    return list(numbers)[1:], np.append(places[places >= 0], 0)


def pair_counters(lang: str, words: list[bytes], places: np.ndarray, bits: int) -> np.ndarray:
    """The counter that each word shares with its successor; -1 where a piece ends between them."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    hashes += np.uint64(xxhash.xxh64_intdigest(lang))
    pairs = mixed(mixed(hashes)[places[:-1]] + hashes[places[1:]]) >> np.uint64(64 - bits)
    return np.where((places[:-1] > 0) & (places[1:] > 0), pairs.view(np.int64), -1)


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Texts of one language at a time, gathered from batches of ``lang, text``."""
    texts, size = {}, 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            texts.setdefault(lang, []).append(text)
            size += len(text)
            if size >= CHUNK_BYTES:
                yield from texts.items()
                texts, size = {}, 0
    yield from texts.items()


def common_pairs(texts: DataFrame, least: int, pair_bits: int) -> bytes:
    """One bit for each counter: whether its pairs of words occur ``least`` times or more together."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, part in chunks(batches):
            counters = pair_counters(lang, *word_numbers(part), pair_bits)
            found, times = np.unique(counters[counters >= 0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(times)],
                                             names=["counter", "n"])

    common = (map_batches(texts, count, "counter int, n long").groupBy("counter")
              .agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    blocks = common.groupBy(F.shiftright("counter", BLOCK_BITS).alias("block")).agg(
        F.bitmap_construct_agg(F.col("counter").bitwiseAND((1 << BLOCK_BITS) - 1).cast("long")).alias("bits"))
    bits = bytearray(1 << (pair_bits - 3))
    for row in blocks.toLocalIterator():
        start = row["block"] << (BLOCK_BITS - 3)
        bits[start:start + len(row["bits"])] = row["bits"]
    return bytes(bits)


def longest_runs(words: list[bytes], places: np.ndarray, joined: np.ndarray) -> tuple[list, list, list]:
    """Distinct longest runs of joined words, each with its number of words and of occurrences.

    ``joined`` tells for each place but the last whether a run may go on to the next. Every word
    begins one run.
    """
    lengths, on = np.ones(len(places), np.int64), np.ones(len(places), bool)
    for ahead in range(MOST_WORDS - 1):
        on[:len(joined) - ahead] &= joined[ahead:]
        on[max(0, len(joined) - ahead):] = False
        lengths += on
    alone = np.bincount(places[(lengths == 1) & (places > 0)], minlength=len(words))
    single = np.flatnonzero(alone)
    starts = np.flatnonzero(lengths > 1)
    lengths = lengths[starts]
    # Runs that agree in all words so far have the same key.
    keys = places[starts]
    for ahead in range(1, MOST_WORDS):
        following = np.where(lengths > ahead, places[np.minimum(starts + ahead, len(places) - 1)], 0)
        keys = np.unique(keys * len(words) + following, return_inverse=True)[1]
    _, first, times = np.unique(keys, return_index=True, return_counts=True)
    runs = [b" ".join([words[place] for place in places[start:start + length].tolist()])
            for start, length in zip(starts[first].tolist(), lengths[first].tolist())]
    return ([words[place] for place in single] + runs, [1] * len(single) + lengths[first].tolist(),
            alone[single].tolist() + times.tolist())


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT, pair_bits: int = PAIR_BITS) -> DataFrame:
    """``lang, phrase, words, n`` of all phrases of up to ``MOST_WORDS`` words found ``least`` times.

    The phrase of no words stands for all words of its language.
    """
    texts = docs.where(F.col("text").isNotNull()).select(
        F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    common = docs.sparkSession.sparkContext.broadcast(common_pairs(texts, least, pair_bits))

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(common.value, np.uint8)
        for lang, part in chunks(batches):
            words, places = word_numbers(part)
            counters = pair_counters(lang, words, places, pair_bits)
            joined = (counters >= 0) & (bits[counters >> 3] >> (counters & 7).astype(np.uint8) & 1 > 0)
            runs, lengths, times = longest_runs(words, places, joined)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(runs), pa.string()), pa.array(runs, pa.binary()).cast(pa.string()),
                 pa.array(lengths, pa.int32()), pa.array(times, pa.int64())],
                names=["lang", "phrase", "words", "n"])

    flow = staged(map_batches(texts, edges, "lang string, phrase string, words int, n long")
                  .groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")), "phrase-edges")
    counted = flow.where((F.col("words") == MOST_WORDS) & (F.col("n") >= least))
    for words in reversed(range(MOST_WORDS)):
        # Runs that ended before this length pass unchanged until theirs is counted.
        flow = flow.groupBy("lang", F.substring_index("phrase", " ", words).alias("phrase"),
                            F.least("words", F.lit(words)).alias("words")).agg(F.sum("n").alias("n"))
        counted = counted.union(flow.where((F.col("words") == words)
                                           & ((F.col("n") >= least) | (F.col("words") == 0))))
    return staged(counted, "phrase-counts")


def without_inner_phrases(phrases: DataFrame) -> DataFrame:
    """``phrases`` less those that occur only as a part of one longer phrase.

    In the graph they lie on a path without branches, of which the longest phrase remains. A phrase
    two words longer can only have the same count if the one between has it too, so neighbours suffice.
    """
    inner = F.array(F.expr("substring_index(phrase, ' ', words - 1)"),
                    F.expr("substring_index(phrase, ' ', 1 - words)"))
    around = (phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("around")))
    return (phrases.join(around, ["lang", "phrase"], "left")
            .where(F.col("around").isNull() | (F.col("around") < F.col("n"))).drop("around"))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP,
                 pair_bits: int = PAIR_BITS) -> DataFrame:
    """The ``top`` phrases of each language by how much oftener they occur than their parts suggest.

    A phrase of 2 to 5 words found ``a`` times is cut in two parts found ``l`` and ``r`` times; among all
    ``n`` words it scores floor(1000 * a * n / (l * r)) at its worst cut. Texts without a language count as
    ``und``; a NULL or empty text adds nothing, repeated rows count again, and no rows give no phrases.
    """
    phrases = phrase_counts(docs, least, pair_bits)
    parts = """explode(transform(sequence(1, words - 1), cut -> struct(cut, array(
        '', substring_index(phrase, ' ', cut), substring_index(phrase, ' ', cut - words)) AS parts)))"""
    cuts = (without_inner_phrases(phrases.where("words > 1"))
            .select("lang", F.col("phrase").alias("whole"), F.col("n").alias("a"), F.expr(parts).alias("at"))
            .select("lang", "whole", "a", "at.cut", F.posexplode("at.parts").alias("part", "phrase")))
    found = looked_up(cuts, phrases.select("lang", "phrase", "n"), ["lang", "phrase"], "n")
    of = [F.max(F.when(F.col("part") == part, F.col("n"))).alias(name) for part, name in enumerate("nlr")]
    score = F.expr("CAST(1000 AS DECIMAL(38, 0)) * a * n DIV (CAST(l AS DECIMAL(38, 0)) * r)")
    worst = (found.groupBy("lang", "whole", "a", "cut").agg(*of)
             .groupBy("lang", F.col("whole").alias("phrase"), "a")
             .agg(F.min(F.struct(score.alias("score"), "cut", "l", "r", "n")).alias("worst"))
             .select("lang", "phrase", "a", "worst.l", "worst.r", "worst.n", "worst.score"))
    return numbered_top(worst, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top, "rank") \
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
