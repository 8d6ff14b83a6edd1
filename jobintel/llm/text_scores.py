"""Scoring every document with a PPM model and a word model learned from the corpus itself."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobintel.llm.common import map_batches, staged
from jobintel.llm.ppm import SHORT, ByteModel, Counts, coded_runs, merged, training_bytes
from jobintel.llm.shingles import word_hashes

# Sizes of what every worker holds: byte runs and words that are looked up on the spot. The most
# frequent ones are taken; all others are looked up with a join, so these sizes change no result.
NEAR_RUNS = 4_000_000
NEAR_WORDS = 300_000
# Byte runs that one task builds its part of the trie from.
RUNS_A_TASK = 50_000
TEXTS_AT_ONCE = 200
END_WORD = np.uint64(0)
HELD_OUT = 2


def held_out(doc_id: Column) -> Column:
    """True for the seventh of documents that nothing is learned from."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")),
                  F.lit(7)) == HELD_OUT


def texts_of(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list]]:
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(at, TEXTS_AT_ONCE)
            yield part, part.column(column).to_pylist()


def word_codes(text: str | None) -> np.ndarray:
    """64-bit hashes of the text's words and of the end that follows them."""
    return np.append(word_hashes(text), END_WORD)


def count_in_corpus(docs: DataFrame) -> DataFrame:
    """``is_word, code, count`` of all words and byte runs, from one reading of the texts.

    Each task counts its own before anything is shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, runs = Counts(), Counts()
        for _, texts in texts_of(batches, 0):
            words.add(np.concatenate([word_codes(text) for text in texts]))
            for part, _ in coded_runs([training_bytes(text) for text in texts]):
                runs.add(part)
        for is_word, (keys, counts) in ((True, words.total()), (False, runs.total())):
            for at in range(0, len(keys), 100_000):
                own = keys[at:at + 100_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(is_word, len(own)), pa.array(own.view(np.int64)),
                     pa.array(counts[at:at + 100_000])], names=["is_word", "code", "count"])

    return (map_batches(docs.select("text"), count, "is_word boolean, code long, count long")
            .groupBy("is_word", "code").agg(F.sum("count").alias("count")))


def most_frequent(counts: DataFrame, most: int, value: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes, sorted, and ``value`` of the frequent rows of ``counts``: never more than ``most``.

    Rows are taken by steps of their logarithmic count, so equal counts are in or out together.
    """
    step = F.floor(F.log2("count") * 8)
    sizes = sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True)
    least, total = float("inf"), 0
    for row in sizes:
        total += row["count"]
        if total > most:
            break
        least = row["step"]
    taken = counts.where(step >= F.lit(float(least))).select("code", value).toArrow()
    codes = taken["code"].to_numpy().view(np.uint64)
    order = np.argsort(codes)
    return codes[order], taken[value].to_numpy()[order]


def found_in(table: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``codes`` in the sorted ``table``, and which of them are there."""
    if not len(table):
        return np.zeros(len(codes), np.int64), np.zeros(len(codes), bool)
    at = np.minimum(np.searchsorted(table, codes), len(table) - 1)
    return at, table[at] == codes


def by_text(codes: np.ndarray, owner: np.ndarray, texts: int) -> tuple[pa.Array, pa.Array]:
    """Each text's distinct ``codes`` and how often it has them, as two columns of lists."""
    order = np.lexsort((codes, owner))
    codes, owner = codes[order], owner[order]
    new = (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(np.append(True, new)[:len(codes)])
    ends = pa.array(np.searchsorted(owner[first], np.arange(texts + 1)), pa.int32())
    return (pa.ListArray.from_arrays(ends, pa.array(codes[first].view(np.int64))),
            pa.ListArray.from_arrays(ends, pa.array(np.diff(np.append(first, len(codes))), pa.int64())))


def with_logs(runs: DataFrame) -> DataFrame:
    """Training runs with ``log``, the log10 probability of their last byte after the others."""
    context = Window.partitionBy(F.shiftright("code", 8))
    return runs.withColumn("log", F.log10(F.col("count") / (
        F.sum("count").over(context) + F.count(F.lit(1)).over(context))))


def run_logs(asked: DataFrame, runs: DataFrame) -> DataFrame:
    """``code, log`` for each ``code`` of ``asked`` under the trie of all training ``runs``.

    The trie is divided by the bytes before the last, so each task builds the part that its own
    codes need. Only the counts of short runs, of which there cannot be many, go to every task.
    """
    spark = runs.sparkSession
    last = F.col("code").bitwiseAND((1 << 8 * SHORT) - 1)
    table = runs.groupBy(last.alias("code")).agg(F.sum("count").alias("count")).toArrow()
    short = spark.sparkContext.broadcast(
        merged(table["code"].to_numpy().view(np.uint64), table["count"].to_numpy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy())
                 for batch in batches]
        if not parts:
            return
        codes, counts = map(np.concatenate, zip(*parts))
        wanted = codes[counts == 0]
        if not len(wanted):
            return
        model = ByteModel(codes[counts > 0], counts[counts > 0], short.value)
        for at in range(0, len(wanted), 100_000):
            own = wanted[at:at + 100_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(own.view(np.int64)), pa.array(model.log10_of(own))], names=["code", "log"])

    tasks = 1 + (runs.count() + asked.count()) // RUNS_A_TASK
    rows = runs.select("code", "count").union(asked.select("code", F.lit(0).cast("long")))
    before = F.shiftright("code", 8).bitwiseAND((1 << 8 * SHORT) - 1)
    return map_batches(rows.repartition(tasks, before), score, "code long, log double")


def score_documents(docs: DataFrame) -> DataFrame:
    """One row per document with its log10 probability under both models.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``. Models learn
    from documents that are not held out, all of them and their whole texts. Tokens are words (A-Z in
    lower case) and one end per text. ``base_score`` adds up ``log10((c + 1) / (N + V + 1))`` over
    tokens seen ``c`` times among ``N`` training tokens of ``V`` kinds; ``score`` is that of
    the PPM model, whose trie has every byte run of the training texts. A NULL text is an empty one; a NULL id is never held out. Repeated rows are scored
    one by one.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"))
    training = docs.where(~F.col("held_out"))
    learned = staged(count_in_corpus(training), "learned")
    words, runs = (learned.where(kind).drop("is_word") for kind in ("is_word", "NOT is_word"))
    tokens, kinds = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    models = spark.sparkContext.broadcast((*most_frequent(with_logs(runs), NEAR_RUNS, "log"),
                                           *most_frequent(words, NEAR_WORDS, "count")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near_runs, near_logs, near, near_counts = models.value
        row = TaskContext.get().partitionId() << 40
        for part, texts in texts_of(batches, 1):
            scores, rare, owners = np.zeros(len(texts)), [], []
            for own, owner in coded_runs([training_bytes(text) for text in texts]):
                # In order, the search walks through the table instead of jumping about in it.
                order = np.argsort(own)
                own, owner = own[order], owner[order]
                at, hit = found_in(near_runs, own)
                scores += np.bincount(owner[hit], near_logs[at[hit]], len(texts))
                rare.append(own[~hit])
                owners.append(owner[~hit])
            sums, known, sizes, far, far_times = [], [], [], [], []
            for text in texts:
                codes, times = np.unique(word_codes(text), return_counts=True)
                at, hit = found_in(near, codes)
                sums.append(float(np.dot(times[hit], np.log10(near_counts[at[hit]] + 1))))
                known.append(int(times[hit].sum()))
                sizes.append(int(times.sum()))
                far.append(codes[~hit].view(np.int64))
                far_times.append(times[~hit])
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(row, row + len(texts)), pa.int64()), part.column(0), part.column(2),
                 pa.array(sizes, pa.int64()), pa.array(known, pa.int64()), pa.array(sums),
                 pa.array(scores), pa.array(far, pa.list_(pa.int64())),
                 pa.array(far_times, pa.list_(pa.int64())),
                 *by_text(np.concatenate(rare), np.concatenate(owners), len(texts))],
                names=["row", "doc_id", "held_out", "n_tokens", "known", "logs", "near_score", "far",
                       "far_times", "rare", "rare_times"])
            row += len(texts)

    scored = staged(map_batches(
        docs.select(F.col("doc_id").cast("long"), "text", "held_out"), score,
        "row long, doc_id long, held_out boolean, n_tokens long, known long, logs double, "
        "near_score double, far array<long>, far_times array<long>, rare array<long>, "
        "rare_times array<long>"), "scored")
    far = scored.select("row", F.explode(F.arrays_zip("far", "far_times")).alias("word"))
    looked_up = (far.select("row", "word.far", "word.far_times")
                 .join(words, F.col("far") == F.col("code")).groupBy("row")
                 .agg(F.sum("far_times").alias("more"),
                      F.sum(F.col("far_times") * F.log10(F.col("count") + 1)).alias("more_logs")))
    rare = (scored.select("row", F.explode(F.arrays_zip("rare", "rare_times")).alias("run"))
            .select("row", F.col("run.rare").alias("code"), "run.rare_times"))
    asked = staged(rare.select("code").distinct(), "asked")
    rare_scores = (rare.join(run_logs(asked, runs), "code").groupBy("row")
                   .agg(F.sum(F.col("rare_times") * F.col("log")).alias("rare_score")))
    return (scored.join(looked_up, "row", "left").join(rare_scores, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
         - F.col("n_tokens") * F.log10(F.lit(float(tokens + kinds + 1)))).alias("base_score"),
        (F.col("near_score") + F.coalesce("rare_score", F.lit(0.0))).alias("score")))
