"""Token files: every document a zstandard frame of its own, all sharing one dictionary.

A file set is a Parquet table of blocks. A block holds the frames of consecutive documents, back to
back in ``frames``, with the index to reach one of them: ids, token counts and frame ends. Blocks
name the dictionary by its hash; the dictionary lies in a table beside them, and so does an index of
how many tokens come before each block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobintel.llm.common import map_batches, running_total
from jobintel.llm.tokenizing import word_tokenizer

END_ID = 1
DICTIONARY_BYTES = 64 * 1024
# The dictionary is fitted on about this many documents, none longer than SAMPLE_CHARS: it only
# helps short frames. All documents are written in full, whatever the sample.
SAMPLE_DOCUMENTS = 1000
SAMPLE_CHARS = 16_000
BLOCK_BYTES = 1 << 20
BLOCKS = ("part int, block int, first_doc_id long, last_doc_id long, tokens long, "
          "dictionary_sha256 string, doc_ids array<long>, token_counts array<long>, "
          "frame_ends array<long>, frames binary")
INDEX = "part int, block int, start long"


def train_dictionary(docs: DataFrame, tokenizer_json: str, end_id: int = END_ID) -> bytes:
    """A zstandard dictionary for serialized id arrays of short documents.

    Takes a bounded sample by hash, so a rerun trains the same dictionary. A table with too
    little text to train on gives the sampled bytes themselves, which serve as a raw dictionary.
    """
    short = docs.where(F.length("text") <= SAMPLE_CHARS)
    share = F.lit(min(1.0, SAMPLE_DOCUMENTS / max(1, docs.count())))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    texts = [row["text"] for row in
             short.where(draw < share).select("doc_id", "text").orderBy("doc_id", "text")
             .limit(2 * SAMPLE_DOCUMENTS).collect()]
    end = np.array([end_id], dtype="<u4").tobytes()
    samples = [word_tokenizer(tokenizer_json).encode(text.encode()) + end for text in texts]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = END_ID) -> None:
    """Encode every whole text and write it below ``path`` in ascending ``doc_id`` order.

    Each document ends with ``end_id``; a NULL text has no other token. Rows without an id come
    first, and repeated rows are written as often as they occur. Texts are range-partitioned by id
    and encoded once, in their final order; long documents get frames as long as they need.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    dictionary = train_dictionary(docs, tokenizer_json, end_id)
    digest = hashlib.sha256(dictionary).hexdigest()
    shared = spark.sparkContext.broadcast((tokenizer_json, dictionary))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, words = shared.value
        encoder = word_tokenizer(tokenizer)
        compressor = zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(words) if words else None)
        end, part = np.array([end_id], dtype="<u4").tobytes(), TaskContext.get().partitionId()
        block, ids, counts, ends, frames = 0, [], [], [], bytearray()

        def closed() -> pa.RecordBatch:
            first = next((own for own in ids if own is not None), None)
            row = (part, block, first, ids[-1], sum(counts), digest, ids, counts, ends, bytes(frames))
            kinds = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.string(),
                     *[pa.list_(pa.int64())] * 3, pa.binary())
            return pa.RecordBatch.from_arrays(
                [pa.array([value], kind) for value, kind in zip(row, kinds)],
                names=[field.split()[0] for field in BLOCKS.split(", ")])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                coded = encoder.encode(text or b"") + end
                frames += compressor.compress(coded)
                ids.append(doc_id)
                counts.append(len(coded) // 4)
                ends.append(len(frames))
                if len(frames) >= BLOCK_BYTES:
                    yield closed()
                    block, ids, counts, ends, frames = block + 1, [], [], [], bytearray()
        if ids:
            yield closed()

    spark.createDataFrame([(digest, dictionary)], "sha256 string, dictionary binary") \
        .write.parquet(f"{path}/dictionary")
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", F.xxhash64("text")).select("doc_id", F.col("text").cast("binary"))
    (map_batches(ordered, blocks, BLOCKS)
     .write.option("compression", "none").parquet(f"{path}/blocks"))
    sizes = spark.read.schema(BLOCKS).parquet(f"{path}/blocks").select("part", "block", "tokens")
    parts = (sizes.groupBy("part").agg(F.sum("tokens").alias("tokens"))
             .withColumn("before", F.coalesce(F.sum("tokens").over(
                 Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    (running_total(sizes, ["part"], "block", "tokens", "inside").alias("sizes")
     .join(parts.alias("parts"), "part")
     .select("part", "block", (F.col("inside") + F.col("before")).alias("start"))
     .write.parquet(f"{path}/index"))


def read_token_files(spark: SparkSession, path: str, doc_id: int | None = None) -> DataFrame:
    """Documents of a file set: ``doc_id, start, n_tokens, token_bytes``, read from its frames.

    ``token_bytes`` holds the ids as little-endian unsigned 32-bit integers, ``start`` is the number
    of tokens in all documents before. With ``doc_id``, only the block that covers it is read and
    only its frame is decompressed.
    """
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    if doc_id is not None:
        blocks = blocks.where((F.col("first_doc_id") <= doc_id) & (F.col("last_doc_id") >= doc_id))
    dictionaries = {row["sha256"]: bytes(row["dictionary"]) for row in
                    spark.read.parquet(f"{path}/dictionary").collect()}
    shared = spark.sparkContext.broadcast(dictionaries)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = {digest: zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(words) if words else None)
            for digest, words in shared.value.items()}
        for batch in batches:
            for row in range(batch.num_rows):
                start, digest, ids, counts, ends, frames = (
                    column[row].as_py() if at < 5 else column[row].as_buffer()
                    for at, column in enumerate(batch.columns))
                begin, rows = 0, []
                for own, count, stop in zip(ids, counts, ends):
                    if doc_id is None or own == doc_id:
                        coded = readers[digest].decompress(frames[begin:stop])
                        rows.append((own, start, count, coded))
                    start, begin = start + count, stop
                for at in range(0, len(rows), 200):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, kind) for column, kind in zip(
                            zip(*rows[at:at + 200]),
                            (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                        names=["doc_id", "start", "n_tokens", "token_bytes"])

    found = blocks.join(spark.read.schema(INDEX).parquet(f"{path}/index"), ["part", "block"]).select(
        "start", "dictionary_sha256", "doc_ids", "token_counts", "frame_ends", "frames")
    return map_batches(found, documents,
                       "doc_id long, start long, n_tokens long, token_bytes binary")
