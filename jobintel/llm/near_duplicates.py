"""Near-duplicate documents by bottom-k sketches of their word shingles.

Every document keeps the ``SKETCH`` smallest of its shingle hashes, all from one hash function.
Inverted lists of the kept values bring together documents that may be alike, a sketch of their union
estimates how much, and the full shingle sets decide.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobintel.llm.common import map_batches, same, staged
from jobintel.llm.components import components
from jobintel.llm.shingles import shingle_set

SKETCH = 128
LEAST_PERCENT = 85
# Pairs whose sketches agree in fewer values than the least similarity lets expect, by so many standard
# deviations, are not looked at: when lists are made, and when a pair is estimated.
LISTED_DEVIATIONS = 4.1
ESTIMATE_DEVIATIONS = 4.5


def least_share(least_percent: float, deviations: float) -> float:
    """Share of sketch values that documents of the least similarity have in common, or more."""
    alike = least_percent / 100
    return alike - deviations * math.sqrt(alike * (1 - alike) / SKETCH)


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, n_shingles, set_digest, sketch`` for every row of ``docs``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = [shingle_set(text) for text in part.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1),
                     pa.array([len(own) for own in sets], pa.int64()),
                     pa.array([hashlib.blake2b(own.tobytes(), digest_size=16).hexdigest()
                               for own in sets]),
                     pa.array([own[:SKETCH] for own in sets], pa.list_(pa.int64()))],
                    names=["doc_id", "text_hash", "n_shingles", "set_digest", "sketch"])

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"), rows,
        "doc_id long, text_hash long, n_shingles long, set_digest string, sketch array<long>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``id, shingles`` of ``docs`` with columns ``id, text``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([shingle_set(text) for text in
                                               part.column(1).to_pylist()], pa.list_(pa.int64()))],
                    names=["id", "shingles"])

    return map_batches(docs.select("id", "text"), rows, "id long, shingles array<long>")


def listed_values(classes: DataFrame, least_percent: float) -> DataFrame:
    """Inverted lists: ``value, id, common`` for the rarest values of each sketch.

    Documents that agree in a known share of their values have at least one of the rarest others in
    common, so only those are listed. Values that many documents have, from passages they all
    quote, then bring nobody together unless a document consists of little else. ``common`` is high
    for documents made of frequent values, like the original of many edited copies.
    """
    values = classes.select("id", F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    known = (values.join(shared, "value").groupBy("id")
             .agg(F.sort_array(F.collect_list(F.struct("df", "value"))).alias("values"),
                  F.sum(F.ln("df")).alias("common")))
    size = F.size("sketch")
    sampled = F.floor(size * least_share(least_percent, LISTED_DEVIATIONS))
    # A sketch that holds the whole set has an exact least overlap, also with a larger set's sketch,
    # which may lack as many common values as the larger set has beyond ``SKETCH``.
    whole = F.ceil(F.least(size * least_percent / 100,
                           SKETCH - size * (100 - least_percent) / least_percent) - 1e-6)
    common = F.when(F.col("n_shingles") <= SKETCH, whole).otherwise(sampled).cast("int")
    # Values of no other document are the rarest of all and fill the first places.
    places = size - common + 1 - (size - F.size("values"))
    return (known.join(classes.select("id", "sketch", "n_shingles"), "id").where(places > 0)
            .select("id", "common", F.explode(F.slice("values", F.lit(1), places)).alias("entry"))
            .select("entry.value", "id", "common"))


def estimated(left: Column, right: Column) -> Column:
    """Jaccard similarity of two sets from the sketch of their union."""
    union = F.slice(F.sort_array(F.array_union(left, right)), 1, SKETCH)
    return F.size(F.array_intersect(union, F.array_intersect(left, right))) / F.size(union)


def verified(pairs: DataFrame, sets: DataFrame, least_percent: float,
             classes: DataFrame | None = None) -> DataFrame:
    """Those of ``pairs`` (``a, b``) whose full sets are alike enough.

    With ``classes``, pairs that their sketches show to be too different are left out first.
    """
    def both(kind: DataFrame, column: str, of: DataFrame) -> DataFrame:
        return (of.join(kind.select(F.col("id").alias("a"), F.col(column).alias("left")), "a")
                .join(kind.select(F.col("id").alias("b"), F.col(column).alias("right")), "b"))

    likely = pairs if classes is None else (
        both(classes, "sketch", pairs)
        .where(estimated(F.col("left"), F.col("right"))
               >= least_share(least_percent, ESTIMATE_DEVIATIONS)).select("a", "b"))
    common = F.size(F.array_intersect("left", "right"))
    return (both(sets, "shingles", likely)
            .where(100 * common >= least_percent * (F.size("left") + F.size("right") - common))
            .select("a", "b"))


def remaining_pairs(lists: DataFrame, sets: DataFrame, found: DataFrame,
                    least_percent: float) -> DataFrame:
    """Pairs from ``lists`` that can still join different components of ``found``.

    A shingle that no other listed document has cannot be shared. With ``m`` shareable shingles, two
    documents have at most ``min(m)`` in common, which rules out most pairs within a large
    group of edited copies before any is formed. A pair comes from its smallest common value only.
    """
    single = (sets.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle")
              .agg(F.count(F.lit(1)).alias("df"), F.min("id").alias("id")).where("df = 1")
              .groupBy("id").agg(F.count(F.lit(1)).alias("own")))
    members = (sets.select("id", F.size("shingles").alias("n")).join(single, "id", "left")
               .join(found.withColumnRenamed("node", "id"), "id", "left")
               .select("id", "n", (F.col("n") - F.coalesce("own", F.lit(0))).alias("m"),
                       F.coalesce("component", "id").alias("component"))
               .where(100 * F.col("m") >= least_percent * F.col("n")))
    values = lists.groupBy("id").agg(F.collect_set("value").alias("values"))
    entries = staged(lists.select("value", "id").join(members, "id").join(values, "id"), "entries")
    left, right = entries.alias("left"), entries.alias("right")
    most = F.least("left.m", "right.m")
    return (left.join(right, (F.col("left.value") == F.col("right.value"))
                      & (F.col("left.id") < F.col("right.id"))
                      & (F.col("left.component") != F.col("right.component"))
                      & (100 * most >= least_percent * (F.col("left.n") + F.col("right.n") - most))
                      & (F.array_min(F.array_intersect("left.values", "right.values"))
                         == F.col("left.value")))
            .select(F.col("left.id").alias("a"), F.col("right.id").alias("b")))


def near_duplicates(docs: DataFrame, least_percent: float = LEAST_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` as ``grouped_texts`` finds them."""
    return grouped_texts(docs, least_percent).drop("text_hash")


def grouped_texts(docs: DataFrame, least_percent: float) -> DataFrame:
    """``doc_id, text_hash, n_shingles, component_id, kept`` for every row of ``docs``.

    Documents are linked when their sets of five-word shingles (A-Z in lower case) have a Jaccard
    similarity of ``least_percent`` or more, and everything that links reach is one component, named
    after its smallest ``doc_id``; that document is ``kept``. Texts that are NULL or have no
    words are linked with nothing. Equal sets form one class, which takes part once, so copies cost
    nothing further. Different texts with one id are judged each for itself, told apart by
    ``text_hash``; rows with the same id and text are kept or dropped together. Rows without an id are
    compared too; a component of such rows alone keeps one text and has no ``component_id``.

    Links are found in two steps. First each list's members are compared with one of them only, the
    most typical. Pairs that could still connect different components follow. No link is lost
    beyond the odds given at ``LISTED_DEVIATIONS``.
    """
    sketched = staged(sketches(docs), "sketches")
    filled = sketched.where("n_shingles > 0")
    classes = (filled.groupBy("set_digest").agg(
        F.min("doc_id").alias("first_id"),
        F.coalesce(F.min_by("text_hash", "doc_id"), F.min("text_hash")).alias("first_hash"))
        .withColumn("id", F.xxhash64("set_digest")))
    firsts = staged(classes.alias("classes").join(filled.alias("docs"), (
        F.col("classes.set_digest") == F.col("docs.set_digest"))
        & F.col("first_id").eqNullSafe(F.col("doc_id")) & (F.col("first_hash") == F.col("text_hash")))
        .select("classes.*", "sketch", "docs.n_shingles").dropDuplicates(["id"]), "classes")

    lists = listed_values(firsts, least_percent)
    typical = (lists.groupBy("value").agg(F.count(F.lit(1)).alias("members"),
                                          F.max(F.struct("common", "id")).alias("typical"))
               .where("members > 1").select("value", F.col("typical.id").alias("typical")))
    lists = staged(lists.join(typical, "value"), "lists")
    listed = (lists.select("id").distinct().join(firsts.select("id", "first_id", "first_hash"), "id"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = staged(shingle_sets(texts.join(listed, F.col("doc_id").eqNullSafe(F.col("first_id"))
                                          & (F.xxhash64("text") == F.col("first_hash")))
        .select("id", "text")).dropDuplicates(["id"]), "sets")

    stars = lists.where("id <> typical").select(F.col("id").alias("a"), F.col("typical").alias("b"))
    links = staged(verified(stars.distinct(), sets, least_percent, firsts), "links")
    found = components(links)
    # What the bound on shareable shingles leaves is so alike that an estimate would rule out nothing.
    more = verified(remaining_pairs(lists, sets, found, least_percent), sets, least_percent)
    found = components(links.union(more))

    placed = (firsts.join(found.withColumnRenamed("node", "id"), "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    first = F.struct(F.col("first_id").isNull().alias("unnamed"), "first_id", "first_hash")
    names = placed.groupBy("component").agg(F.min(first).alias("first"))
    named = placed.join(names, "component").select(
        "set_digest", F.col("first.first_id").alias("kept_id"),
        F.col("first.first_hash").alias("kept_hash"))
    wordless = F.col("n_shingles") == 0
    return (sketched.alias("docs").join(named.alias("named"), same("docs", "named", ["set_digest"]),
                                        "left")
            .select("doc_id", "text_hash", "n_shingles",
                    F.when(wordless, F.col("doc_id")).otherwise(F.col("kept_id")).alias("component_id"),
                    (wordless | (F.col("doc_id").eqNullSafe(F.col("kept_id"))
                                 & (F.col("text_hash") == F.col("kept_hash")))).alias("kept")))
