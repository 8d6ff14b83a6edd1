"""Order MinHash: text fingerprints that see both which phrases two texts share and their order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobintel.llm.common import WORD, staged

# A fingerprint has up to BINS marks; each stands for the PAIR smallest k-mers of its bin.
BINS = 64
PAIR = 2
# About this many k-mers per bin are looked at, so that long texts need not be sorted whole.
PER_BIN = 16
HASH_BITS = 63
# Stands for a NULL id in joins.
NO_ID = -(1 << 63)


def numbered_kmers(text: Column) -> Column:
    """Hashes of the text's k-mers, three words from each word on, in text order.

    Equal k-mers are told apart by their occurrence number, so a repeated phrase counts as often
    as it occurs. The last ones are shorter, which gives even a single word a k-mer.
    """
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    positive = F.lit((1 << HASH_BITS) - 1)

    def hashes(own: Column) -> Column:
        return F.transform(own, lambda word, at: F.xxhash64(
            word, F.get(own, at + 1), F.get(own, at + 2)).bitwiseAND(positive))

    def numbered(kmers: Column) -> Column:
        ordered = F.sort_array(F.transform(
            kmers, lambda h, at: F.struct(h.alias("hash"), at.alias("at"))))
        return let(ordered, from_runs)

    def from_runs(ordered: Column) -> Column:
        # Equal hashes are neighbours here; each run of them is numbered from 0.
        starts = F.filter(F.transform(ordered, lambda k, at: F.when(
            (at == 0) | (k["hash"] != F.get(ordered, at - 1)["hash"]), at)), lambda at: at.isNotNull())
        occurrence = let(starts, lambda begin: F.flatten(F.transform(
            begin, lambda at, run: F.sequence(
                F.lit(0), F.coalesce(F.get(begin, run + 1), F.size(ordered)) - at - 1))))
        renamed = let(occurrence, lambda times: F.transform(ordered, lambda k, at: F.struct(
            k["at"].alias("at"), F.when(F.get(times, at) == 0, k["hash"]).otherwise(
                F.xxhash64(k["hash"], F.get(times, at)).bitwiseAND(positive)).alias("hash"))))
        return F.transform(F.sort_array(renamed), lambda k: k["hash"])

    return let(let(words, hashes), lambda kmers: F.when(
        F.size(F.array_distinct(kmers)) == F.size(kmers), kmers).otherwise(numbered(kmers)))


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def order_minhash(text: Column) -> Column:
    """The marks of a text: an array of at most ``BINS`` integers, empty without words.

    One hash function serves all bins. In each bin the smallest k-mers are chosen, put back in
    text order and hashed together, so a mark survives only if both stay and keep their order.
    """
    def marks(kmers: Column) -> Column:
        share = F.least(F.lit(1.0), F.lit(float(BINS * PER_BIN)) / F.greatest(F.size(kmers), F.lit(1)))
        limit = share * float((1 << HASH_BITS) - 1)
        low = F.filter(F.transform(kmers, lambda h, at: F.when(h <= limit, F.struct(
            F.pmod(h, F.lit(BINS)).alias("bin"), h.alias("hash"), at.alias("at")))),
            lambda k: k.isNotNull())
        return let(F.sort_array(low), tuples)

    def tuples(ordered: Column) -> Column:
        def mark(k: Column, at: Column) -> Column:
            after = F.get(ordered, at + 1)
            first = (at == 0) | (F.get(ordered, at - 1)["bin"] != k["bin"])
            alone = after.isNull() | (after["bin"] != k["bin"])
            pair = (F.when(alone, F.hash(k["bin"], k["hash"]))
                    .when(k["at"] < after["at"], F.hash(k["bin"], k["hash"], after["hash"]))
                    .otherwise(F.hash(k["bin"], after["hash"], k["hash"])))
            return F.when(first, pair)

        return F.filter(F.transform(ordered, mark), lambda m: m.isNotNull())

    return let(numbered_kmers(text), marks)


def likeness(left: Column, right: Column) -> Column:
    """Share of marks that two texts have in common, from 0 to 1; two texts without words are 1."""
    most = F.greatest(F.size(left), F.size(right))
    return F.when(most == 0, 1.0).otherwise(
        F.size(F.array_intersect(left, right)) / F.greatest(most, F.lit(1)))


def as_text(marks: Column) -> Column:
    return F.array_join(F.transform(marks, lambda m: F.lpad(F.hex(
        m.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def next_documents(keys: DataFrame, order: list[str]) -> DataFrame:
    """``keys`` (distinct rows) with ``next``: the row after it, descending; the last has the first.

    Rows are range-partitioned and linked within each range. Only the first row of every range is
    looked at across ranges.
    """
    down = [F.col(c).desc_nulls_last() for c in order]
    row = F.struct(*order)
    parts = keys.sparkSession.sparkContext.defaultParallelism * 4
    ranged = staged(keys.repartitionByRange(parts, *down)
                    .withColumn("_range", F.spark_partition_id()), "ranges")
    linked = ranged.withColumn("next", F.lead(row).over(Window.partitionBy("_range").orderBy(*down)))
    heads = ranged.groupBy("_range").agg(F.max_by(row, F.struct(*[
        F.struct(F.col(c).isNotNull(), F.col(c)) for c in order])).alias("head"))
    heads = heads.select("_range", F.coalesce(
        F.lead("head").over(Window.orderBy("_range")),
        F.first("head").over(Window.orderBy("_range"))).alias("head"))
    return (linked.alias("rows").join(heads.alias("heads"), "_range")
            .select(*[f"rows.{c}" for c in keys.columns],
                    F.coalesce("rows.next", "heads.head").alias("next")))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited one, with how alike they are.

    The edited text has its last ``floor(n / 2)`` characters replaced by the first as many of the
    next document, descending by ``doc_id``; after the last comes the first. Returns ``doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``. A NULL text
    is an empty one, a NULL id comes last. Rows that share an id are told apart by their text; a
    row repeated in full counts once as a neighbour and is returned as often as it occurs.
    """
    key = ["id_key", "text_hash"]
    body = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id_key"),
                        F.xxhash64(body).alias("text_hash"), body.alias("text"))
    marked = staged(texts.select(*key, F.length("text").alias("n_chars"),
                                 order_minhash(F.col("text")).alias("marks")), "marks")
    distinct = marked.dropDuplicates(key)
    links = next_documents(distinct.select(*key), key).select(
        *key, F.col("next.id_key").alias("next_id"), F.col("next.text_hash").alias("next_hash"))
    following = distinct.select(F.col("id_key").alias("next_id"), F.col("text_hash").alias("next_hash"),
                                F.col("marks").alias("next_marks"))
    pairs = (distinct.join(links, key).join(following, ["next_id", "next_hash"])
             .withColumn("near_next", likeness(F.col("marks"), F.col("next_marks")))
             .drop("next_marks"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    # Both joins shuffle the same columns of the texts by the same key, so that is done once.
    tails = (texts.withColumnsRenamed({"id_key": "next_id", "text_hash": "next_hash"})
             .join(pairs, ["next_id", "next_hash"])
             .select(*key, "n_chars", "marks", "near_next",
                     F.col("text").substr(F.lit(1), half).alias("tail")).dropDuplicates(key))
    edited = texts.join(tails, key).select(
        F.nullif("id_key", F.lit(NO_ID)).alias("doc_id"), "n_chars", "marks", "near_next",
        F.concat(F.col("text").substr(F.lit(1), F.col("n_chars") - half), F.col("tail"))
        .alias("edited"))
    return (edited.withColumn("edited_marks", order_minhash(F.col("edited")))
            .select("doc_id", F.col("n_chars").cast("long").alias("n_chars"),
                    F.sha2("edited", 256).alias("edited_sha256"),
                    as_text(F.col("marks")).alias("fingerprint"),
                    as_text(F.col("edited_marks")).alias("edited_fingerprint"),
                    likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"), "near_next"))
