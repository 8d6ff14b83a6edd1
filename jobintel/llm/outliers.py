"""Quality rules from text statistics: fixed limits, then robust multivariate outliers.

Documents of one language and source should look alike. Each gets a short vector of transformed
statistics, and a minimum-covariance-determinant (MCD) estimate of the group's centre and scatter
tells how far out it lies. That estimate rests on the most concentrated part of the group, so the
junk it is meant to find does not move it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobintel.llm.common import WORD, same, staged

BLANKS = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Share of each group that the estimate rests on, and concentration steps towards it.
CORE_SHARE = 0.75
STEPS = 4
# A group needs this many documents for an estimate of its own, ten for each of the five statistics;
# smaller ones are pooled.
MIN_GROUP = 50
# Squared distance beyond which a document is rejected. For five normal statistics one in a
# million lies beyond 36; real statistics have heavier tails.
MAX_DISTANCE = 100.0
# Least standard deviation assumed for each statistic, so that a group in which one hardly varies
# does not reject every document that differs a little.
LEAST_SPREAD = {"length": 0.3, "word_length": 0.08, "symbols": 0.05, "lines": 0.08, "repeats": 0.08}
FEATURES = list(LEAST_SPREAD)


def repeated_words(words: Column) -> Column:
    """Words that lie in a 3-word window found twice or more among ``words``.

    Windows are compared by 64-bit hashes. Sorted by hash and place, equal ones are neighbours;
    the places of those, in order again, cover three words each less what the next one covers.
    """
    windows = F.slice(F.transform(words, lambda word, at: F.struct(
        F.xxhash64(word, F.get(words, at + 1), F.get(words, at + 2)).alias("hash"),
        at.alias("at"))), F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))

    def covered(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda w, at: (w["hash"] == F.get(ordered, at - 1)["hash"])
                         | (w["hash"] == F.get(ordered, at + 1)["hash"]))
        places = F.sort_array(F.transform(twice, lambda w: w["at"]))
        return F.aggregate(places, F.struct(F.lit(0).alias("count"), F.lit(-3).alias("last")),
                           lambda seen, at: F.struct(
                               (seen["count"] + F.least(F.lit(3), at - seen["last"])).alias("count"),
                               at.alias("last")))["count"]

    return F.aggregate(F.array(F.sort_array(windows)), F.lit(0), lambda _, ordered: covered(ordered))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts for each document: ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``.

    ``n_dup_lines`` counts lines with a word that equal an earlier line. A NULL text counts as
    empty. ``text_hash`` tells apart rows that share an id.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select("doc_id", "lang", "source", F.xxhash64("text").alias("text_hash"),
                        text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
                        .alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    symbols = F.regexp_replace("text", r"[^#*$%&|<>]+", "")
    return split.select(
        "doc_id", "lang", "source", "text_hash", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(symbols).cast("long").alias("n_symbols"),
        F.aggregate(F.array(lines), F.lit(0), lambda _, own: F.size(own) - F.size(
            F.array_distinct(own))).cast("long").alias("n_dup_lines"),
        F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"))


def features() -> dict[str, Column]:
    """Statistics on scales where ordinary documents spread evenly: logarithms and roots."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "length": F.ln(words.cast("double")),
        "word_length": F.ln((F.col("word_chars") + 1) / words),
        "symbols": F.sqrt(F.col("n_symbols") / words),
        "lines": F.sqrt(F.col("n_dup_lines") / F.col("n_lines")),
        "repeats": F.sqrt(F.col("n_repeat_words") / words)}


def scatter(rows: DataFrame, groups: list[str]) -> DataFrame:
    """Centre ``m_i`` and Cholesky factor ``l_i_j`` of the covariance of each group's rows."""
    size = range(len(FEATURES))
    moments = rows.groupBy(*groups).agg(
        *[F.avg(f"x_{i}").alias(f"m_{i}") for i in size],
        *[F.covar_pop(f"x_{i}", f"x_{j}").alias(f"c_{i}_{j}") for i in size for j in range(i + 1)])
    for i in size:
        least = LEAST_SPREAD[FEATURES[i]] ** 2
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}")
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            # The added least variance keeps every pivot positive.
            factor = F.sqrt(F.greatest(rest + least, F.lit(least))) if i == j \
                else rest / F.col(f"l_{j}_{j}")
            moments = moments.withColumn(f"l_{i}_{j}", factor)
    return moments.drop(*[f"c_{i}_{j}" for i in size for j in range(i + 1)])


def with_distance(rows: DataFrame, estimate: DataFrame, groups: list[str]) -> DataFrame:
    """``rows`` with ``distance``, the squared Mahalanobis distance under their group's estimate."""
    size = range(len(FEATURES))
    own = rows.columns
    joined = (rows.alias("rows").join(estimate.alias("of"), same("rows", "of", groups), "left")
              .select("rows.*", *[F.col(f"of.{c}") for c in estimate.columns if c not in groups]))
    for i in size:
        rest = F.col(f"x_{i}") - F.col(f"m_{i}")
        for j in range(i):
            rest = rest - F.col(f"l_{i}_{j}") * F.col(f"z_{j}")
        joined = joined.withColumn(f"z_{i}", rest / F.col(f"l_{i}_{i}"))
    distance = sum((F.col(f"z_{i}") * F.col(f"z_{i}") for i in size), F.lit(0.0))
    return joined.select(*[c for c in own if c != "distance"], distance.alias("distance"))


def core(rows: DataFrame, groups: list[str]) -> DataFrame:
    """The ``CORE_SHARE`` of each group's rows with the least distance.

    The limit comes from a histogram of log distances, which has a bounded number of steps per
    group and gives the same limit on every run; rows on the limit's step all belong to the core.
    """
    step = F.floor(F.ln(F.col("distance") + 1e-6) * 100)
    rows = rows.withColumn("_step", step)
    steps = rows.groupBy(*groups, "_step").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*groups).orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    limits = (steps.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
              .withColumn("_all", F.sum("_rows").over(Window.partitionBy(*groups)))
              .where(F.col("_before") < F.col("_all") * CORE_SHARE)
              .groupBy(*groups).agg(F.max("_step").alias("_limit")))
    return (rows.alias("rows").join(limits.alias("limits"), same("rows", "limits", groups))
            .where(F.col("_step") <= F.col("_limit")).select("rows.*").drop("_step"))


def too_small(within: list[str], order: list[str]) -> Column:
    """Which groups, of ``_size`` documents each, are pooled with others of the same ``within``.

    These are the groups below ``MIN_GROUP``. If they do not reach it together, the smallest of the
    others joins them, so no pool is too small unless all there is would be.
    """
    before = F.coalesce(F.sum("_size").over(
        Window.partitionBy(*within).orderBy("_size", *order)
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (F.col("_size") < MIN_GROUP) | ((before > 0) & (before < MIN_GROUP))


def robust_distances(stats: DataFrame) -> DataFrame:
    """``stats`` with ``distance`` under the MCD estimate of its language and source.

    From medians and median deviations, each concentration step takes the rows nearest to the
    present centre and estimates anew from them; the determinant can only fall. Sources with
    fewer than ``MIN_GROUP`` documents in a language are estimated together, and what is still too
    small then is pooled across languages. The least variance of each statistic gives an estimate for
    any number of documents.
    """
    groups = ["_group"]
    rows = stats.select("*", *[column.alias(f"x_{i}") for i, column in enumerate(features().values())])
    # The numbers keep apart the hashes of groups in which a name is NULL.
    sizes = (rows.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("_size"))
             .withColumn("_own", F.when(too_small(["lang"], ["source"]), F.xxhash64(F.lit(1), "lang"))
                         .otherwise(F.xxhash64(F.lit(2), "lang", F.lit(2), "source"))))
    pools = (sizes.groupBy("_own").agg(F.sum("_size").alias("_size"))
             .select("_own", F.when(too_small([], ["_own"]), F.lit(0)).otherwise(F.col("_own"))
                     .alias("_group")))
    # Every step reads these few numbers a document again, so they are worked out once.
    rows = staged(rows.alias("rows").join(sizes.join(pools, "_own").alias("sizes"),
                                          same("rows", "sizes", ["lang", "source"]))
                  .select("rows.*", "_group"), "grouped")
    size = range(len(FEATURES))
    medians = rows.groupBy(*groups).agg(*[
        F.percentile_approx(f"x_{i}", F.lit(0.5), F.lit(1000)).alias(f"m_{i}") for i in size])
    spreads = (rows.alias("rows").join(medians.alias("of"), same("rows", "of", groups))
               .groupBy(*[F.col(f"rows.{g}") for g in groups])
               .agg(*[F.percentile_approx(F.abs(F.col(f"x_{i}") - F.col(f"m_{i}")), F.lit(0.5),
                                          F.lit(1000)).alias(f"_mad_{i}") for i in size]))
    start = (medians.alias("m").join(spreads.alias("s"), same("m", "s", groups)).select(
        "m.*", *[(F.greatest(F.col(f"_mad_{i}") * 1.4826, F.lit(LEAST_SPREAD[FEATURES[i]]))
                  if i == j else F.lit(0.0)).alias(f"l_{i}_{j}") for i in size for j in range(i + 1)]))
    estimate = staged(start, "scatter")
    for _ in range(STEPS):
        estimate = staged(scatter(core(with_distance(rows, estimate, groups), groups), groups),
                          "scatter")
    return with_distance(rows, estimate, groups).drop(*groups, *[f"x_{i}" for i in size])


def judge_documents(docs: DataFrame) -> DataFrame:
    """Every document's statistics with ``base_failed``, ``distance`` and ``kept``.

    ``base_failed``: fewer than ``MIN_WORDS`` words, or more than half of them in repeated 3-word
    windows; this holds for NULL and blank texts. ``kept`` is false for those and for documents
    farther out than ``MAX_DISTANCE``. Documents that fail the fixed limits have no say in
    what is usual. NULL languages and sources are groups like any other, repeated rows are judged
    one by one, and other columns are ignored.
    """
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    stats = staged(text_statistics(docs).withColumn("base_failed", failed), "statistics")
    passed = robust_distances(stats.where(~F.col("base_failed")))
    return passed.unionByName(
        stats.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    ).withColumn("kept", ~F.col("base_failed")
                 & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE))
