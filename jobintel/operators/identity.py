"""Query parameters of posting links: which identify an opening, and which merely describe a visit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobintel.functions.text import lstrip
from jobintel.functions.urls import url_key


def query_parameters(link: str) -> Column:
    """Names and values of a link's query as written; of a repeated name only the first value."""
    query = F.regexp_extract(link, r"(?s)^[^?#]*\?([^#]*)", 1)
    pairs = F.transform(F.split(query, "&"), lambda pair: F.struct(
        F.regexp_extract(pair, "(?s)^[^=]*", 0).alias("name"), F.regexp_extract(pair, "(?s)^[^=]*=(.*)$", 1).alias("value")))
    return F.filter(pairs, lambda pair, place: (pair["name"] != "") & (
        F.array_position(F.transform(pairs, lambda other: other["name"]), pair["name"]) == place + 1))


def identity_parameters(postings: DataFrame) -> DataFrame:
    """For each company and parameter, how well its values tell postings apart.

    ``merged_keys`` counts canonical links that stand for several openings in a run: two rows differ in value
    and title. That is so exactly when neither is the same in all rows, so the least and greatest of each
    decide it and no rows are paired. ``reused_values`` counts values that a canonical link has with
    several titles, as the pages of a list do.
    """
    rows = postings.select(
        "run_date", "company", "link", F.lower("title").alias("title"), url_key("link").alias("url_key"),
        F.explode(query_parameters("link")).alias("parameter")).select(
            "*", "parameter.value", F.col("parameter.name").alias("name")).drop("parameter")
    key = ["company", F.col("name").alias("parameter")]
    totals = rows.groupBy(*key).agg(F.countDistinct("link").alias("links"),
                                    F.countDistinct("value").alias("distinct_values"))
    titled = rows.where((lstrip("title") != "") & F.col("url_key").isNotNull())

    def varies(name: str) -> Column:
        return F.min(name) != F.max(name)

    merged = (titled.groupBy(*key, "run_date", "url_key").agg((varies("value") & varies("title")).alias("hit"))
              .groupBy("company", "parameter").agg(F.count_if("hit").alias("merged_keys")))
    reused = (titled.groupBy(*key, "url_key", "value").agg(varies("title").alias("hit"))
              .groupBy("company", "parameter").agg(F.count_if("hit").alias("reused_values")))
    return (totals.join(merged, ["company", "parameter"], "left").join(reused, ["company", "parameter"], "left")
            .na.fill(0, ["merged_keys", "reused_values"]))
