"""Companies that compete for the same people, by the skills that their openings ask for."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobintel import config
from jobintel.functions.classify import skills
from jobintel.operators.lifecycle import company_display, company_key
from jobintel.operators.pages import ship_package
from jobintel.sources.tables import checkpointed

MOST_SIMILAR = 5
# Companies are compared in blocks of about this many, so a task never holds more than two blocks.
BLOCK = 2000
PAIRS = "company string, competitor string, similarity double, shared_skills int"


def skill_profiles(snapshot: DataFrame) -> DataFrame:
    """``company, profile``: how many of a company's openings ask for each canonical skill.

    Each posting counts once, as its latest run has it. Companies without a skill or a name are left out.
    """
    latest = F.max("run_date").over(Window.partitionBy("url_key"))
    rows = snapshot.withColumn("_latest", latest).where(F.col("run_date") == F.col("_latest")).select(
        "company", company_key().alias("ckey"), skills("title", "description").alias("skills"), F.lit(1).alias("_all"))
    rows = checkpointed(rows.where(F.col("ckey") != ""))
    asked = [F.count_if(F.array_contains("skills", skill)).alias(f"s{place}")
             for place, skill in enumerate(sorted(set(config.SKILL_ALIASES.values())))]
    profiles = rows.where(F.size("skills") > 0).groupBy("ckey").agg(*asked)
    return profiles.join(company_display(rows, ["_all"]), "ckey").select(
        "company", F.array(*[F.col(name) for name in profiles.columns[1:]]).alias("profile"))


def compare_blocks(names: list[str], ours: np.ndarray, others: list[str], theirs: np.ndarray,
                   most: int = MOST_SIMILAR) -> Iterator[tuple[str, str, float, int]]:
    """The ``most`` companies of one block whose profiles are closest to each company of another.

    Products are exact integers, so a pair has the same similarity in both directions.
    """
    products = ours @ theirs.T
    lengths = np.sqrt((ours ** 2).sum(1).astype(float)), np.sqrt((theirs ** 2).sum(1).astype(float))
    cosines = np.round(products / (lengths[0][:, None] * lengths[1]), 6)
    shared = (ours > 0).astype(int) @ (theirs > 0).T.astype(int)
    for row, name in enumerate(names):
        found = [(-cosines[row, at], others[at], int(shared[row, at]))
                 for at in np.flatnonzero(products[row]) if others[at] != name]
        for negative, other, skills_shared in sorted(found)[:most]:
            yield name, other, -float(negative), skills_shared


def talent_competitors(snapshot: DataFrame, most: int = MOST_SIMILAR, block: int = BLOCK) -> DataFrame:
    """For each company the ``most`` others with the most similar mix of skills.

    Similarity is the cosine of the profiles; companies that share no skill are never listed. Every block of
    companies meets every other once, and keeps only the best of each company.
    """
    profiles = checkpointed(skill_profiles(snapshot))
    blocks = -(-profiles.count() // block) or 1
    dealt = (profiles.withColumn("block", F.pmod(F.xxhash64("company"), F.lit(blocks))).groupBy("block")
             .agg(F.collect_list("company").alias("companies"), F.collect_list("profile").alias("profiles")))
    met = dealt.withColumn("met", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(
        dealt.select(F.col("block").alias("met"), F.col("companies").alias("others"),
                     F.col("profiles").alias("theirs")), "met").select("companies", "profiles", "others", "theirs")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("company", pa.string()), ("competitor", pa.string()), ("similarity", pa.float64()),
                            ("shared_skills", pa.int32())])
        for batch in batches:
            for row in range(batch.num_rows):
                names, ours, others, theirs = (column[row].as_py() for column in batch.columns)
                found = list(compare_blocks(names, np.array(ours), others, np.array(theirs), most))
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, pair)) for pair in found], schema=schema)

    ship_package(snapshot.sparkSession)
    rank = F.row_number().over(Window.partitionBy("company").orderBy(F.desc("similarity"), "competitor"))
    return (met.mapInArrow(compare, PAIRS).withColumn("rank", rank).where(F.col("rank") <= most)
            .select("company", "rank", "competitor", "similarity", "shared_skills"))
