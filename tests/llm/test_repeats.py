"""Repeated passages and near-duplicates against plain walks over small made-up texts."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from jobintel.llm import near_duplicates, passages


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_every_repeated_line_goes_when_one_word_is_enough(spark):
    draw = random.Random(3)
    lines = ["Yes", "no", "a  B", "A b", "one two three four five six seven eight nine", "", "  ", "é ü"]
    texts = ["\n".join(draw.choice(lines) for _ in range(draw.randint(0, 9))) for _ in range(40)] + [None]
    seen, want = set(), []
    for text in texts:
        left = ""
        for line in re.findall(r"[^\n]*\n|[^\n]+", text or ""):
            unit = " ".join(line.lower().split())
            left += line if not unit or unit not in seen else ""
            seen.add(unit)
        want.append(None if text is None else left)
    found = passages.remove_repeated_passages(table(spark, texts), least_words=1).collect()
    assert [row["text"] for row in sorted(found, key=lambda row: row["doc_id"])] == want


def test_short_texts_and_openings_are_compared_too(spark):
    body = "These are more than eight words that both of the texts hold. "
    texts = ["one two. three four five", "One two.  three four FIVE", "one two. three four six",
             "Hello there.\n" + body, "Hello there.\n" + body + "Only here, with enough words to count on its own.",
             "Hello there.\nAnother text that goes on in a way of its own, to its end.", "ha. ha. ha.", "", None]
    found = {row["doc_id"]: row["text"] for row in
             passages.remove_repeated_passages(table(spark, texts)).collect()}
    changed = {1: "", 4: "Only here, with enough words to count on its own."}
    assert found == {at: changed.get(at, text) for at, text in enumerate(texts)}


def edited_texts(draw: random.Random) -> list[str]:
    texts = []
    for name in range(45):
        words = [f"w{name}x{at}" for at in range(draw.choice([3, 12, 60, 104, 130, 150, 170]))]
        texts.append(" ".join(words))
        for _ in range(3):
            cut = draw.randint(0, len(words) // 6)
            texts.append(" ".join(words[cut:] + [f"n{draw.random()}" for _ in range(draw.randint(0, 1 + len(words) // 12))]))
    return texts


def test_links_near_the_limit_are_found_at_every_size(spark):
    texts = edited_texts(random.Random(11))
    sets = [{tuple(words[at:at + 5]) for at in range(max(1, len(words) - 4))}
            for words in (text.split() for text in texts)]
    for least in (80, 85):
        group = list(range(len(texts)))
        for b in range(len(texts)):
            for a in range(b - b % 4, b):
                if 100 * len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b]):
                    old, new = max(group[a], group[b]), min(group[a], group[b])
                    group = [new if of == old else of for of in group]
        found = near_duplicates.near_duplicates(table(spark, texts), least).collect()
        assert {row["doc_id"]: row["component_id"] for row in found} == dict(enumerate(group))


def test_pages_of_one_template_are_not_listed_together(spark):
    template = " ".join(f"t{at}" for at in range(84))
    docs = table(spark, [f"{template} " + " ".join(f"own{page}x{at}" for at in range(20))
                         for page in range(300)])
    classes = near_duplicates.sketches(docs).withColumn("id", F.col("doc_id"))
    assert near_duplicates.listed_values(classes, 85).count() == 0
