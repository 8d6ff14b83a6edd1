"""Phrase mining against counting every phrase one by one."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from jobintel.llm import phrases


def brute_force(rows, least, top):
    counts = defaultdict(Counter)
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for start in range(len(words)):
                for stop in range(start + 1, min(start + 5, len(words)) + 1):
                    counts[lang or "und"][tuple(words[start:stop])] += 1
    out = []
    for lang, found in counts.items():
        n = sum(count for phrase, count in found.items() if len(phrase) == 1)
        candidates = {phrase for phrase, count in found.items() if len(phrase) > 1 and count >= least}
        inside = {part for whole in candidates for size in range(2, len(whole))
                  for start in range(len(whole) - size + 1)
                  if found[part := whole[start:start + size]] <= found[whole]}
        scored = []
        for phrase in candidates - inside:
            score, _, left, right = min(
                (1000 * found[phrase] * n // (found[phrase[:cut]] * found[phrase[cut:]]), cut,
                 found[phrase[:cut]], found[phrase[cut:]]) for cut in range(1, len(phrase)))
            scored.append((-score, -found[phrase], " ".join(phrase).encode(), left, right))
        out += [(lang, rank, phrase.decode(), -a, left, right, n, -score) for rank, (
            score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_collocations_match_counting_every_phrase(spark):
    draw = random.Random(5)
    words = ["the", "The", "of", "ÉTÉ", "été", "a", "b c", "rare", "x\x1fy", "north", "sea"]
    rows = [(draw.choice(["en", "fr", None, "und"]),
             "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t", "  ", ". ", "\n", "\r\n", "\x0b"])
                     for _ in range(draw.randrange(60)))) for _ in range(300)]
    rows += [("en", "one long line that many pages share")] * 20 + [("en", None), ("fr", ""), (None, "?!")]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, n int").repartition(5)
    found = [tuple(row) for row in phrases.collocations(docs, least=6, top=40).collect()]
    assert sorted(found) == brute_force(rows, 6, 40)
    # Few counters are shared by many pairs; that must not change any count.
    shared = phrases.collocations(docs, least=6, top=40, pair_bits=15).collect()
    assert sorted(map(tuple, shared)) == brute_force(rows, 6, 40)


def test_no_documents_give_no_phrases(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert phrases.collocations(docs).collect() == []
