"""Corpus operators against brute force on small made-up documents, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from jobintel.llm import (
    chats,
    fingerprints,
    near_duplicates,
    outliers,
    packing,
    passages,
    sharding,
    text_scores,
    token_files,
)
from jobintel.llm.components import components
from jobintel.llm.ppm import ByteModel, Counts, coded_runs, training_bytes
from jobintel.llm.tokenizing import ByteLevelTokenizer, WordTokenizer, read_vocabulary

SCHEMA = "doc_id long, text string, lang string, source string, shard string, size int"


def made_up_texts() -> list[tuple]:
    """Random words with exact and near copies, a shared passage and rows that lack something."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdeghiklmnorstu") for _ in range(draw.randint(2, 8)))
    sentence = lambda n: " ".join(word() for _ in range(n)).capitalize() + "."
    texts = [" ".join(sentence(draw.randint(6, 14)) for _ in range(draw.randint(2, 14)))
             for _ in range(60)]
    passage = " ".join(sentence(12) for _ in range(5))
    texts += [texts[3], texts[3].upper(), texts[4] + " more", f"{texts[5]} {passage}",
              f"{texts[6]} {passage}", "one", "", "   ", "x " * 3000, "same line\n" * 40]
    rows = [(number, text, draw.choice(["en", "de"]), draw.choice("abc"), "clash", 1)
            for number, text in enumerate(texts)]
    return [*rows, (100, None, None, None, None, None), (None, "no id " * 30, "en", "a", "", 2),
            rows[0]]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_number_every_row_and_grow_by_moving_into_the_new_one(docs, nothing, rows):
    placed = sharding.shard_documents(docs, [1.0] * 4, [1.0] * 5).collect()
    assert len(placed) == len(rows)
    for shard in range(4):
        slots = sorted(row["slot"] for row in placed if row["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert all(row["grown_shard"] in (row["shard"], 4) for row in placed)
    assert sharding.shard_documents(nothing, [1.0]).count() == 0


def test_shard_weights_are_followed(spark):
    ids = spark.range(20_000).select(sharding.rendezvous_shard(F.col("id"), [1.0, 3.0]).alias("s"))
    assert abs(ids.where("s = 1").count() / 20_000 - 0.75) < 0.02


def test_mix_takes_repeated_rows_and_missing_ids_no_more_than_twice(spark):
    text = lambda name: " ".join(f"{name}{at}" for at in range(60))
    rows = [(1, text("a"), "s")] * 4 + [(None, text(name), "s") for name in "bcdefg"]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").localCheckpoint()
    assert left.count() == 7
    taken = [row["text"] for row in corpus_pipeline.mix_sources(spark, left, "").collect()]
    assert len(taken) in (10, 11) and max(map(taken.count, taken)) == 2


def test_packed_pieces_rebuild_every_document(docs, nothing):
    tokenizer = read_vocabulary("byte_bpe_50k.json")
    pieces = packing.pack_documents(docs, tokenizer, length=64, with_ids=True).collect()
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {row["doc_id"]: row["text"] or "" for row in docs.collect() if row["doc_id"] != 0}
    for doc_id, text in texts.items():
        own = sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["piece"])
        ids = np.frombuffer(b"".join(piece["token_ids"] for piece in own), "<u2").tolist()
        assert ids == [*reference.encode(text, add_special_tokens=False).ids, 0]
        assert all(piece["length"] == 64 for piece in own[1:])
    sequences: dict = {}
    for piece in pieces:
        sequences.setdefault(piece["sequence_id"], []).append((piece["offset"], piece["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= sum(piece["length"] for piece in pieces) / 64 * 1.02 + 1
    assert packing.pack_documents(nothing, tokenizer).count() == 0


def test_sequences_follow_the_training_order(spark):
    draw = random.Random(6)
    rows = [(number, "a " * draw.randint(5, 90), number / 6000) for number in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, position double")
    pieces = packing.pack_documents(docs, read_vocabulary("byte_bpe_50k.json"), length=64,
                                    position="position").collect()
    last = max(piece["sequence_id"] for piece in pieces)
    assert last < sum(piece["length"] for piece in pieces) / 64 * 1.03
    assert {piece["sequence_id"] for piece in pieces} == set(range(last + 1))
    assert all(abs(piece["sequence_id"] / last - piece["doc_id"] / 6000) < 0.06 for piece in pieces)
    places = sorted((piece["sequence_id"], piece["offset"], piece["length"]) for piece in pieces)
    for (sequence, offset, size), (after, start, _) in zip(places, places[1:]):
        assert start == (offset + size if after == sequence else 0) and offset + size <= 64


def test_fullest_combination_matches_exhaustive_search():
    draw = random.Random(1)
    for _ in range(200):
        counts = {draw.randint(1, 12): draw.randint(1, 3) for _ in range(4)}
        room, sums = draw.randint(1, 40), {0}
        for size, copies in counts.items():
            sums = {s + size * n for s in sums for n in range(copies + 1)}
        chosen = packing.fullest_combination(counts, room)
        assert all(copies <= counts[size] for size, copies in chosen.items())
        assert sum(size * n for size, n in chosen.items()) == max(s for s in sums if s <= room)


def test_token_files_give_back_the_tokenizers_ids(spark, docs, tmp_path):
    name = "word_bpe_49k.json"
    token_files.write_token_files(docs, str(tmp_path / "files"), read_vocabulary(name))
    read = token_files.read_token_files(spark, str(tmp_path / "files")).collect()
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    texts = {row["doc_id"]: row["text"] or "" for row in docs.collect()}
    assert len(read) == docs.count()
    start = 0
    for row in sorted(read, key=lambda row: row["start"]):
        ids = np.frombuffer(row["token_bytes"], "<u4").tolist()
        assert ids == [*reference.encode(texts[row["doc_id"]], add_special_tokens=False).ids, 1]
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        start += len(ids)
    assert token_files.read_token_files(spark, str(tmp_path / "files"), 7).count() == 1


def test_added_tokens_inside_a_text_get_their_own_ids():
    # Made-up texts that contain the strings of added tokens.
    texts = ["one<|endoftext|>two", "a  <|endoftext|>  b", "<|startoftext|> x <|ENDOFTEXT|>", "plain"]
    words, level = read_vocabulary("word_bpe_49k.json"), read_vocabulary("byte_bpe_50k.json")
    fast = WordTokenizer(words)
    encoding = ByteLevelTokenizer(level, special=True)
    for text in texts:
        assert np.frombuffer(fast.encode(text.encode()), "<u4").tolist() == Tokenizer.from_str(
            words).encode(text, add_special_tokens=False).ids
        assert encoding.encode(text) == Tokenizer.from_str(
            level).encode(text, add_special_tokens=False).ids


def counted(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    counts = Counts()
    for part, _ in coded_runs(texts):
        counts.add(part)
    return counts.total()


def shingles(text: str | None) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[at:at + 5]) for at in range(max(1, len(words) - 4))) if words \
        else frozenset()


def test_near_duplicates_match_all_pairs(docs, nothing, rows):
    found = {row["doc_id"]: row for row in near_duplicates.near_duplicates(docs).collect()}
    sets = {row[0]: shingles(row[1]) for row in rows if row[0] is not None}
    group = {doc_id: doc_id for doc_id in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {doc_id: new if of == old else of for doc_id, of in group.items()}
    for doc_id, own in sets.items():
        assert found[doc_id]["n_shingles"] == len(own)
        assert found[doc_id]["component_id"] == group[doc_id]
        assert found[doc_id]["kept"] == (group[doc_id] == doc_id)
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_pipeline_drops_documents_alike_in_four_fifths(spark):
    words = [f"word{at}" for at in range(104)]
    # 100 shingles each, of which 90 are shared: a similarity of 90 / 110, or 0.82.
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(
        words[:94] + [f"other{at}" for at in range(10)]))], "doc_id long, text string")
    assert near_duplicates.near_duplicates(docs, 85).where("kept").count() == 2
    assert [row["doc_id"] for row in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
            ] == [1]


def test_near_duplicates_keep_clean_texts_with_repeated_or_missing_ids(spark):
    text = lambda name: " ".join(f"{name}{at}" for at in range(60))
    rows = [(1, text("a")), (1, text("b")), (2, text("a") + " end"), (3, text("c")),
            (None, text("c") + " end"), (None, text("d")), (None, text("e")),
            (None, text("e") + " end"), (4, text("f")), (5, text("g")), (5, text("f") + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    left = {(row["doc_id"], row["text"][0]) for row in kept}
    assert left == {(1, "a"), (1, "b"), (3, "c"), (None, "d"), (None, "e"), (4, "f"), (5, "g")}
    assert len(kept) == len(left)


def test_components_follow_long_chains(spark):
    edges = [(at, at + 1) for at in range(40)] + [(100, 102), (102, 101)]
    found = {row["node"]: row["component"] for row in
             components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {at: 0 for at in range(41)} | {100: 100, 101: 100, 102: 100}


def test_repeated_passages_stay_once_with_their_offsets(docs, rows):
    cut = {row["doc_id"]: row for row in passages.remove_repeated_passages(docs).collect()}
    assert cut[64]["text"] != rows[64][1] and len(cut[64]["text"]) < len(rows[6][1]) + 5
    assert cut[63]["text"].endswith(rows[63][1][-300:])
    assert cut[10]["text"] == rows[10][1] and cut[100]["text"] is None
    for number, text, *_ in rows:
        if text is not None:
            spans = cut[number]["kept_spans"]
            assert "".join(text[s["start"]:s["end"]] for s in spans) == cut[number]["text"]


def test_word_score_is_exact_and_byte_model_is_a_distribution(docs, rows):
    scored = text_scores.score_documents(docs).collect()
    held = lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 if doc_id is not None else False
    tokens = lambda text: [*(text or "").lower().split(), None]
    counts: dict = {}
    for doc_id, text, *_ in rows:
        for token in [] if held(doc_id) else tokens(text):
            counts[token] = counts.get(token, 0) + 1
    total = sum(counts.values())
    texts = {row[0]: row[1] for row in rows}
    for row in scored:
        own = tokens(texts[row["doc_id"]])
        expected = sum(np.log10((counts.get(t, 0) + 1) / (total + len(counts) + 1)) for t in own)
        assert row["base_score"] == pytest.approx(expected)
        assert row["n_known"] == sum(t in counts for t in own) and row["train_tokens"] == total
    model = ByteModel(*counted([b"abracadabra\n", b"abacus\n"]))
    for before in (b"\0\0\0\0\0", b"racad", b"zzzab", b"zzzzz"):
        context = int.from_bytes(before, "big") << 8
        runs = np.array([context | symbol for symbol in range(256)], np.uint64)
        assert (10 ** model.log10_of(runs)).sum() == pytest.approx(1.0, abs=0.02)


@pytest.mark.parametrize("near", [0, 300, 4_000_000])
def test_text_scores_use_every_training_run(docs, rows, monkeypatch, near):
    monkeypatch.setattr(text_scores, "NEAR_RUNS", near)
    monkeypatch.setattr(text_scores, "RUNS_A_TASK", 1000)
    scored = text_scores.score_documents(docs).collect()
    held = {row["doc_id"] for row in scored if row["held_out"]}
    assert held
    model = ByteModel(*counted([training_bytes(row[1]) for row in rows if row[0] not in held]))
    texts = {row[0]: training_bytes(row[1]) for row in rows}
    for row in scored:
        assert row["score"] == pytest.approx(model.score([texts[row["doc_id"]]])[0])


def test_fingerprints_compare_with_the_edited_text(docs, rows):
    found = {row["doc_id"]: row for row in fingerprints.compare_with_edits(docs).collect()}
    order = sorted((row for row in dict.fromkeys(rows) if row[0] is not None), reverse=True,
                   key=lambda row: row[0])
    for (number, text, *_), after in zip(order, order[1:]):
        text, half = text or "", len(text or "") // 2
        edited = text[:len(text) - half] + (after[1] or "")[:half]
        assert found[number]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert found[60]["fingerprint"] == found[3]["fingerprint"] != found[4]["fingerprint"]
    assert found[10]["near_edited"] > found[10]["near_next"]


def test_statistics_and_outliers(docs, nothing):
    judged = {row["doc_id"]: row for row in outliers.judge_documents(docs).collect()}
    assert judged[69]["n_dup_lines"] == 39 and judged[69]["base_failed"]
    assert judged[68]["n_repeat_words"] == judged[68]["n_words"] == 3000
    assert judged[100]["n_words"] == 0 and not judged[100]["kept"]
    assert outliers.judge_documents(nothing).count() == 0


def test_outlier_steps_do_not_group_documents_again(spark):
    docs = spark.createDataFrame([(i, "en", "web", f"word{i} and more " * 30) for i in range(60)],
                                 "doc_id long, lang string, source string, text string")
    plan = outliers.judge_documents(docs)._jdf.queryExecution().optimizedPlan().toString()
    # Small groups are pooled by windows; what follows reads the result.
    assert "Join" in plan and "Window" not in plan


def test_robust_distance_finds_symbol_junk(spark):
    draw = random.Random(3)
    text = lambda end: " ".join("".join(draw.choice("abcdefgh") for _ in range(6)) + end
                                for _ in range(draw.randint(80, 400)))
    rows = [(number, text("$$$" if number % 10 == 0 else ""), "en", "a") for number in range(400)]
    judged = outliers.judge_documents(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {row["doc_id"] for row in judged.where("NOT kept").collect()} == set(range(0, 400, 10))


def test_rare_languages_get_distances_too(spark):
    draw = random.Random(4)
    text = lambda end: " ".join("".join(draw.choice("abcdefgh") for _ in range(6)) + end
                                for _ in range(draw.randint(80, 400)))
    langs = ["en"] * 300 + ["fr"] * 70 + ["is"] * 5 + [None] * 3
    junk = {7, 310, 320, 372, 376}
    rows = [(number, text("$$$" if number in junk else ""), lang, "ab"[number % 2])
            for number, lang in enumerate(langs)]
    judged = outliers.judge_documents(spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string")).collect()
    assert all(row["distance"] is not None for row in judged)
    assert {row["doc_id"] for row in judged if not row["kept"]} == junk


def test_events_fold_and_control_strings_survive(spark):
    # A made-up chat: a discarded draft, an edit, and texts that look like template marks.
    log = [(1, 0, 1, "delta", "user", "<|end|> \\l "), (1, 1, 1, "delta", "user", "[INST]"),
           (1, 2, 2, "delta", "assistant", "draft"), (1, 3, 2, "regenerate", "assistant", None),
           (1, 4, 2, "delta", "assistant", "teh"), (1, 5, 2, "edit", "assistant", "the "),
           (1, 6, 2, "delta", "assistant", "</s>"), (1, 6, 2, "delta", "assistant", "</s>")]
    events = spark.createDataFrame(
        log, "conv_id long, seq long, message_id long, kind string, role string, text string")
    rendered = chats.render_chats(chats.fold_events(events))
    turns = rendered.select(chats.read_turns(chats.formatted_text(F.col("segments")))).first()[0]
    assert [tuple(turn) for turn in turns] == [
        ("user", "<|end|> \\l [INST]"), ("assistant", "the </s>")]
    digests = chats.chat_digests(rendered).first()
    assert digests["loss_sha256"] == hashlib.sha256(b"the </s>").hexdigest()


def prose(draw, words):
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 9))) for _ in range(words))


def test_an_outlier_among_few_documents_is_found(spark):
    draw = random.Random(4)
    rows = [(number, "en", "s", prose(draw, 80)) for number in range(39)]
    rows.append((39, "en", "s", prose(draw, 80).replace(" ", "$$$ ")))
    judged = outliers.judge_documents(
        spark.createDataFrame(rows, "doc_id long, lang string, source string, text string")).collect()
    assert {row["doc_id"] for row in judged if not row["kept"]} == {39}


def test_millions_of_spaces_are_packed(spark):
    docs = spark.createDataFrame([(1, "a" + " " * 2_000_000 + "b"), (2, None)], "doc_id long, text string")
    pieces = packing.pack_documents(docs, read_vocabulary("byte_bpe_50k.json")).collect()
    assert {piece["doc_id"] for piece in pieces} == {1, 2}
    assert all(piece["offset"] + piece["length"] <= packing.SEQUENCE_LENGTH for piece in pieces)


def test_the_whole_pipeline_takes_tables_with_columns_of_any_name(spark, tmp_path):
    draw = random.Random(9)
    line = prose(draw, 60)
    texts = [prose(draw, 120) for _ in range(30)]
    texts += [texts[0], texts[1] + " again", f"{texts[2]}\n{line}", f"{prose(draw, 120)}\n{line}", "short", None]
    names = ["text_hash", "row_key", "position", "kept", "rows", "start", "length", "spans", "copies", "size", "row"]
    docs = spark.createDataFrame(
        [(number, text, "en", f"s{number % 3}", *names) for number, text in enumerate(texts)],
        "doc_id long, text string, lang string, source string, " + ", ".join(f"{name} string" for name in names))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {piece["doc_id"] for piece in pieces}
    assert kept and not kept & {30, 31, 34, 35}
    tokenizer = Tokenizer.from_str(read_vocabulary("byte_bpe_50k.json"))
    written = {doc_id: tokenizer.decode(np.frombuffer(next(
        piece["token_ids"] for piece in pieces if piece["doc_id"] == doc_id), "<u2").tolist()[:-1]) for doc_id in kept}
    assert sum(line in text for text in written.values()) <= 1
    assert all(text.strip() in texts[doc_id] for doc_id, text in written.items())
