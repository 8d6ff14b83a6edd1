"""Token alignment against laying every pair of tokens side by side."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from jobintel.llm.alignment import align_documents
from jobintel.llm.tokenizing import ByteLevelTokenizer, read_piece_model, read_vocabulary

TEXTS = ["The quick brown fox, unbelievably quick!", "The quick brown fox", "  two  spaces\tand\n\nlines ",
         "naïve Zürich 東京 🙂🙂 é", "<|endoftext|> and </s> are text", "a▁b", "x" * 3000, " " * 400,
         "ünïcödé" * 50, " non breaking space", "nul\x00byte", "0x41 <0x41>", "", None]


def byte_level_names():
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + at): byte for at, byte in enumerate(hidden)}


def side_by_side(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    names, found = byte_level_names(), []
    for text in texts:
        a = [(number, bytes(names[c] for c in first.id_to_token(number)))
             for number in first.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = [(number, bytes([int(piece[3:5], 16)]) if second.is_byte(number) else piece.replace("▁", " ").encode())
             for number in (second.encode(text) if text else []) for piece in [second.id_to_piece(number)]]
        if {b"".join(own for _, own in side) for side in (a, b)} != {f" {text}".encode()}:
            a = b = []
        spans = []
        for side in (a, b):
            at = 0
            spans.append([(number, at, at := at + len(own)) for number, own in side])
        shared = sorted({stop for *_, stop in spans[0]} & {stop for *_, stop in spans[1]})
        groups = ["|".join(",".join(str(number) for number, _, stop in side if low < stop <= high)
                           for side in spans) for low, high in zip([0, *shared], shared)]
        links = [(one, other) for one, low, high in spans[0] for other, start, stop in spans[1]
                 if low < stop and start < high]
        found.append((len(a), len(b), groups, links))
    counts = Counter(pair for *_, links in found for pair in set(links))
    best = {}
    for (one, _), count in counts.items():
        best[one] = max(best.get(one, 0), count)
    return [(a, b, len(groups), len(links), sum(counts[pair] == best[pair[0]] for pair in links),
             sum(counts[pair] for pair in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "")
            for a, b, groups, links in found]


def test_alignment_matches_laying_tokens_side_by_side(spark):
    rows = [(at if at % 5 else None, text) for at, text in enumerate(TEXTS)] + [(1, TEXTS[1])] * 2
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id int, text string, n_a int").repartition(3)
    found = align_documents(docs, read_vocabulary("byte_bpe_50k.json"),
                            read_piece_model("piece_bpe_32k.model"))
    want = [(doc_id, *figures) for (doc_id, _), figures in zip(rows, side_by_side([text for _, text in rows]))]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, want))
    assert sum(row[1] == 0 for row in want) == 3


def test_millions_of_spaces_are_encoded():
    tokenizer = ByteLevelTokenizer(read_vocabulary("byte_bpe_50k.json"))
    ids = tokenizer.encode("a" + " " * 2_000_000 + "b")
    assert b"".join(tokenizer.token_bytes[number] for number in ids) == b"a" + b" " * 2_000_000 + b"b"
