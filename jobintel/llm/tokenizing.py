"""Encoding whole texts quickly with public tokenizer files."""

from __future__ import annotations

import functools
import json
import os
import re
from array import array
from collections.abc import Callable

import tiktoken
from tokenizers import Tokenizer

# How byte-level vocabularies split a text before merging bytes.
BYTE_LEVEL_SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Words of printable ASCII without an apostrophe and of accented Latin-1 letters, in lower case, and
# how the word tokenizer divides them.
PLAIN_WORD = re.compile(r"[!-&(-~À-ÖØ-öø-ÿ]+")
PLAIN_PART = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
# Byte-level vocabularies write each byte as a character: itself if it is visible in Latin-1, else one
# from U+0100 on.
_HIDDEN = [byte for byte in range(256) if not (33 <= byte <= 126 or 161 <= byte <= 172 or byte >= 174)]
BYTE_NAMES = {byte: 256 + place for place, byte in enumerate(_HIDDEN)}


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """Contents of tokenizer file ``name`` in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def read_piece_model(name: str, folder: str | None = None) -> bytes:
    """Contents of sentencepiece model ``name``, which is read from the same folder."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def added_tokens(tokenizer_json: str) -> tuple[tuple[str, int], ...]:
    """Strings that a tokenizer takes as one token wherever they stand in a text, with their ids."""
    return tuple((token["content"], token["id"]) for token in json.loads(tokenizer_json)["added_tokens"])


class Remembered(dict):
    """Results of ``find`` by key, each computed when it is first asked for.

    Memory is bounded: a store of ``most`` entries is set aside, and those still in use return from
    there to the new one.
    """

    def __init__(self, find: Callable[[bytes | str], bytes], most: int) -> None:
        super().__init__()
        self.find, self.most, self.earlier = find, most, {}

    def __missing__(self, key: bytes | str) -> bytes:
        if len(self) >= self.most:
            self.earlier = dict(self)
            self.clear()
        found = self[key] = self.earlier.get(key) or self.find(key)
        return found


class WordTokenizer:
    """Encodes with a tokenizer that drops white space, so that words do not affect each other.

    The ids of words, and of the letters, digits and signs that most words consist of, are
    remembered. Texts that contain an added token are left to the tokenizer as a whole.
    """

    def __init__(self, tokenizer_json: str, most: int = 500_000) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.added = [content.encode() for content, _ in added_tokens(tokenizer_json)]
        self.model = self.tokenizer.model
        self.words = Remembered(self._encode_word, most)
        self.parts = Remembered(self._encode_part, most)

    def _encode_part(self, part: str) -> bytes:
        if not part.isascii():
            part = part.encode().decode("latin-1").translate(BYTE_NAMES)
        return array("I", [token.id for token in self.model.tokenize(part)]).tobytes()

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode()
        if PLAIN_WORD.fullmatch(text):
            # Lower case is all that normalisation does here, and the parts are the pre-tokens.
            text = text.lower()
            return self.parts[text] if text.isalpha() else b"".join(
                map(self.parts.__getitem__, PLAIN_PART.findall(text)))
        return self._encode_text(text)

    def _encode_text(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: bytes) -> bytes:
        """Ids of a whole text, given in UTF-8, as little-endian unsigned 32-bit integers."""
        if any(token in text for token in self.added):
            return self._encode_text(text.decode())
        # bytes.split() cuts at ASCII white space only; all else is the tokenizer's own business.
        return b"".join(map(self.words.__getitem__, text.split()))


@functools.lru_cache(maxsize=1)
def word_tokenizer(tokenizer_json: str) -> WordTokenizer:
    """One tokenizer per worker process, so that later tasks find the words of earlier ones."""
    return WordTokenizer(tokenizer_json)


class ByteLevelTokenizer:
    """Encodes with a byte-level tokenizer file.

    Strings of special tokens in a text are ordinary text, or with ``special`` those tokens.
    Words are merged by a faster library wherever the file follows the usual rules. The file's own one takes
    over for other files, and for runs of white space too long for the faster one.
    """

    def __init__(self, tokenizer_json: str, special: bool = False) -> None:
        settings = json.loads(tokenizer_json)
        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.encode_special_tokens = not special
        named = {chr(BYTE_NAMES.get(byte, byte)): byte for byte in range(256)}
        added = dict(added_tokens(tokenizer_json))
        ranks = {bytes(map(named.__getitem__, token)): number
                 for token, number in settings["model"]["vocab"].items() if token not in added}
        own = {number: token for token, number in ranks.items()} | {
            number: token.encode() for token, number in added.items()}
        self.token_bytes = [own.get(number, b"") for number in range(max(own) + 1)]
        split, merges = settings["pre_tokenizer"] or {}, settings["model"]["merges"]
        in_order = all(settings["model"]["vocab"]["".join(pair if isinstance(pair, list) else pair.split(" "))]
                       == 256 + place for place, pair in enumerate(merges))
        usual = (in_order and settings["normalizer"] is None and split.get("type") == "ByteLevel"
                 and not split["add_prefix_space"] and split.get("use_regex", True))
        self.encoding = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks,
                                          special_tokens=added if special else {}) if usual else None

    def encode(self, text: str) -> list[int]:
        if self.encoding:
            try:
                return self.encoding.encode(text, allowed_special="all")
            except ValueError:  # its pattern gives up on a million spaces in a row
                pass
        return self.library.encode(text, add_special_tokens=False).ids


@functools.lru_cache(maxsize=2)
def byte_level_tokenizer(tokenizer_json: str, special: bool = False) -> ByteLevelTokenizer:
    """One tokenizer per worker process."""
    return ByteLevelTokenizer(tokenizer_json, special)
