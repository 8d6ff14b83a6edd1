"""Word shingles of a text as 64-bit hashes, for set comparisons in worker processes."""

from __future__ import annotations

import numpy as np
import xxhash

WORDS_PER_SHINGLE = 5
_FACTORS = np.array([xxhash.xxh64_intdigest(b"word", seed=place) | 1
                     for place in range(WORDS_PER_SHINGLE)], dtype=np.uint64)


class WordHashes(dict):
    """64-bit hash of each word's bytes; emptied when it holds ``max_words``."""

    max_words = 400_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.max_words:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_HASHES = WordHashes()


def mixed(values: np.ndarray) -> np.ndarray:
    """``values`` spread evenly over 64 bits, one to one."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def word_hashes(text: str | None) -> np.ndarray:
    """The hash of each word of a text, with A-Z in lower case."""
    # On bytes, lower() changes A-Z only and split() cuts at ASCII white space only.
    words = (text or "").encode().lower().split()
    return np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes, as signed integers, of the text's runs of five words, with A-Z in lower case.

    A text of fewer words has one shingle, the whole of it; one without words has none.
    """
    hashes = word_hashes(text)
    if not len(hashes):
        return np.empty(0, np.int64)
    runs = max(1, len(hashes) - WORDS_PER_SHINGLE + 1)
    total = np.full(runs, min(len(hashes), WORDS_PER_SHINGLE), np.uint64)
    for place, factor in enumerate(_FACTORS[:len(hashes)]):
        total += hashes[place:place + runs] * factor
    return np.unique(mixed(total).view(np.int64))
