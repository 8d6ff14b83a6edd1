"""Prediction by partial matching (PPM): how probable a text is under a trie of byte contexts.

The trie holds every run of up to ``ORDER + 1`` bytes seen in training with its count, as sorted
arrays of integers, one per length. A byte is predicted from the longest context known. If it never
followed that context, an escape is paid and the next shorter context is asked, without the
bytes that the longer one already offered (symbol exclusion).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

ORDER = 5
# Runs of this many bytes are few in any corpus, so every part of a divided trie holds them all.
SHORT = 3
END = b"\n"
SLICE = 1 << 18
SYMBOLS = 256


def training_bytes(text: str | None) -> bytes:
    """What is predicted: words with A-Z in lower case, single spaces and an end mark."""
    return b" ".join((text or "").encode().lower().split()) + END


def tail(values: np.ndarray, symbols: int) -> np.ndarray:
    """The last ``symbols`` bytes of each coded run."""
    return values & np.uint64((1 << (8 * symbols)) - 1)


def coded_runs(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every byte with the ``ORDER`` bytes before it, as one integer, and the number of its text.

    Zero bytes stand before a text's start. Long input comes in slices, so memory stays bounded.
    """
    filler = b"\0" * ORDER
    data = np.frombuffer(b"".join(filler + text for text in texts), np.uint8)
    starts = np.cumsum([0] + [len(text) + ORDER for text in texts])
    for start in range(ORDER, len(data), SLICE):
        part = data[start - ORDER:start + SLICE].astype(np.uint64)
        runs = part[ORDER:].copy()
        for back in range(1, ORDER + 1):
            runs |= part[ORDER - back:len(part) - back] << np.uint64(8 * back)
        place = np.arange(start, start + len(runs))
        owner = np.searchsorted(starts, place, side="right") - 1
        real = place - starts[owner] >= ORDER
        yield runs[real], owner[real]


def merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``keys`` in order with their summed ``counts``."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


class Counts:
    """Distinct values with their numbers, merged as they come."""

    def __init__(self) -> None:
        self.keys, self.counts, self.waiting = np.empty(0, np.uint64), np.empty(0, np.int64), []

    def add(self, values: np.ndarray) -> None:
        self.waiting.append(np.unique(values, return_counts=True))
        if len(self.waiting) == 16:
            self.total()

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        """All values so far, in order, and how often each was added."""
        self.keys, self.counts = merged(np.concatenate([self.keys, *(k for k, _ in self.waiting)]),
                                        np.concatenate([self.counts, *(c for _, c in self.waiting)]))
        self.waiting = []
        return self.keys, self.counts


@dataclass
class Contexts:
    """Contexts of one length: their codes and what follows them.

    ``total`` and ``kinds`` count all bytes seen after a context and the different ones;
    ``left_total`` and ``left_kinds`` count what the next shorter context adds to that.
    """

    codes: np.ndarray
    total: np.ndarray
    kinds: np.ndarray
    left_total: np.ndarray
    left_kinds: np.ndarray


class ByteModel:
    """A trained trie. ``runs`` are codes of ``ORDER + 1`` bytes with their training counts.

    A trie can be divided by the ``SHORT`` bytes before the last: with ``short``, the codes and counts of all runs of ``SHORT``
    bytes in order, ``runs`` may be those of some branches, and runs of these branches get the
    probability that the whole trie gives.
    """

    def __init__(self, runs: np.ndarray, counts: np.ndarray,
                 short: tuple[np.ndarray, np.ndarray] | None = None) -> None:
        self.runs, self.counts = [merged(runs, counts)[0]], [merged(runs, counts)[1]]
        for order in range(ORDER - 1, -1, -1):
            keys, sums = short if short and order == SHORT - 1 else merged(
                tail(self.runs[0], order + 1), self.counts[0])
            self.runs.insert(0, keys)
            self.counts.insert(0, sums)
        self.contexts: list[Contexts] = []
        self.owners: list[np.ndarray] = []
        for order, (keys, sums) in enumerate(zip(self.runs, self.counts)):
            codes = keys >> np.uint64(8)
            first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[:len(codes)])
            total = np.add.reduceat(sums, first).astype(float) if len(first) else np.empty(0)
            kinds = np.diff(np.append(first, len(codes))).astype(float)
            self.owners.append(np.repeat(np.arange(len(first)), kinds.astype(np.int64)))
            codes = codes[first]
            left_total, left_kinds = SYMBOLS - total, SYMBOLS - kinds
            if order:
                shorter = self.contexts[-1]
                offered = self.counts[order - 1][np.searchsorted(
                    self.runs[order - 1], tail(keys, order))]
                parent = np.searchsorted(shorter.codes, tail(codes, order - 1))
                left_total = shorter.total[parent] - (
                    np.add.reduceat(offered, first) if len(first) else 0)
                left_kinds = shorter.kinds[parent] - kinds
            self.contexts.append(Contexts(codes, total, kinds, left_total, left_kinds))

    def log10_of(self, runs: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each run after the bytes before it."""
        result = np.zeros(len(runs))
        open_, above = np.arange(len(runs)), np.full(len(runs), -1)
        for order in range(ORDER, -1, -1):
            contexts = self.contexts[order]
            if not len(contexts.codes) or not len(open_):
                continue
            wanted = tail(runs[open_], order + 1)
            at = np.minimum(np.searchsorted(self.runs[order], wanted), len(self.runs[order]) - 1)
            hit = self.runs[order][at] == wanted
            # A run that was found names its context; only for the others it is searched.
            here, missed = self.owners[order][at], np.flatnonzero(~hit)
            before = wanted[missed] >> np.uint64(8)
            here[missed] = np.minimum(np.searchsorted(contexts.codes, before),
                                      len(contexts.codes) - 1)
            known = hit.copy()
            known[missed] = contexts.codes[here[missed]] == before
            total, kinds = contexts.total[here], contexts.kinds[here]
            if order < ORDER:
                longer, escaped = self.contexts[order + 1], above >= 0
                total[escaped] = longer.left_total[above[escaped]]
                kinds[escaped] = longer.left_kinds[above[escaped]]
            result[open_[hit]] += np.log10(self.counts[order][at[hit]] / (total + kinds)[hit])
            # A context that adds no new byte to the longer one is passed at no cost.
            escape = known & ~hit & (kinds > 0)
            result[open_[escape]] += np.log10(kinds[escape] / (total + kinds)[escape])
            open_, above = open_[~hit], np.where(known, here, -1)[~hit]
        seen = self.contexts[0].kinds[0] if len(self.contexts[0].kinds) else 0
        result[open_] -= np.log10(max(1, SYMBOLS - seen))
        return result

    def score(self, texts: list[bytes]) -> np.ndarray:
        """log10 probability of each text."""
        total = np.zeros(len(texts))
        for runs, owner in coded_runs(texts):
            total += np.bincount(owner, self.log10_of(runs), len(texts))
        return total
