"""Texts as numpy arrays: whole batches are hashed word by word or byte by byte without a Python loop over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SLICE_BYTES = 1 << 18
_BYTES = np.arange(256)
ASCII_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
ASCII_LOWER = (_BYTES >= 97) & (_BYTES <= 122)
# Letters, digits and every byte of a non-ASCII character.
WORD_BYTES = ASCII_UPPER | ASCII_LOWER | ((_BYTES >= 48) & (_BYTES <= 57)) | (_BYTES >= 128)
# Everything but space, tab, newline, vertical tab, form feed and carriage return.
NON_SPACE_BYTES = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
_FOLD = np.where(ASCII_UPPER, _BYTES + 32, _BYTES)
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2^64, grown to the longest slice seen."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, SLICE_BYTES + 1)
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up, cls.down


def slices(texts: list[str | None], most: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of UTF-8 texts of about ``most`` bytes, with the index of the first; a longer text is a run of its own."""
    run: list[bytes] = []
    first = size = 0
    for i, text in enumerate(texts):
        data = text.encode() if isinstance(text, str) else b""
        if run and size + len(data) > most:
            yield first, run
            run, first, size = [], i, 0
        run.append(data)
        size += len(data) + 1
    if run:
        yield first, run


class Words:
    """The words of a run of texts: ``hashes`` in text order; those of text i are ``offsets[i]:offsets[i + 1]``.

    ``data`` holds the texts with one newline after each; ``starts`` and ``ends`` are the words' places in it.
    """

    def __init__(self, run: list[bytes], letters: np.ndarray = WORD_BYTES, fold_case: bool = True):
        self.data = np.frombuffer(b"\n".join([*run, b""]), np.uint8)
        inside = np.zeros(len(self.data) + 2, np.int8)
        inside[1:-1] = letters[self.data]
        edges = np.diff(inside)
        self.starts, self.ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        up, down = _Powers.get(len(self.data) + 1)
        codes = (_CODES[_FOLD] if fold_case else _CODES)[self.data]
        codes *= up[: len(codes)]
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes, out=sums[1:])
        self._sums, self._down = sums, down
        self.hashes = self.span_hashes(self.starts, self.ends)
        bounds = np.zeros(len(run) + 1, np.int64)
        np.cumsum([len(x) + 1 for x in run], out=bounds[1:])
        self.offsets = np.searchsorted(self.starts, bounds)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of byte spans; equal bytes give equal hashes wherever they stand."""
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def stems(self, size: int) -> np.ndarray:
        """Hashes of the first ``size`` bytes of each word, distinct from those of whole words."""
        return ~self.span_hashes(self.starts, np.minimum(self.ends, self.starts + size))

    def texts(self) -> np.ndarray:
        """For each word the index of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


class HashIndex:
    """Finds 64-bit keys in a fixed sorted set: one table slot answers almost every lookup, a binary search the rest."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.bits = max(10, int(len(keys)).bit_length() + 2)
        self.table = np.full(1 << self.bits, -1, np.int32)
        slots = self._slots(keys)
        self.table[slots] = np.arange(len(keys), dtype=np.int32)
        self.shared = np.zeros(1 << self.bits, bool)
        self.shared[slots[self.table[slots] != np.arange(len(keys))]] = True

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(_BASE)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key in the set, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1, np.int32)
        slots = self._slots(keys)
        found = self.table[slots]
        wrong = self.keys[found] != keys
        found[wrong] = -1
        again = np.flatnonzero(wrong & self.shared[slots])
        if len(again):
            at = np.minimum(np.searchsorted(self.keys, keys[again]), len(self.keys) - 1)
            found[again] = np.where(self.keys[at] == keys[again], at, -1)
        return found
