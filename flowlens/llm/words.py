"""Words of a text and their hashes, computed on whole texts inside Spark tasks."""

from __future__ import annotations

import re
import sys
from functools import cache

import numpy as np
import xxhash

_WORD = re.compile(r"\w+")
_STEP = 0x9E3779B97F4A7C15  # odd multiplier of the rolling hash
_INVERSE = pow(_STEP, -1, 1 << 64)
_PIECE = 1 << 16  # characters hashed at once; bounds memory for very long texts


class _WordHashes(dict):
    """Hash of each word seen; the memory it takes is bounded."""

    def __missing__(self, word):
        if len(self) > 1 << 19:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = _WordHashes()


def raw_words(text: str | None) -> list[bytes]:
    """Runs of characters other than space and \\t \\n \\v \\f \\r, unchanged, as UTF-8; a null text has none."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def plain_words(text: str | None) -> list[str]:
    """Lower-case words without punctuation, for comparing texts; a null text has none."""
    return _WORD.findall(text.lower()) if text else []


def word_hashes(words: list) -> np.ndarray:
    return np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a rolling hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@cache
def _powers_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    steps = np.full((2, size), [[_STEP], [_INVERSE]], np.uint64)
    steps[:, 0] = 1
    return tuple(np.cumprod(steps, axis=1, dtype=np.uint64))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the rolling hash's multiplier and of its inverse."""
    powers, back = _powers_to(1 << n.bit_length())
    return powers[:n], back[:n]


@cache
def _in_word() -> np.ndarray:
    """Whether a code point belongs to a word."""
    return np.fromiter((chr(c).isalnum() or c == ord("_") for c in range(sys.maxunicode + 1)), bool)


def _piece_hashes(piece: str) -> np.ndarray:
    values = np.frombuffer(piece.encode(), np.uint8) if piece.isascii() else np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = np.zeros(len(values) + 2, np.int8)
    inside[1:-1] = _in_word().take(values)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    powers, back = _powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=sums[1:])
    return mix((sums[edges[1::2]] - sums[edges[::2]]) * back[edges[::2]])


def plain_word_hashes(text: str | None) -> np.ndarray:
    """A hash of each of the text's ``plain_words``, without making the words."""
    lower = (text or "").lower()
    found, begin = [np.empty(0, np.uint64)], 0
    while begin < len(lower):
        end = lower.find(" ", begin + _PIECE)
        end = len(lower) if end < 0 else end
        found.append(_piece_hashes(lower[begin:end]))
        begin = end
    return np.concatenate(found)


class WindowHashes:
    """Hashes of runs of consecutive words, for any run length, from one prefix sum."""

    def __init__(self, hashes: np.ndarray):
        n = len(hashes)
        self.n = n
        powers, self._back = _powers(n)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(mix(hashes) * powers, dtype=np.uint64, out=self._sums[1:])

    def at(self, starts: np.ndarray, length: int) -> np.ndarray:
        return mix((self._sums[starts + length] - self._sums[starts]) * self._back[starts])

    def all(self, length: int) -> np.ndarray:
        return self.at(np.arange(max(0, self.n - length + 1)), length)
