"""Words of many texts as 64-bit hashes, computed on whole Arrow columns.

A word is a run of bytes that are not separators.  Its hash is a polynomial
over its bytes, read off two prefix sums, so there is no Python step per word
but for the few that are longer than ``LONG_WORD``.
Texts are handled in slices of a few hundred kilobytes, which bounds memory;
a longer text is a slice of its own and is always read to its end.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
# Polynomials modulo 2**64 meet for certain long words, whatever their base.  Longer words than this are hashed one by one.
LONG_WORD = 64

WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Everything in ASCII but letters and digits; bytes of other scripts belong to words.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = np.ones((2, 1), dtype=np.uint64)


class Words(NamedTuple):
    """Word ``i`` has hash ``hashes[i]`` and fills bytes ``starts[i]:ends[i]`` of
    ``data``; text ``t`` has the words ``offsets[t]:offsets[t + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    sums: np.ndarray

    def stems(self, size: int) -> np.ndarray:
        """Hashes of the words' first ``size`` bytes (of all, where a word is shorter)."""
        ends = np.minimum(self.ends, self.starts + size)
        return mix((self.sums[ends] - self.sums[self.starts]) * _power_table(len(self.data) + 1)[1, self.starts])

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def unmix(x: np.ndarray) -> np.ndarray:
    """The value that ``mix`` turned into ``x``."""
    x = x ^ (x >> np.uint64(31)) ^ (x >> np.uint64(62))
    x = x * np.uint64(pow(0x94D049BB133111EB, -1, 1 << 64))
    x = x ^ (x >> np.uint64(27)) ^ (x >> np.uint64(54))
    x = x * np.uint64(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))
    return x ^ (x >> np.uint64(30)) ^ (x >> np.uint64(60))


def ngrams(hashes: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """Hash of the ``n`` words starting at each position (``len - n + 1`` values)."""
    size = max(len(hashes) - n + 1, 0)
    if not size:
        return np.empty(0, dtype=np.uint64)
    total = np.full(size, seed, dtype=np.uint64)
    factor = np.uint64(0xD1342543DE82EF95 + 2 * seed)
    for i in range(n):
        total = total * factor + hashes[i : i + size]
    return mix(total)


def same_text(offsets: np.ndarray, n: int) -> np.ndarray:
    """Positions whose ``n`` following words (itself included) lie in one text."""
    words = int(offsets[-1])
    inside = np.ones(max(words - n + 1, 0), dtype=bool)
    for back in range(1, n):
        cut = offsets[1:-1] - back
        inside[cut[(cut >= 0) & (cut < len(inside))]] = False
    return np.flatnonzero(inside)


def _power_table(n: int) -> np.ndarray:
    global _powers
    if _powers.shape[1] < n:
        steps = np.ones((2, max(n, SLICE_BYTES + 1)), dtype=np.uint64)
        steps[0, 1:], steps[1, 1:] = _BASE, _INVERSE
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    if fold_case:
        values[65:91] = values[97:123]
    return values


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    return ends.astype(np.int64), np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8)


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of at most ``max_bytes`` together, one text at least."""
    if not len(texts):
        return
    ends, _ = _buffers(texts)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(ends, ends[low] + max_bytes, side="right")) - 1)
        yield low, high
        low = high


def words_of(texts: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = False) -> Words:
    """The words of texts without nulls; ``fold_case`` treats A-Z as a-z."""
    bounds, buffer = _buffers(texts)
    data = buffer[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    word = inside[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    filled = bounds[:-1] < bounds[1:]
    heads, tails = bounds[:-1][filled], bounds[1:][filled] - 1
    first[heads], last[tails] = word[heads], word[tails]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    powers = _power_table(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[fold_case][data] * powers[0, : len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers[1, starts])
    for i in np.flatnonzero(ends - starts > LONG_WORD).tolist():
        piece = data[starts[i] : ends[i]].tobytes()
        hashes[i] = int.from_bytes(blake2b(piece.lower() if fold_case else piece, digest_size=8).digest(), "little")
    return Words(hashes, np.searchsorted(starts, bounds), starts, ends, data, sums)


def counted(parts: Iterator[np.ndarray], most: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """``key`` and ``n``: how often each key occurs, gathered over about ``most`` keys at a time.

    Counting before the shuffle keeps frequent keys from reaching one task in
    great numbers.  A key may come up in several batches.
    """
    keys, counts, waiting, size = np.empty(0, np.int64), np.empty(0, np.int64), [], 0

    def merge() -> tuple[np.ndarray, np.ndarray]:
        new, n = np.unique(np.concatenate([np.empty(0, np.int64), *waiting]), return_counts=True)
        both, place = np.unique(np.append(keys, new), return_inverse=True)
        return both, np.bincount(place, np.append(counts, n), minlength=len(both)).astype(np.int64)

    for part in parts:
        waiting.append(part)
        size += len(part)
        if size >= most // 2:
            keys, counts = merge()
            waiting, size = [], 0
            if len(keys) >= most:
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["key", "n"])
                keys, counts = keys[:0], counts[:0]
    keys, counts = merge()
    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["key", "n"])
