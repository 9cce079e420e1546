"""Whole-column word splitting and hashing on Arrow text buffers.

Words are runs of characters other than space, tab, newline, vertical tab, form
feed and carriage return. Everything works on numpy arrays over the UTF-8 bytes,
so no Python object is made for a word. Hashes are 64-bit, equal on every
machine, and made from a random table and a random odd base.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_RANDOM = np.random.default_rng(20_240_401)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]
_BASE = int(_RANDOM.integers(1, 2**62)) * 2 + 1
_INVERSE = pow(_BASE, -1, 2**64)
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _powers(which: str, base: int, size: int) -> np.ndarray:
    if len(_POWERS[which]) < size:
        steps = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _POWERS[which] = np.cumprod(steps)
    return _POWERS[which][:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of consecutive texts: word w spans data[start[w]:end[w]]; text t holds words first[t]:first[t + 1]."""

    data: np.ndarray
    text_start: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def split_words(texts: pa.Array, fold_case: bool = True) -> Words:
    """Split a string array into hashed words; null texts have none. fold_case lowers A-Z only."""
    texts = texts.fill_null("") if texts.null_count else texts
    size = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    _, offsets, raw = texts.buffers()
    at = np.frombuffer(offsets, size)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(raw, np.uint8)[at[0] : at[-1]] if raw is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    at = at - at[0]
    solid = ~_SPACE[data]
    opens, closes = solid.copy(), solid.copy()
    if len(data):
        opens[1:] &= ~solid[:-1]
        closes[:-1] &= ~solid[1:]
        edges = at[(at > 0) & (at < len(data))]
        opens[edges] = solid[edges]
        closes[edges - 1] = solid[edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _CODES)[data] * _powers("up", _BASE, len(data)), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _powers("down", _INVERSE, len(data) + 1)[start])
    return Words(data, at, start, end, np.searchsorted(start, at), hashes)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about `limit` bytes of text each, or one longer text."""
    lengths = texts.cast(pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary())
    sizes = np.nan_to_num(pa.compute.binary_length(lengths).to_numpy(zero_copy_only=False)).astype(np.int64)
    low, held = 0, 0
    for row, size in enumerate(sizes.tolist()):
        if row > low and held + size > limit:
            yield low, row
            low, held = row, 0
        held += size
    if len(sizes) > low:
        yield low, len(sizes)


def word_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of `length` consecutive words; with fewer words, of the whole sequence as one."""
    length = min(length, len(hashes))
    if not length:
        return hashes[:0]
    runs = np.full(len(hashes) - length + 1, length, np.uint64)
    for k in range(length):
        runs = (runs * _STEP) + hashes[k : len(hashes) - length + 1 + k]
    return mix(runs)


def distinct_runs(words: Words, length: int) -> Iterator[np.ndarray]:
    """For each text, the sorted set of its word runs; see word_runs."""
    runs = word_runs(words.hashes, length)
    for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if high - low < length:
            yield word_runs(words.hashes[low:high], length)
        else:
            found = np.sort(runs[low : high - length + 1])
            yield found[np.append(True, found[1:] != found[:-1])]
