"""Periodic stretches of words, found with an enhanced suffix array.

A square is a block of words said twice in a row. It is branching when the word after it
breaks the repetition, so each run of a period ends in exactly one branching square. Both
halves of it lie in one LCP interval whose depth is the length of the block. So each
interval is asked once: for the suffixes outside its largest child, is the suffix `depth`
words before or after in the interval too? That costs n log n memberships in the inverse
suffix array and no tree. Moving such a square to the left as long as the words agree gives
the whole run, and squares that give the same run are merged to its smallest period.

Many texts share one suffix array, since a word's first rank also depends on its text.
All steps work on whole numpy arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.llm.words import mix, slices, split_words

RUNS = "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string"
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def suffix_ranks(keys: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffix order of a sequence, and for each k the ranks of its stretches of 2**k items.

    ends[i] is where the text of item i ends; items of different texts have different keys.
    Two ranks of one level are equal only if the stretches are. Each level has one more entry, -1.
    """
    size = len(keys)
    order = np.argsort(keys, kind="stable")
    sorted_keys = keys[order]
    opens = np.append(True, sorted_keys[1:] != sorted_keys[:-1]) if size else np.zeros(0, bool)
    slots, levels, step = np.arange(size), [], 1
    rank = np.full(size + 1, -1)
    while True:
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(opens, np.arange(len(slots)), 0))]
        levels.append(rank.copy())
        alone = opens & np.append(opens[1:], True)
        slots = slots[~alone]
        if not len(slots):
            return order, levels
        at = order[slots]
        following = np.where(at + step < ends[at], rank[np.minimum(at + step, size)], -1)
        both = rank[at] * (size + 1) + following + 1
        by = np.argsort(both, kind="stable")
        order[slots], both = at[by], both[by]
        opens = np.append(True, both[1:] != both[:-1])
        step *= 2


def common_prefixes(order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Words that each suffix shares with the one before it in suffix order; 0 at both ends."""
    shared = np.zeros(len(order) + 1, np.int64)
    pairs = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]]) + 1
    one, two = order[pairs - 1], order[pairs]
    for k in range(len(levels) - 1, -1, -1):
        equal = (levels[k][one] == levels[k][two]) << k
        one, two = one + equal, two + equal
    shared[pairs] = two - order[pairs]
    return shared


def _reach(shared: np.ndarray, at: np.ndarray, step: int) -> np.ndarray:
    """The nearest place on one side of each `at` that holds a smaller value."""
    zeros = np.flatnonzero(shared == 0)
    longest = int(np.diff(zeros).max(initial=1))
    least, minima = shared, [shared]
    while 1 << len(minima) <= longest:
        gap = 1 << (len(minima) - 1)
        moved = np.zeros_like(least)
        if step < 0:
            moved[gap:] = least[:-gap]
        else:
            moved[:-gap] = least[gap:]
        least = np.minimum(least, moved)
        minima.append(least)
    value, place = shared[at], at + step
    for k in range(len(minima) - 1, -1, -1):
        place = np.where(minima[k][place] >= value, place + (step << k), place)
    return place


def branching_squares(order: np.ndarray, levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and half length of every branching square, some of them twice."""
    shared = common_prefixes(order, levels)
    cuts = np.flatnonzero(shared)
    if not len(cuts):
        return cuts, cuts
    left, right = _reach(shared, cuts, -1), _reach(shared, cuts, 1)
    by = np.lexsort((cuts, right, left))
    cuts, left, right = cuts[by], left[by], right[by]
    opens = np.append(True, (left[1:] != left[:-1]) | (right[1:] != right[:-1]))
    interval, first = np.cumsum(opens) - 1, np.flatnonzero(opens)
    # An interval's children: from its left end to its first cut, then from each cut to the next.
    start = np.concatenate([left[first], cuts])
    end = np.concatenate([cuts[first], np.where(np.append(opens[1:], True), right, np.append(cuts[1:], 0))])
    of = np.concatenate([np.arange(len(first)), interval])
    size = end - start
    by = np.lexsort((size, of))
    small = by[np.append(of[by][1:] == of[by][:-1], False)]
    start, size, of = start[small], size[small], first[of[small]]
    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    suffix = order[np.repeat(start, size) + within]
    of = np.repeat(of, size)
    depth, low, high = shared[cuts[of]], left[of], right[of]
    place = np.full(len(order) + 1, -1)
    place[order] = np.arange(len(order))
    found = []
    for square, other in ((suffix, suffix + depth), (suffix - depth, suffix - depth)):
        known = place[np.clip(other, -1, len(order))]
        hit = np.flatnonzero((known >= low) & (known < high))
        at, half = square[hit], depth[hit]
        breaks = levels[0][at + half] != levels[0][np.minimum(at + 2 * half, len(order))]
        found.append((at[breaks], half[breaks]))
    return np.concatenate([found[0][0], found[1][0]]), np.concatenate([found[0][1], found[1][1]])


def maximal_runs(hashes: np.ndarray, first: np.ndarray, exponent: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of each run of at least max(least, exponent * period) words.

    Text t holds the words first[t] to first[t + 1]; runs do not cross texts and come by start, then period.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order, levels = suffix_ranks(mix(hashes ^ mix(text.astype(np.uint64) * _SPREAD)), first[1:][text])
    at, half = branching_squares(order, levels)
    end, start = at + 2 * half, at
    for k in range(len(levels) - 1, -1, -1):
        before = start - (1 << k)
        equal = (before >= 0) & (levels[k][np.maximum(before, 0)] == levels[k][np.maximum(before + half, 0)])
        start = np.where(equal, before, start)
    by = np.lexsort((half, end, start))
    start, end, half = start[by], end[by], half[by]
    kept = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])) if len(start) else np.zeros(0, bool)
    kept &= end - start >= np.maximum(least, exponent * half)
    start, length, period = start[kept], (end - start)[kept], half[kept]
    by = np.lexsort((period, start))
    return start[by], length[by], period[by]


def _collapsed(texts: pa.Array, first: np.ndarray, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> list[bytes]:
    """Each text's words joined by one space, without those that repeat a run's first period."""
    steps = np.zeros(first[-1] + 1, np.int64)
    np.add.at(steps, start + period, 1)
    np.add.at(steps, start + length, -1)
    kept = np.cumsum(steps) == 0
    held = []
    for low, high, text in zip(first[:-1].tolist(), first[1:].tolist(), texts.cast(pa.large_binary()).to_pylist(), strict=True):
        words = (text or b"").split()
        if not kept[low:high].all():
            words = [words[k] for k in np.flatnonzero(kept[low:high]).tolist()]
        held.append(b" ".join(words))
    return held


def _find(exponent: int, least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch["text"]):
                part = batch.slice(low, high - low)
                words = split_words(part["text"], fold_case=False)
                start, length, period = maximal_runs(words.hashes, words.first, exponent, least)
                offsets = np.searchsorted(start, words.first)
                texts = _collapsed(part["text"], words.first, start, length, period)
                own = start - words.first[np.searchsorted(words.first, start, "right") - 1]
                found = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (own, length, period)], ["start", "length", "period"])
                runs = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), found)
                yield pa.RecordBatch.from_arrays([part["doc_id"], runs, pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "runs", "text"])

    return find


def collapse_periodic_runs(docs: DataFrame, exponent: int = 4, least: int = 6) -> DataFrame:
    """Find stretches in which a text repeats itself, and keep only the first period of each.

    docs has doc_id and text; other columns are ignored. A run is a stretch of words with
    smallest period q that cannot be extended, at least max(least, exponent * q) words long;
    exponent is 2 or more. Returns one row per row of docs: doc_id, runs (start, length and
    period, counted in words from 0, by start and then period) and text, the words left,
    joined by one space. Words are runs of characters other than ASCII white space, and
    differ if any character does. Null, empty and blank texts have no runs and an empty
    text; repeated rows each get their own result; a null doc_id stays.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_find(exponent, least), RUNS)
