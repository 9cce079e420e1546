"""Similarity join of documents by parity sketches.

A document is its set of distinct word runs. Each run flips one bit of a sketch, so runs that
two documents share cancel out, and sketches never differ in more bits than the sets differ
in runs. Two linked documents differ in at most D runs, where D follows from the larger size.

1. Documents are dealt to bands by size, since linked sizes are close. A document also joins
   the next band if a larger partner can lie there. Each band has its own D.
2. The sketch has D // 2 + 1 groups of bits, so in some group two linked documents differ by
   at most one bit (pigeonhole). A group has three parts, of which two must then be equal.
   Each pair of parts is a key that brings candidates together. No linked pair is missed.
3. From some such group on, the first k groups differ by fewer than 2k bits together. The next four
   groups, folded to 16 bits each, go with the key and turn down most chance meetings.
4. Candidates form loose clusters, and full sets are compared inside each.

Documents with equal sets are joined as one. The keys take about 0.4 rows a word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.llm.grouped_links import linked_components, stored
from edgeflow.llm.words import distinct_runs, mix, slices, split_words

WIDENING = 1.3
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LAST_FOUR = np.arange(1, 5)


def size_bands(largest: int, percent: int) -> np.ndarray:
    """Smallest size of each band; linked sets lie in the same or in neighbouring bands."""
    edges = [1]
    while edges[-1] <= largest:
        edges.append(max(edges[-1] + 1, int(np.ceil(edges[-1] * max(WIDENING, 100 / percent)))))
    return np.array([*edges, edges[-1] * 2])


def sketch_keys(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all sets at once: the set's number, a key shared by any linked set, and what follows the key's group."""
    sizes = np.array([len(x) for x in sets])
    edges = size_bands(int(sizes.max(initial=1)), percent)
    own = np.searchsorted(edges, sizes, "right") - 1
    number = np.flatnonzero(sizes)
    upper = number[sizes[number] * 100 // percent >= edges[own[number] + 1]]
    band = np.concatenate([own[number], own[upper] + 1])
    number = np.concatenate([number, upper])
    differ = 2 * (edges[band + 1] - 1) * (100 - percent) // (100 + percent)
    number, band, groups = number[differ > 0], band[differ > 0], differ[differ > 0] // 2 + 1
    if not len(number):
        return number, np.zeros(0, np.int64), np.zeros(0, np.int64)
    flips = mix(np.concatenate([sets[k] for k in number.tolist()]))
    begins = np.cumsum(groups) - groups
    parts = 3 * np.repeat(groups, sizes[number]).astype(np.uint64)
    part = 3 * np.repeat(begins, sizes[number]) + (((flips >> np.uint64(32)) * parts) >> np.uint64(32)).astype(np.int64)
    sketch = np.zeros(3 * groups.sum(), np.uint64)
    np.bitwise_xor.at(sketch, part, np.uint64(1) << (flips & np.uint64(63)))
    sketch = sketch.reshape(-1, 3)
    folded = np.bitwise_xor.reduce(sketch, axis=1)
    folded ^= folded >> np.uint64(32)
    folded = (folded ^ (folded >> np.uint64(16))) & np.uint64(0xFFFF)
    group, size = np.arange(len(sketch)) - np.repeat(begins, groups), np.repeat(groups, groups)
    following = np.repeat(begins, groups)[:, None] + (group[:, None] + _LAST_FOUR) % size[:, None]
    ahead = np.where(_LAST_FOUR < size[:, None], folded[following], np.uint64(0)) << (np.uint64(16) * np.arange(4, dtype=np.uint64))
    place = mix((np.repeat(band, groups).astype(np.uint64) << np.uint64(32)) + group.astype(np.uint64))
    keys = [mix((mix(sketch[:, (left + 1) % 3] + place) * _STEP) ^ (sketch[:, (left + 2) % 3] + np.uint64(left))) for left in range(3)]
    return np.tile(np.repeat(number, groups), 3), np.concatenate(keys).view(np.int64), np.tile(np.bitwise_or.reduce(ahead, axis=1), 3).view(np.int64)


def _sets(part: pa.RecordBatch, words: int) -> list[np.ndarray]:
    return list(distinct_runs(split_words(part["text"]), words))


def _by_slice(make: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Apply a function to batches cut so that each holds a bounded amount of text or one longer text."""
    return lambda batches: (make(batch.slice(low, high - low)) for batch in batches for low, high in slices(batch["text"]))


def _name_sets(words: int) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    def name(part: pa.RecordBatch) -> pa.RecordBatch:
        sets = _sets(part, words)
        sizes, ids = np.array([len(x) for x in sets]), part["doc_id"].to_numpy()
        total = np.array([x.sum(dtype=np.uint64) for x in sets], np.uint64).view(np.int64)
        parity = np.array([np.bitwise_xor.reduce(x) >> np.uint64(1) for x in sets], np.uint64).view(np.int64)
        columns = [part["doc_id"], pa.array(sizes), pa.array(np.where(sizes, total, ids)), pa.array(np.where(sizes, parity, -1))]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "set_check"])

    return name


def _sketch(words: int, percent: int) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    def sketch(part: pa.RecordBatch) -> pa.RecordBatch:
        number, keys, ahead = sketch_keys(_sets(part, words), percent)
        return pa.RecordBatch.from_arrays([pa.array(part["doc_id"].to_numpy()[number]), pa.array(keys), pa.array(ahead)], ["doc_id", "cluster", "ahead"])

    return sketch


def _full_sets(words: int) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    def full(part: pa.RecordBatch) -> pa.RecordBatch:
        sets = pa.array([x.tobytes() for x in _sets(part, words)], pa.binary())
        return pa.RecordBatch.from_arrays([part["doc_id"], part["cluster"], sets], ["doc_id", "cluster", "shingles"])

    return full


def could_link(batch: pa.RecordBatch) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Whether the groups after a shared key differ in few enough bits."""
    ahead = batch["ahead"].to_numpy().view(np.uint64)

    def alike(one: np.ndarray, two: np.ndarray) -> np.ndarray:
        differ, total, fits = ahead[one] ^ ahead[two], 0, np.ones(len(one), bool)
        for k in range(4):
            total = total + np.bitwise_count((differ >> np.uint64(16 * k)) & np.uint64(0xFFFF))
            fits &= total <= 2 * k + 3
        return fits

    return alike


def do_link(percent: int) -> Callable[[pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]]:
    """Whether full sets have 100 * common >= percent * all."""

    def matcher(batch: pa.RecordBatch) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        sets = [np.frombuffer(x, np.uint64) for x in batch["shingles"].to_pylist()]
        sizes = np.array([len(x) for x in sets])

        def alike(one: np.ndarray, two: np.ndarray) -> np.ndarray:
            fits = 100 * np.minimum(sizes[one], sizes[two]) >= percent * np.maximum(sizes[one], sizes[two])
            for at in np.flatnonzero(fits).tolist():
                a, b = sets[one[at]], sets[two[at]]
                places = np.searchsorted(a, b)
                places[places == len(a)] = 0
                common = int((a[places] == b).sum())
                fits[at] = 100 * common >= percent * (len(a) + len(b) - common)
            return fits

        return alike

    return matcher


def similar_sets(docs: DataFrame, percent: int = 85, words_per_shingle: int = 4) -> DataFrame:
    """Component of documents with similar sets of word runs, for each row of docs (doc_id, text).

    Two documents are linked if 100 * common runs >= percent * all their runs; percent is 50 or
    more. Words are lower-cased in A-Z. Returns doc_id, n_shingles and component_id, the smallest doc_id
    reachable over links. Null, empty and blank texts have no runs and link with nothing; a
    text with fewer words than a run is one run. Repeated rows are returned as often as
    given. Rows without a doc_id are left out.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    named = stored(texts.mapInArrow(_by_slice(_name_sets(words_per_shingle)), "doc_id long, n_shingles long, set_key long, set_check long"))
    classes = named.groupBy("set_key", "set_check").agg(F.min("doc_id").alias("first_id"))
    copies = named.join(classes, ["set_key", "set_check"]).where("doc_id != first_id or n_shingles = 0").select("doc_id").distinct()
    alone = texts.join(stored(copies), "doc_id", "left_anti")
    keys = alone.mapInArrow(_by_slice(_sketch(words_per_shingle, percent)), "doc_id long, cluster long, ahead long")
    loose = linked_components(keys, could_link)
    clustered = loose.unionByName(loose.select(F.col("component").alias("node"), "component").distinct())
    members = texts.dropDuplicates(["doc_id"]).join(clustered.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")), "doc_id")
    sets = stored(members.select("doc_id", "text", "cluster").mapInArrow(_by_slice(_full_sets(words_per_shingle)), "doc_id long, cluster long, shingles binary"))
    linked = linked_components(sets, do_link(percent)).withColumnRenamed("node", "first_id")
    firsts = classes.join(linked, "first_id", "left").select("set_key", "set_check", F.coalesce("component", "first_id").alias("component_id"))
    return named.join(firsts, ["set_key", "set_check"]).select("doc_id", "n_shingles", "component_id")
