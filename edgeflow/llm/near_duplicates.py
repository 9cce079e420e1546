"""Near-duplicate documents by b-bit MinHash with exact confirmation.

1. Each text becomes its set of distinct word runs. Texts with equal sets form one
   class, carried by its smallest doc_id, so exact copies cost nothing further.
2. Minima of 128 hash functions are cut to their low 4 bits and packed into 64
   bytes. Bands of full minima bring candidates together.
3. Inside a band's bucket, the similarity of two signatures comes from counting
   equal 4-bit fields, corrected for chance agreement. Pairs that could reach the
   threshold join their documents into loose clusters.
4. Full sets are compared inside each loose cluster, and only confirmed links count.

With 25 bands of 5 minima, a pair exactly at similarity 0.8 is missed about once in
20,000 times, one at 0.85 once in 2 million. Buckets and clusters of any size are compared in
blocks; see grouped_links. Only a spanning set of links is written, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.llm.grouped_links import linked_components, stored
from edgeflow.llm.set_join import do_link
from edgeflow.llm.words import distinct_runs, mix, slices, split_words

HASHES, BANDS, ROWS, LOW_BITS = 128, 25, 5, 4
#: Standard deviations below the threshold at which an estimated pair is still checked in full.
MARGIN = 4.5

_random = np.random.default_rng(7)
_FLIPS = _random.integers(0, 2**32, (HASHES, 1), dtype=np.uint32)
_FACTORS = _random.integers(0, 2**31, (HASHES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_BAND_SALT = _random.integers(0, 2**63, BANDS, dtype=np.uint64)
_FIELDS = np.uint64(0x1111111111111111)

SIGNATURES = "doc_id long, n_shingles long, set_key long, set_check long, bands array<long>, packed binary"


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set, in steps that bound memory."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 2**32 - 1, np.uint32)
    for at in range(0, len(values), 4096):
        np.minimum(least, ((values[at : at + 4096] ^ _FLIPS) * _FACTORS).min(axis=1), out=least)
    return least


def pack_low_bits(least: np.ndarray) -> np.ndarray:
    """Keep the low bits of each row's minima, 16 fields to a 64-bit word."""
    fields = (least & np.uint32(2**LOW_BITS - 1)).astype(np.uint64).reshape(len(least), -1, 16)
    return (fields << (np.arange(16, dtype=np.uint64) * np.uint64(LOW_BITS))).sum(axis=2, dtype=np.uint64)


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimate set similarity from packed signatures: equal fields, less those expected by chance."""
    differ = one ^ others
    differ |= differ >> np.uint64(2)
    differ |= differ >> np.uint64(1)
    equal = 1 - np.bitwise_count(differ & _FIELDS).sum(axis=1) / HASHES
    chance = 0.5**LOW_BITS
    return (equal - chance) / (1 - chance)


def sign_documents(words_per_shingle: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch["text"]):
                part = batch.slice(low, high - low)
                sets = list(distinct_runs(split_words(part["text"]), words_per_shingle))
                least = np.stack([minima(x) for x in sets])
                bands = np.tile(_BAND_SALT, (len(sets), 1))
                for row in range(ROWS):
                    bands = mix(bands + least[:, row : BANDS * ROWS : ROWS])
                filled = np.array([len(x) for x in sets])
                key = np.array([x.sum(dtype=np.uint64) for x in sets], np.uint64).view(np.int64)
                check = np.array([np.bitwise_xor.reduce(x) >> np.uint64(1) for x in sets], np.uint64).view(np.int64)
                ids = part["doc_id"].to_numpy()
                packed = pack_low_bits(least)
                columns = [
                    part["doc_id"],
                    pa.array(filled),
                    pa.array(np.where(filled, key, ids)),
                    pa.array(np.where(filled, check, -1)),
                    pa.array([x if n else None for x, n in zip(bands.view(np.int64), filled, strict=True)], pa.list_(pa.int64())),
                    pa.array([x.tobytes() if n else None for x, n in zip(packed, filled, strict=True)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "set_check", "bands", "packed"])

    return sign


def shingle_sets(words_per_shingle: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch["text"]):
                part = batch.slice(low, high - low)
                sets = [x.tobytes() for x in distinct_runs(split_words(part["text"]), words_per_shingle)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["cluster"], part["packed"], pa.array(sets, pa.binary())], ["doc_id", "cluster", "packed", "shingles"])

    return build


def alike_signatures(least: float) -> Callable[[pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]]:
    """Whether the estimated similarity of two rows is at least `least`."""

    def matcher(batch: pa.RecordBatch) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        packed = np.frombuffer(b"".join(batch["packed"].to_pylist()), np.uint64).reshape(len(batch), -1)
        return lambda one, two: estimated_similarity(packed[one], packed[two]) >= least

    return matcher


def alike_sets(percent: int, least: float) -> Callable[[pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]]:
    """Whether two full sets share enough shingles, asked only where the estimate allows it."""

    def matcher(batch: pa.RecordBatch) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        estimated, confirmed = alike_signatures(least)(batch), do_link(percent)(batch)

        def alike(one: np.ndarray, two: np.ndarray) -> np.ndarray:
            fits = estimated(one, two)
            fits[fits] = confirmed(one[fits], two[fits])
            return fits

        return alike

    return matcher


def near_duplicates(docs: DataFrame, percent: int = 85, words_per_shingle: int = 5) -> DataFrame:
    """Component of near-duplicate documents for each row of docs (doc_id, text).

    Two documents are linked if 100 * common shingles >= percent * all their shingles.
    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over links)
    and kept (true for that document). Null, empty and blank texts have no shingles and
    link with nothing; a text with fewer words than a shingle is one shingle. Repeated rows are returned
    as often as given. Rows without a doc_id are left out.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    signed = stored(texts.mapInArrow(sign_documents(words_per_shingle), SIGNATURES))
    classes = stored(signed.groupBy("set_key", "set_check").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"), F.first("packed").alias("packed")))
    share = percent / 100
    least = share - MARGIN * (share * (1 - share) / HASHES) ** 0.5 / (1 - 0.5**LOW_BITS)
    banded = classes.select("doc_id", "packed", F.explode("bands").alias("cluster"))
    loose = linked_components(banded, alike_signatures(least))
    clustered = loose.unionByName(loose.select(F.col("component").alias("node"), "component").distinct()).withColumnRenamed("component", "cluster")
    members = classes.select("doc_id", "packed").join(clustered.withColumnRenamed("node", "doc_id"), "doc_id")
    sets = texts.dropDuplicates(["doc_id"]).join(members, "doc_id").select("doc_id", "text", "cluster", "packed")
    sets = sets.mapInArrow(shingle_sets(words_per_shingle), "doc_id long, cluster long, packed binary, shingles binary")
    confirmed = linked_components(stored(sets), alike_sets(percent, least))
    named = classes.select("set_key", "set_check", "doc_id").join(confirmed.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    named = named.select("set_key", "set_check", F.coalesce("component", "doc_id").alias("component_id"))
    return signed.select("doc_id", "n_shingles", "set_key", "set_check").join(named, ["set_key", "set_check"]).select(
        "doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Keep one document of each near-duplicate component, with all columns of docs; see near_duplicates."""
    copies = near_duplicates(docs, percent).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
