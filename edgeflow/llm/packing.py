"""Pack documents into fixed-length training sequences by best fit under conflicts.

Pieces are placed longest first. Sequences ("bins") are kept in order of free space,
each with bitmaps of its sources and duplicate clusters. The search starts at the
smallest sufficient space and moves on to the next larger until a bin has no conflict,
so the tightest compatible bin is always found.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from edgeflow.llm.words import slices, split_words

#: Pieces packed together in one task. Each group leaves at most a few sequences part-empty.
GROUP_PIECES = 8_000
PLACED = "doc_id long, first_word long, n_words long, bin_id long, bin_words long"


@F.arrow_udf(LongType())
def count_words(texts: pa.Array) -> pa.Array:
    """Words per text; none for null."""
    counts: list[int] = []
    for low, high in slices(texts):
        first = split_words(texts.slice(low, high - low)).first
        counts.extend((first[1:] - first[:-1]).tolist())
    return pa.array(counts, pa.int64())


def best_fit(pieces: list[tuple[int, int, int]], capacity: int, per_source: int) -> list[int]:
    """The bin of each piece (length, source bit, cluster bit; a bit of 0 never conflicts), longest first.

    A bin takes up to per_source pieces of one source and one of each duplicate cluster.
    """
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    filled, bins, clusters, sources = 0, [], [], []
    for length, source, cluster in pieces:
        place, spaces = None, filled >> length
        while spaces and place is None:
            space = length + (spaces & -spaces).bit_length() - 1
            place = next((k for k, b in enumerate(by_space[space]) if not (clusters[b] & cluster or sources[b][-1] & source)), None)
            spaces &= spaces - 1
        if place is None:
            chosen, space = len(clusters), capacity
            clusters.append(0)
            sources.append([0] * per_source)
        else:
            chosen = by_space[space][place]
            by_space[space][place] = by_space[space][-1]
            by_space[space].pop()
            if not by_space[space]:
                filled &= ~(1 << space)
        clusters[chosen] |= cluster
        carry, planes = source, sources[chosen]
        for k in range(per_source):  # plane k holds the sources with more than k pieces
            planes[k], carry = planes[k] | carry, planes[k] & carry
        by_space[space - length].append(chosen)
        filled |= 1 << (space - length)
        bins.append(chosen)
    return bins


def _bits(values: pd.Series, repeated_only: bool) -> list[int]:
    """One bit for each distinct value, and 0 for nulls and, if asked, values that occur once."""
    counts = values.value_counts()
    bit = {v: 1 << k for k, v in enumerate(counts[counts > 1].index if repeated_only else counts.index)}
    return [bit.get(v, 0) for v in values]


def pack_documents(docs: DataFrame, length: Column, cluster: Column, capacity: int = 2048, per_source: int = 2) -> DataFrame:
    """Assign each document (doc_id, source) to sequences of `capacity` words.

    length is the document's word count and cluster names its group of duplicates (null: none).
    Returns a row per piece: doc_id, first_word, n_words, bin_id and bin_words (the sum
    in its bin). A document longer than a sequence is cut into full sequences and a rest.
    An empty one gets a row with no bin. A sequence holds at most per_source documents of
    one source and one of a duplicate cluster; null sources never conflict. Documents are dealt at
    random over groups of about GROUP_PIECES that are packed independently.
    """
    sized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col("source").cast("string")).alias("source_key"), F.col("source").isNull().alias("no_source"),
        F.coalesce(length, F.lit(0)).cast("long").alias("n"), cluster.alias("cluster"),
    ).checkpoint()
    total = sized.agg(F.sum(F.greatest(F.lit(1), F.ceil(F.col("n") / capacity)))).first()[0] or 0
    groups = max(1, -(-total // GROUP_PIECES))
    whole = F.expr(f"int((n - 1) div {capacity})")
    pieces = sized.withColumn("piece", F.explode(F.when(F.col("n") > 0, F.sequence(F.lit(0), whole)).otherwise(F.array(F.lit(0)))))
    pieces = pieces.select(
        "doc_id", "cluster", F.when(~F.col("no_source"), F.col("source_key")).alias("source"),
        (F.col("piece").cast("long") * capacity).alias("first_word"),
        F.least(F.lit(capacity), F.col("n") - F.col("piece") * capacity).cast("long").alias("n_words"),
        F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).alias("pack"),
    )

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["n_words", "doc_id", "first_word"], ascending=[False, True, True], ignore_index=True)
        held = rows[rows.n_words > 0].copy()
        held["bin_id"] = best_fit(list(zip(held.n_words.tolist(), _bits(held.source, False), _bits(held.cluster, True), strict=True)), capacity, per_source)
        held["bin_words"] = held.groupby("bin_id").n_words.transform("sum")
        held["bin_id"] += int(rows.pack[0]) << 32
        out = pd.concat([held, rows[rows.n_words == 0]])
        return out.reindex(columns=["doc_id", "first_word", "n_words", "bin_id", "bin_words"]).astype({"bin_id": "Int64", "bin_words": "Int64"})

    return pieces.groupBy("pack").applyInPandas(pack, PLACED)


def pack_texts(docs: DataFrame, capacity: int = 2048, per_source: int = 2) -> DataFrame:
    """pack_documents for docs with a text column; texts equal but for case and white space form a duplicate cluster."""
    plain = F.regexp_replace(F.lower(F.col("text").cast("string")), r"[\x20\x09-\x0D]+", " ")
    return pack_documents(docs, count_words(F.col("text").cast("string")), F.xxhash64(plain), capacity, per_source)
