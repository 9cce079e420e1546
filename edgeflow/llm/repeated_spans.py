"""Remove passages that repeat across documents, by hashing runs of consecutive sentences.

From every sentence, the shortest run of at least two sentences and MIN_WORDS words is
hashed, forwards and backwards, so a repeated passage of twice that length is covered
from its first whole sentence to its last. Runs meet in one global join. The first place of a run, by
doc_id and position, keeps it; sentences covered by any later place are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from edgeflow.llm.grouped_links import stored
from edgeflow.llm.words import Words, mix, slices, split_words

MIN_WORDS, MIN_SENTENCES = 20, 2
#: A run with more than 1 / COMMON of all repeated places is spread over SPREAD tasks. So fewer than COMMON runs are.
COMMON, SPREAD = 10_000, 64
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 2**64)


def sentence_starts(words: Words) -> np.ndarray:
    """Indexes of the words that open a sentence: after . ! or ?, after a line break, or first in a text."""
    if not len(words.start):
        return np.zeros(0, np.int64)
    ended = np.isin(words.data[words.end - 1], np.frombuffer(b".!?", np.uint8))
    breaks = np.append(0, np.cumsum(words.data == 10))
    opens = np.append(True, ended[:-1] | (breaks[words.start[1:]] != breaks[words.end[:-1]]))
    opens[words.first[words.first < len(opens)]] = True
    return np.flatnonzero(opens)


def _sentence_runs(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word ranges of the shortest long-enough runs from each sentence on, and back from each one; starts ends with the word count."""
    n = len(starts) - 1
    after = np.maximum(np.searchsorted(starts, starts[:-1] + MIN_WORDS), np.arange(n) + MIN_SENTENCES)
    ahead = np.flatnonzero(after <= n)
    before = np.minimum(np.searchsorted(starts, starts[1:] - MIN_WORDS, "right") - 1, np.arange(1, n + 1) - MIN_SENTENCES)
    back = np.flatnonzero(before >= 0)
    back = back[after[before[back]] != back + 1]
    return np.append(starts[ahead], starts[before[back]]), np.append(starts[after[ahead]], starts[back + 1])


def hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high in slices(batch["text"]):
            part = batch.slice(low, high - low)
            words = split_words(part["text"])
            opens, found = sentence_starts(words), []
            for doc_id, a, b in zip(part["doc_id"].to_pylist(), words.first[:-1], words.first[1:], strict=True):
                own = opens[np.searchsorted(opens, a) : np.searchsorted(opens, b)]
                if len(own) >= MIN_SENTENCES and b - a >= MIN_WORDS:
                    start, stop = _sentence_runs(np.append(own, b))
                    found.append((np.full(len(start), doc_id), start, stop, np.full(len(start), a)))
            if not found:
                continue
            ids, start, stop, base = (np.concatenate(x) for x in zip(*found, strict=True))
            steps = np.repeat(np.array([[_BASE], [_INVERSE]], np.uint64), len(words.hashes) + 1, axis=1)
            steps[:, 0] = 1
            up, down = np.cumprod(steps, axis=1)
            sums = np.append(np.uint64(0), np.cumsum(words.hashes * up[:-1]))
            key = mix((sums[stop] - sums[start]) * down[start] + (stop - start).astype(np.uint64))
            check = words.hashes[start] ^ (words.hashes[stop - 1] >> np.uint64(1))
            columns = [key.view(np.int64), (check >> np.uint64(33)).astype(np.int32), ids, (start - base).astype(np.int32), (stop - base).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["run", "check", "doc_id", "start", "stop"])


@F.arrow_udf(StringType())
def cut_words(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove word ranges from texts, each with the white space after it."""
    out = []
    for low, high in slices(texts):
        words = split_words(texts.slice(low, high - low))
        for k, own in enumerate(spans.slice(low, high - low).to_pylist()):
            text = words.data[words.text_start[k] : words.text_start[k + 1]]
            if own is None:
                out.append(None)
                continue
            places = np.append(words.start[words.first[k] : words.first[k + 1]] - words.text_start[k], len(text))
            keep = np.ones(len(text), bool)
            for span in own:
                keep[places[span["start"]] : places[span["stop"]]] = False
            out.append(text[keep].tobytes().decode())
    return pa.array(out, pa.string())


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Later places of repeated runs: doc_id and spans, an array of word ranges (start, stop)."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null and text is not null")
    runs = texts.mapInArrow(hash_runs, "run long, check int, doc_id long, start int, stop int")
    counted = runs.groupBy("run", "check").agg(F.count("*").alias("places"), F.min(F.struct("doc_id", "start")).alias("first")).where("places > 1")
    first = stored(counted)
    total = first.agg(F.coalesce(F.sum("places"), F.lit(0))).first()[0]
    common = F.col("places") * COMMON > total
    known = F.broadcast(first.where(common).select("run", "check", F.lit(True).alias("common")))
    part = F.when(F.col("common"), F.pmod(F.xxhash64("doc_id", "start"), F.lit(SPREAD))).otherwise(0)
    places = runs.join(known, ["run", "check"], "left").withColumn("part", part)
    parts = F.when(common, F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))).otherwise(F.array(F.lit(0).cast("long")))
    later = places.join(first.select("run", "check", "first", F.explode(parts).alias("part")), ["run", "check", "part"]).where(F.struct("doc_id", "start") != F.col("first"))
    return later.groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))


def without_repeated_spans(docs: DataFrame) -> DataFrame:
    """docs with repeated passages removed from text; all other columns and all rows stay.

    Case of A-Z and white space do not matter when passages are compared. Null texts
    stay null. A text that only repeats others becomes empty. Rows without a doc_id
    are left as they are, and rows that repeat a doc_id count as one place.
    """
    spans = repeated_spans(docs).select(F.col("doc_id").alias("_span_doc"), F.col("spans").alias("_spans"))
    joined = docs.join(spans, docs["doc_id"] == spans["_span_doc"], "left")
    cut = cut_words(F.when(F.col("_spans").isNotNull(), F.col("text")), F.col("_spans"))
    return joined.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(cut)).select(docs.columns)
