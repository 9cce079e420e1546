"""Ranked lexical search that scans texts once for all queries, without a document index.

The terms of all items form one Aho-Corasick automaton. Each term carries a space on both
sides, and texts are scanned with every separator turned into a space, so a match is always
a whole term. The automaton gives term numbers, and a table maps those to items.

Two scans over the texts do the work. The first sums how many documents hold each term and
how long the texts are; its tasks return one small array each. The second scores documents
and keeps each item's best ones per task, so only tasks * items * top rows are shuffled.
Items are taken in blocks of at most BLOCK_TERMS terms, which bounds the automaton.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from edgeflow.llm.words import slices

BLOCK_TERMS = 50_000
CELLS = 1_000_000
_TERM_BYTES = bytes(b for b in range(256) if b >= 128 or chr(b).isalnum())
_FOLD = bytes(ord(chr(b).lower()) if b < 128 and b in _TERM_BYTES else b if b in _TERM_BYTES else 32 for b in range(256))


def terms_of(text: str | None) -> list[str]:
    """Terms of a text in order: runs of ASCII letters, digits and non-ASCII characters, with A-Z lowered."""
    return [x.decode() for x in (text or "").encode().translate(_FOLD).split(b" ") if x]


class TermScanner:
    """Counts whole terms in texts with one automaton; terms are numbered as given."""

    def __init__(self, terms: list[str]) -> None:
        self.size = len(terms)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for number, term in enumerate(terms):
            self.automaton.add_word(f" {term} ".encode().decode("latin-1"), number)
        self.automaton.make_automaton()

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Number of terms in each text; then text, term and occurrences of each match, by text and term."""
        raw = [x or b"" for x in texts.cast(pa.large_binary()).to_pylist()]
        joined = b" ".join([b"", *raw, b""]).translate(_FOLD)
        begins = np.cumsum([1, *(len(x) + 1 for x in raw)])
        solid = np.frombuffer(joined, np.uint8) != 32
        opens = np.flatnonzero(solid[1:] & ~solid[:-1]) + 1
        lengths = np.diff(np.searchsorted(opens, begins))
        pairs = np.fromiter(chain.from_iterable(self.automaton.iter(joined.decode("latin-1"))), np.int64).reshape(-1, 2)
        text = np.searchsorted(begins, pairs[:, 0] - 1, "right") - 1
        matches, times = np.unique(text * self.size + pairs[:, 1], return_counts=True)
        return lengths, matches // self.size, matches % self.size, times


def _count(terms: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = TermScanner(terms)
        holding, texts, length = np.zeros(len(terms), np.int64), 0, 0
        for batch in batches:
            for low, high in slices(batch["text"]):
                lengths, _, term, _ = scanner.scan(batch["text"].slice(low, high - low))
                holding += np.bincount(term, minlength=len(terms))
                texts, length = texts + int((lengths > 0).sum()), length + int(lengths.sum())
        # Two more rows after the terms: documents with a term, and terms in all of them.
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(terms) + 2)), pa.array([*holding.tolist(), texts, length], pa.int64())], ["number", "total"])

    return count


def _best(item: np.ndarray, doc: np.ndarray, score: np.ndarray, top: int) -> np.ndarray:
    """Rows of each item's `top` highest scores, ties to the smaller doc."""
    by = np.lexsort((doc, -score, item))
    first = np.searchsorted(item[by], item[by])
    return by[np.arange(len(by)) - first < top]


def _score(
    terms: list[str], owners: list[np.ndarray], weights: np.ndarray, texts: int, length: int, items: int, top: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    copies = np.array([len(x) for x in owners])
    owner, begins = np.concatenate(owners), np.cumsum(copies) - copies

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = TermScanner(terms)
        best = [np.zeros(0, np.int64)] * 3
        bar = np.ones(items, np.int64)
        for batch in batches:
            for low, high in slices(batch["text"]):
                lengths, text, term, times = scanner.scan(batch["text"].slice(low, high - low))
                ids = batch["doc_id"].slice(low, high - low).to_numpy()
                damping = 10 + np.array([90 * n * texts // length for n in lengths.tolist()])
                part = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * damping[text]))
                for at in range(0, high - low, max(1, CELLS // items)):
                    some = slice(*np.searchsorted(text, [at, at + max(1, CELLS // items)]))
                    spread = copies[term[some]]
                    place = np.repeat(begins[term[some]] - np.cumsum(spread) + spread, spread) + np.arange(spread.sum())
                    sums = np.zeros((min(high - low - at, max(1, CELLS // items)), items), np.int64)
                    np.add.at(sums.reshape(-1), np.repeat((text[some] - at) * items, spread) + owner[place], np.repeat(part[some], spread))
                    row, item = np.nonzero(sums >= bar)
                    best = [np.concatenate(x) for x in zip(best, (item, ids[at + row], sums[row, item]), strict=True)]
                    kept = _best(*best, top)
                    best = [x[kept] for x in best]
                    full = np.flatnonzero(np.bincount(best[0], minlength=items) == top)
                    bar[full] = best[2][np.searchsorted(best[0], full, "right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in best], ["item", "doc_id", "score"])

    return score


def _blocks(items: DataFrame) -> Iterator[list[tuple[Row, set[str]]]]:
    """Items with their terms, in blocks of at most BLOCK_TERMS terms or one longer item."""
    held, size = [], 0
    for row in items.toLocalIterator():
        terms = set(terms_of(row.text))
        if held and size + len(terms) > BLOCK_TERMS:
            yield held
            held, size = [], 0
        held.append((row, terms))
        size += len(terms)
    if held:
        yield held


def search_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """Rank the documents (doc_id, text) for each item (item_id, text) by the terms they share.

    A term held by df of N documents weighs w = floor(1000 * ln((2N + 2) / (2df + 1))). A document
    scores w * (10**9 * tf div (1000 * tf + 8m)) for each distinct term of the item, where tf
    counts the term in the document and m = 10 + 90 * its length * N div the length of all documents.
    Returns item_id, rank (from 1), doc_id and score of the `top` best documents with a score
    above 0; equal scores go by doc_id. Documents without a term are not counted. Null and empty
    texts have no terms, so such items get no rows. Repeated documents or items each count
    as their own row. Documents without a doc_id are left out.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    spark, results = docs.sparkSession, []
    for block in _blocks(items.select("item_id", F.col("text").cast("string").alias("text"))):
        terms = sorted(set().union(*(own for _, own in block)))
        numbers = {term: k for k, term in enumerate(terms)}
        owners: list[list[int]] = [[] for _ in terms]
        for k, (_, own) in enumerate(block):
            for term in own:
                owners[numbers[term]].append(k)
        counted = texts.select("text").mapInArrow(_count(terms), "number long, total long").groupBy("number").agg(F.sum("total").alias("total"))
        totals = np.zeros(len(terms) + 2, np.int64)
        for row in counted.collect():
            totals[row.number] = row.total
        *holding, filled, length = totals.tolist()
        if not length or not terms:
            continue
        weights = np.floor(1000 * np.log((2 * filled + 2) / (2 * np.array(holding) + 1))).astype(np.int64)
        scoring = _score(terms, [np.array(x) for x in owners], weights, filled, length, len(block), top)
        found = texts.mapInArrow(scoring, "item long, doc_id long, score long")
        place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
        ranked = found.withColumn("rank", place).where(F.col("rank") <= top)
        names = spark.createDataFrame([(k, row.item_id) for k, (row, _) in enumerate(block)], f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        results.append(ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    if not results:
        return items.select("item_id", F.lit(1).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    answer = results[0]
    for more in results[1:]:
        answer = answer.unionByName(more)
    return answer
