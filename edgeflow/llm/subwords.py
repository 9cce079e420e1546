"""Encode texts with merge-type subwords, with seeded merge-dropout, and decode them exactly.

Merges are made best first. Each candidate merge is skipped if the hash of seed, document,
place in the text and joined length falls below the dropout rate, so a run is repeatable on any
machine, while each occurrence of a word is cut up by draws of its own.

Texts are cut into segments where no piece of the model holds the two characters side by
side, so no merge can cross a cut. All segments of a batch merge in step, one numpy
operation for all of them; only the few very long ones take their merges from an agenda.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from edgeflow.llm.words import mix, slices

SPACE = "▁"
#: Symbols of a segment that merges in step with others; longer ones use an agenda.
LONGEST = 64
_NEVER = np.int64(2**62)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def load_pieces(model_file: str) -> dict[str, tuple[int, float]]:
    """Id and score of every piece of a SentencePiece BPE model with byte fallback; bytes are named <0x00> to <0xFF>."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return {model.id_to_piece(i): (i, model.get_score(i)) for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i))}


class Merges:
    """The pieces as arrays: symbols are numbers, and a hash table gives what two neighbours join to, and how early.

    Pairs of characters that stand side by side in some piece, but join to none, are listed without a merge.
    """

    def __init__(self, pieces: dict[str, tuple[int, float]]) -> None:
        texts = {p: found for p, found in pieces.items() if not re.fullmatch(r"<0x[0-9A-F]{2}>", p)}
        names = sorted({*texts, *(c for p in texts for c in p)})
        number = {name: k for k, name in enumerate(names)}
        order = {score: k for k, score in enumerate(sorted({s for _, s in texts.values()}, reverse=True))}
        self.size = len(names) + 1
        self.ids = np.array([texts[n][0] if n in texts else -1 for n in names] + [-1], np.int32)
        self.bytes = np.array([pieces[f"<0x{b:02X}>"][0] for b in range(256)], np.int32)
        self.symbols = np.full(0x110000, len(names), np.int32)
        for name in names:
            if len(name) == 1:
                self.symbols[ord(name)] = number[name]
        self.symbols[ord(" ")], self.symbols[ord(SPACE)] = self.symbols[ord(SPACE)], len(names)
        pairs = {(number[a], number[b]): (-1, 0) for p in texts for a, b in zip(p, p[1:])}
        for piece, (_, score) in texts.items():
            for cut in range(1, len(piece)):
                if piece[:cut] in number and piece[cut:] in number:
                    pairs[number[piece[:cut]], number[piece[cut:]]] = number[piece], order[score]
        keys = np.array([a * self.size + b for a, b in pairs], np.int64)
        self.bits = max(10, int(len(keys) * 6).bit_length())
        self.keys, self.at = np.full(2**self.bits, -1), np.zeros(2**self.bits, np.int32)
        self.joined, self.rank = (np.array([*column, -1], np.int64) for column in zip(*pairs.values(), strict=True)) if pairs else (np.array([-1]),) * 2
        left, slot = np.arange(len(keys)), self._slots(keys)
        while len(left):
            free = self.keys[slot] < 0
            self.keys[slot[free]] = keys[left[free]]
            self.at[slot[free]] = left[free]
            lost = self.keys[slot] != keys[left]
            won = ~lost
            self.at[slot[won]] = left[won]
            left, slot = left[lost], (slot[lost] + 1) % 2**self.bits

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * _ODD) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Places of pairs of symbols in joined and rank; -1, the last place, for pairs in no piece."""
        keys = one.astype(np.int64) * self.size + two
        slot = self._slots(keys)
        held = self.keys[slot]
        found = np.where(held == keys, self.at[slot], -1)
        rest = np.flatnonzero((held != keys) & (held >= 0))
        while len(rest):
            slot[rest] = (slot[rest] + 1) % 2**self.bits
            held = self.keys[slot[rest]]
            same = held == keys[rest]
            found[rest[same]] = self.at[slot[rest[same]]]
            rest = rest[~same & (held >= 0)]
        return found


def _draws(key: np.ndarray, left: np.ndarray, right: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Evenly spread 32-bit numbers for merges of the symbols at left and right, the second of which ends at end."""
    place = (left + (right << 20) + (end << 40)).astype(np.uint64)
    return mix(key + place * _ODD) >> np.uint64(32)


def merge_long(symbols: np.ndarray, merges: Merges, key: np.uint64, least: int) -> None:
    """Merge one segment in place, from an agenda; symbols that went into another become -1."""
    size = len(symbols)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    found = merges.find(symbols[:-1], symbols[1:])
    agenda = [(r, k, k + 1, k + 2, j) for k, (r, j) in enumerate(zip(merges.rank[found].tolist(), merges.joined[found].tolist(), strict=True)) if j >= 0]
    heapify(agenda)

    def consider(left: int, right: int) -> None:
        at = merges.find(symbols[left : left + 1], symbols[right : right + 1])[0]
        if merges.joined[at] >= 0:
            heappush(agenda, (int(merges.rank[at]), left, right, after[right], int(merges.joined[at])))

    while agenda:
        _, left, right, end, joined = heappop(agenda)
        if symbols[left] < 0 or symbols[right] < 0 or after[left] != right or after[right] != end:
            continue
        if least and _draws(np.array([key]), *(np.array([x]) for x in (left, right, end)))[0] < least:
            continue
        symbols[left], symbols[right], after[left] = joined, -1, end
        if end < size:
            before[end] = left
            consider(left, end)
        if before[left] >= 0:
            consider(before[left], left)


def merge_in_step(symbols: np.ndarray, starts: np.ndarray, size: int, merges: Merges, keys: np.ndarray, least: int) -> None:
    """Merge segments of `size` symbols each, in place; the same result as merge_long."""
    places = np.arange(size)[:, None]
    own = symbols[starts + places]
    after, before = np.repeat(places + 1, len(starts), axis=1), np.repeat(places - 1, len(starts), axis=1)
    found = merges.find(own[:-1].ravel(), own[1:].ravel())
    joined = merges.joined[found].reshape(size - 1, -1)
    agenda = np.where(joined >= 0, merges.rank[found].reshape(size - 1, -1) * LONGEST + places[:-1], _NEVER)
    column = np.arange(len(starts))

    def consider(left: np.ndarray, right: np.ndarray, at: np.ndarray) -> None:
        found = merges.find(own[left, at], own[right, at])
        joined[left, at] = into = merges.joined[found]
        agenda[left, at] = np.where(into >= 0, merges.rank[found] * LONGEST + left, _NEVER)

    while len(column):
        best = agenda.min(axis=0) if len(column) == agenda.shape[1] else agenda[:, column].min(axis=0)
        live = best < _NEVER
        column, left = column[live], best[live] % LONGEST
        right = after[left, column]
        end = after[right, column]
        agenda[left, column] = _NEVER
        at = column
        if least:
            kept = _draws(keys[column], left, right, end) >= least
            at, left, right, end = column[kept], left[kept], right[kept], end[kept]
        own[left, at], own[right, at], after[left, at] = joined[left, at], -1, end
        inner = right < size - 1
        agenda[right[inner], at[inner]] = _NEVER
        more = end < size
        before[end[more], at[more]] = left[more]
        consider(left[more], end[more], at[more])
        earlier = before[left, at]
        more = earlier >= 0
        consider(earlier[more], left[more], at[more])
    symbols[starts + places] = own


def encode_batch(texts: list[str], keys: np.ndarray, merges: Merges, dropout: float) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and where each text's begin; characters that are no piece, and a real U+2581, become bytes."""
    least = int(dropout * 2**32)
    codes = np.frombuffer("".join(f" {t}" for t in texts).encode("utf-32-le"), np.uint32)
    first = np.cumsum([0, *(len(t) + 1 for t in texts)])
    symbols = merges.symbols[codes]
    opens = np.append(True, merges.find(symbols[:-1], symbols[1:]) < 0)
    opens[first[:-1]] = True
    starts = np.flatnonzero(opens)
    sizes = np.diff(np.append(starts, len(codes)))
    text = np.searchsorted(first, starts, "right") - 1
    drawn = mix(keys[text] + (starts - first[text]).astype(np.uint64) * _ODD)
    order = np.argsort(sizes, kind="stable")
    edges = np.searchsorted(sizes[order], np.arange(2, LONGEST + 2))
    for size, low, high in zip(range(2, LONGEST + 1), edges[:-1], edges[1:], strict=True):
        if low < high:
            chosen = order[low:high]
            merge_in_step(symbols, starts[chosen], size, merges, drawn[chosen], least)
    for k in order[edges[-1] :]:
        merge_long(symbols[starts[k] : starts[k] + sizes[k]], merges, drawn[k], least)
    kept = np.flatnonzero(symbols >= 0)
    ids = merges.ids[symbols[kept]]
    spelt = np.flatnonzero(ids < 0)
    characters, which = np.unique(codes[kept[spelt]], return_inverse=True)
    spellings = [chr(c).encode() for c in characters.tolist()]
    lengths = np.ones(len(kept) + 1, np.int64)
    lengths[spelt] = np.array([len(s) for s in spellings], np.int64)[which]
    offsets = np.cumsum(lengths) - lengths
    out = np.empty(offsets[-1], np.int32)
    out[offsets[:-1]] = ids
    table = np.array([list(s.ljust(4, b"\0")) for s in spellings], np.int64).reshape(-1, 4)
    for k in range(4):
        longer = lengths[spelt] > k
        out[offsets[spelt[longer]] + k] = merges.bytes[table[which[longer], k]]
    return out, offsets[np.searchsorted(kept, first)]


def encode_texts(model: dict, dropout: float, seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = model["merges"].value
        start = mix(np.array([seed % 2**64], np.uint64))
        for batch in batches:
            for low, high in slices(batch["text"]):
                part = batch.slice(low, high - low)
                ids = part["doc_id"].fill_null(-1).to_numpy().astype(np.uint64)
                tokens, first = encode_batch(part["text"].fill_null("").to_pylist(), mix(start + ids * _ODD), merges, dropout)
                absent = part["text"].is_null()
                # The space before a null text is a token too; it lies in a null entry, so nobody sees it.
                lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(tokens), mask=absent)
                sizes = pa.array(np.diff(first), mask=absent.to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_arrays([part["doc_id"], sizes, lists], ["doc_id", "n_tokens", "token_ids"])

    return encode


def encode_documents(docs: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """Token ids of every whole text of docs (doc_id, text): doc_id, n_tokens, token_ids.

    As usual for this vocabulary, a space is put before the text. A null text has null
    tokens. decode_documents gives back each text exactly, whatever the dropout.
    The model file is read once, by the driver program.
    """
    merges = docs.sparkSession.sparkContext.broadcast(Merges(load_pieces(model_file)))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(encode_texts({"merges": merges}, dropout, seed), "doc_id long, n_tokens long, token_ids array<int>")


def decode_texts(model: dict) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelt, begins = model["spelling"].value
        lengths = np.diff(begins)
        for batch in batches:
            for at in range(0, len(batch), 64):
                part = batch.slice(at, 64)
                lists = part["token_ids"]
                tokens = lists.flatten().to_numpy()
                first = np.cumsum([0, *lists.value_lengths().fill_null(0).to_pylist()])
                ends = np.cumsum(np.append(0, lengths[tokens]))
                data = spelt[np.repeat(begins[tokens] - ends[:-1], lengths[tokens]) + np.arange(ends[-1])].tobytes()
                texts = [data[low + 1 : high] if known else None for low, high, known in zip(ends[first[:-1]], ends[first[1:]], lists.is_valid().to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary()).cast(pa.string())], [*part.schema.names, "text"])

    return decode


def decode_documents(tokens: DataFrame, model_file: str) -> DataFrame:
    """Add the text that each row's token_ids stand for, as encode_documents made them; null tokens give a null text."""
    names = {k: piece for piece, (k, _) in load_pieces(model_file).items()}
    spellings = [_spelling(names.get(k, "")) for k in range(max(names) + 1)]
    spelling = np.frombuffer(b"".join(spellings), np.uint8), np.cumsum([0, *map(len, spellings)])
    shared = tokens.sparkSession.sparkContext.broadcast(spelling)
    rows = tokens.withColumn("token_ids", F.col("token_ids").cast("array<int>"))
    return rows.mapInArrow(decode_texts({"spelling": shared}), StructType([*rows.schema.fields, StructField("text", StringType())]))


def _spelling(name: str) -> bytes:
    return bytes([int(name[3:5], 16)]) if re.fullmatch(r"<0x[0-9A-F]{2}>", name) else name.replace(SPACE, " ").encode()


def decode_tokens(token_ids: list[int], names: dict[int, str]) -> str:
    """The text of one sequence; names maps ids to pieces."""
    return b"".join(_spelling(names[k]) for k in token_ids).decode()[1:]
