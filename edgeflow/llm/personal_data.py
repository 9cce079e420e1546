"""Find personal data by patterns and a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers. A random field
over the words that hold digits or an @ then looks for what the patterns missed: words next to each
other, and repeated or similar words however far apart, share potentials, and loopy
message passing makes their labels agree across the document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

KINDS = ("email", "ip", "card", "phone")
#: The field is fitted on about so many documents, at most twice as many.
TRAINING_DOCUMENTS = 2_000
CERTAIN, ROUNDS = 0.95, 6

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+")
_NOT_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    return sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of all pattern matches, leftmost first and non-overlapping within a kind."""
    found, last = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append((0, start, m.end()))
            last = m.end()
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    return found + [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]


def _features(token: str) -> list[float]:
    digits = _NOT_DIGIT.sub("", token)
    n, plain = len(digits), token.strip(".,;:!?()[]\"'")
    parts = plain.split(".")
    return [
        1.0, "@" in token, "@" in plain[1:-1] and "." in plain.partition("@")[2], len(parts) == 4 and all(p.isdigit() and len(p) < 4 and int(p) < 256 for p in parts),
        16 <= n <= 19 and n >= len(plain) - 4 and luhn(digits), n >= 16, 8 <= n <= 15, 4 <= n < 8, plain.startswith("+"), plain.isdigit(), any(map(str.isalpha, plain)), len(plain) > 24,
    ]


N_FEATURES = len(_features("0"))


def _same_key(token: str) -> str:
    """Equal for repeated words and for numbers that end alike."""
    digits = _NOT_DIGIT.sub("", token)
    return digits[-8:] if len(digits) >= 8 else token.strip(".,;:!?()[]\"'").lower()


def build_field(texts: list[str], spans: list[list[Span]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[Span]]:
    """One graph for many texts: features, labels (0: none, -1 + label: kind), links (a, b, type) and places (text, start, end).

    Type 0 links words that stand next to each other, type 1 each word with the next one like it in its text.
    """
    features, labels, links, places = [], [], [], []
    for k, text in enumerate(texts):
        seen: dict[str, int] = {}
        own, at, end = sorted((s[1], s[2], s[0]) for s in spans[k]), 0, -2
        for m in _TOKEN.finditer(text):
            node = len(places)
            while at < len(own) and own[at][1] <= m.start():
                at += 1
            labels.append(own[at][2] + 1 if at < len(own) and own[at][0] < m.end() else 0)
            features.append(_features(m[0]))
            if m.start() - end == 1:
                links.append((node - 1, node, 0))
            if (key := _same_key(m[0])) in seen:
                links.append((seen[key], node, 1))
            seen[key], end = node, m.end()
            places.append((k, *m.span()))
    return np.array(features, float).reshape(len(places), N_FEATURES), np.array(labels, int), np.array(links, int).reshape(-1, 3), places


def fit_field(texts: list[str], steps: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Word weights [feature, label] and link weights [type] by pseudo-likelihood, with pattern matches as labels."""
    features, labels, links, _ = build_field(texts, [pattern_spans(t) for t in texts])
    n_labels = len(KINDS) + 1
    weights, pulls = np.zeros((N_FEATURES, n_labels)), np.full(2, 0.5)
    if not len(labels):
        return weights, pulls
    truth, around = np.eye(n_labels)[labels], np.zeros((2, len(labels), n_labels))
    for a, b, kind in links:
        around[kind, a, labels[b]] += 1
        around[kind, b, labels[a]] += 1
    for _ in range(steps):
        scores = features @ weights + pulls[0] * around[0] + pulls[1] * around[1]
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        miss = truth - chance / chance.sum(axis=1, keepdims=True)
        weights += 2.0 * (features.T @ miss) / len(labels) - 1e-4 * weights
        pulls = np.clip(pulls + 0.5 * (around * miss).sum(axis=(1, 2)) / len(labels), 0, 3)
    return weights, pulls


def field_labels(features: np.ndarray, labels: np.ndarray, links: np.ndarray, weights: np.ndarray, pulls: np.ndarray) -> np.ndarray:
    """Marginal label probabilities by loopy belief propagation; words in pattern matches keep their label."""
    scores = features @ weights
    held = np.flatnonzero(labels)
    scores[held, labels[held]] += 20
    source, target = np.append(links[:, 0], links[:, 1]), np.append(links[:, 1], links[:, 0])
    back = np.roll(np.arange(len(source)), len(links))
    gain = np.expm1(pulls[np.append(links[:, 2], links[:, 2])])[:, None]
    messages = np.zeros((len(source), scores.shape[1]))
    for _ in range(ROUNDS if len(links) else 0):
        total = scores.copy()
        np.add.at(total, target, messages)
        sent = total[source] - messages[back]
        sent = np.exp(sent - sent.max(axis=1, keepdims=True))
        messages = np.log(sent.sum(axis=1, keepdims=True) + gain * sent)
        messages -= messages.max(axis=1, keepdims=True)
    np.add.at(scores, target, messages)
    chance = np.exp(scores - scores.max(axis=1, keepdims=True))
    return chance / chance.sum(axis=1, keepdims=True)


def find_spans(texts: list[str], weights: np.ndarray, pulls: np.ndarray) -> tuple[list[list[Span]], list[list[Span]]]:
    """Pattern spans of each text, and those plus the spans that the field adds."""
    base = [pattern_spans(t) for t in texts]
    features, labels, links, places = build_field(texts, base)
    full = [list(s) for s in base]
    if len(places):
        chance = field_labels(features, labels, links, weights, pulls)
        for node in np.flatnonzero((labels == 0) & (chance[:, 1:].max(axis=1) >= CERTAIN)):
            text, start, end = places[node]
            full[text].append((int(chance[node, 1:].argmax()), start, end))
    return base, [sorted(s) for s in full]


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def training_texts(docs: DataFrame) -> list[str]:
    """A bounded sample of texts, spread evenly over doc_id hashes; see TRAINING_DOCUMENTS."""
    share = max(1, docs.count() // TRAINING_DOCUMENTS)
    chosen = docs.where((F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0) & F.col("text").isNotNull() & (F.length("text") < 20_000))
    return [r.text for r in chosen.select(F.col("text").cast("string")).limit(2 * TRAINING_DOCUMENTS).collect()]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in each text of docs (doc_id, text); a null text counts as empty.

    Returns doc_id, n_email, n_ip, n_card, n_phone (pattern matches), base_sha256 (of their
    list) and spans, the list with those that the random field adds: kind:start:end
    in characters, by kind as in KINDS, then start, joined by commas.
    """
    weights, pulls = fit_field(training_texts(docs))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                base, full = find_spans(part["text"].to_pylist(), weights, pulls)
                counts = [pa.array([sum(s[0] == kind for s in own) for own in base], pa.int64()) for kind in range(len(KINDS))]
                digests = pa.array([sha256(_listed(own).encode()).hexdigest() for own in base])
                yield pa.RecordBatch.from_arrays([part["doc_id"], *counts, digests, pa.array(map(_listed, full), pa.string())], ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """docs with each span in text replaced by its kind, as in <email>; null texts stay null and all rows and columns stay."""
    weights, pulls = fit_field(training_texts(docs))

    @F.arrow_udf(StringType())
    def redact(texts: pa.Array) -> pa.Array:
        out = []
        for at in range(0, len(texts), 256):
            rows = texts.slice(at, 256).to_pylist()
            _, found = find_spans([t or "" for t in rows], weights, pulls)
            for text, spans in zip(rows, found, strict=True):
                pieces, last = [], 0
                for start, end, kind in sorted((s[1], s[2], s[0]) for s in spans):
                    if start >= last:
                        pieces += [text[last:start], f"<{KINDS[kind]}>"]
                    last = max(last, end)
                out.append(text if text is None or not spans else "".join(pieces) + text[last:])
        return pa.array(out, pa.string())

    return docs.withColumn("text", redact(F.col("text").cast("string"))).select(docs.columns)
