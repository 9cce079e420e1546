"""Find credentials in text and drop false findings with a random forest.

Candidates are long runs of key-like characters, and values of any length that are assigned to a
credential's name. Each is described by its length, how its
characters follow each other, how much of it dictionary words cover, whether it is part of a path, and the words
around it. A forest trained on labelled findings decides which are credentials.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The forest is trained on at most this many findings of each label.
TRAINING_FINDINGS = 5_000
#: Dictionary words make up at least one in so many of all words, so there are no more than that.
DICTIONARY_SHARE = 20_000

_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+")
_NAME = r"(?i)(?:token|secret|passw\w{0,20}|pwd|key|credentials?)[\"']?\s{0,9}[:=]\s{0,9}"
_NAMED = re.compile(_NAME + r"(?:\"([^\"\n]+)\"|'([^'\n]+)'|([^\s\"']*[^\s\"'.,;)]))")
_KEYWORD = re.compile(r"(?i)token|secret|passw|api.?key|access.?key|credential|auth|private.?key")
_ASSIGNED = re.compile(r"[:=]\s*[\"']?$")
#: What stands in for a value: empty words, one repeated character, and references to variables.
PLACEHOLDER = (
    r"(?i)^(null|none|nil|undefined|true|false|todo|tbd|change.?me|example|placeholder|redacted|passw(or)?d|secret|token|(.)\3*|your[-_ ].*)$"
    r"|^(\$\{?\w+\}?|%\w+%|<[^>]*>|\{.*\})$|^(os\.environ|process\.env|env)\b|\w\($"
)
#: The first features describe the value alone, the others what stands around it.
OF_VALUE = 6
FOUND = "doc_id long, start int, stop int, finding string, near string, features array<double>"


def describe(text: str, start: int, stop: int, dictionary: frozenset[str]) -> list[float]:
    """The forest's view of one candidate."""
    value, before, after = text[start:stop], text[max(0, start - 40) : start], text[stop : stop + 20]
    kinds = np.array([0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3 for c in value])
    _, counts = np.unique(list(value), return_counts=True)
    share = counts / counts.sum()
    lower, covered, at = value.lower(), 0, 0
    while at < len(lower):
        size = next((n for n in range(10, 3, -1) if lower[at : at + n] in dictionary and at + n <= len(lower)), 0)
        covered, at = covered + size, at + max(size, 1)
    return [
        float(len(value)), float((kinds[1:] != kinds[:-1]).sum() / max(1, len(kinds) - 1)), float((kinds == 0).mean()), float(-(share * np.log2(share)).sum()), covered / len(lower),
        float(value.count("/")), float("://" in before or before.endswith((".", "/", "@"))), float(bool(_KEYWORD.search(before))), float(bool(_ASSIGNED.search(before))), float(after[:1] in ("\"", "'")),
    ]


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Where values behind a credential's name are, and long runs outside them."""
    named = [m.span(m.lastindex) for m in _NAMED.finditer(text)]
    spans, at = list(named), 0
    for m in _CANDIDATE.finditer(text):
        while at < len(named) and named[at][1] <= m.start():
            at += 1
        if at == len(named) or named[at][0] >= m.end():
            spans.append(m.span())
    return sorted(spans)


def find_candidates(dictionary: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = frozenset(dictionary)
        for batch in batches:
            rows = [
                (doc_id, start, stop, text[start:stop], text[max(0, start - 40) : start], describe(text, start, stop, words))
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True)
                for start, stop in candidate_spans(text)
            ]
            if rows:
                kinds = [pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.string(), pa.list_(pa.float64())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["doc_id", "start", "stop", "finding", "near", "features"])

    return find


def corpus_dictionary(docs: DataFrame) -> list[str]:
    """Plain words of 4 to 10 letters that make up at least one in DICTIONARY_SHARE of all such words in docs."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\b[a-z]{4,10}\b"), 0)).alias("word")).groupBy("word").count().checkpoint()
    total = words.agg(F.sum("count")).first()[0] or 0
    return sorted(r.word for r in words.where(F.col("count") * DICTIONARY_SHARE >= total).collect())


def label_findings(candidates: DataFrame) -> DataFrame:
    """First labels where nobody has reviewed findings yet.

    1 if the value is assigned to a credential's name and is no plain word, or if letters and digits
    alternate throughout a long one; 0 for placeholders, and elsewhere for plain words, numbers,
    lower-case paths, parts of addresses and rules of punctuation; null where the context is unclear.
    """
    assigned, value = F.col("near").rlike(_NAME + "[\"']?$"), F.col("finding")
    word = value.rlike(r"^[A-Z]?[a-z]+([-_ ][A-Z]?[a-z]+)*$")
    other = word | value.rlike(r"^/?[a-z0-9_-]+(/[a-z0-9_-]+)+/?$|^[+/_=-]+$|^[0-9-]+$") | F.col("near").rlike(r"://\S*$")
    mixed = value.rlike(r"^(?=.{32})([A-Za-z]{0,12}[0-9]{1,12}){5,}[A-Za-z]{0,12}$") & value.rlike("[A-Za-z].*[0-9].*[A-Za-z].*[0-9].*[A-Za-z]")
    label = F.when(value.rlike(PLACEHOLDER), 0).when(assigned & ~word, 1).when(~assigned & other, 0).when(mixed, 1)
    return candidates.withColumn("label", label)


def train_filter(findings: DataFrame) -> Model | None:
    """A random forest from labelled findings (features, label), at most TRAINING_FINDINGS of each label; None without both labels."""
    rows = findings.select("features", F.col("label").cast("double").alias("label")).where("label is not null")
    chosen = rows.where("label = 1").limit(TRAINING_FINDINGS).unionByName(rows.where("label = 0").limit(TRAINING_FINDINGS)).checkpoint()
    if chosen.select("label").distinct().count() < 2:
        return None
    return RandomForestClassifier(numTrees=20, maxDepth=6, seed=11).fit(chosen.withColumn("features", array_to_vector("features")))


def scan_credentials(docs: DataFrame, findings: DataFrame | None = None, least: float = 0.5) -> DataFrame:
    """Credentials in docs (doc_id, text): doc_id, start, stop (characters), finding and probability of at least `least`.

    findings holds reviewed candidates (features, label). Without it, label_findings
    gives first labels. As those follow from what stands around a value, the forest then sees the value alone,
    and so finds credentials without a name too. Placeholders are never reported. If only one label occurs, nothing can be told apart and the labels themselves decide.
    Null texts have no findings.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("text is not null")
    candidates = label_findings(texts.mapInArrow(find_candidates(corpus_dictionary(texts)), FOUND)).checkpoint()
    if findings is None:
        findings = candidates = candidates.withColumn("features", F.slice("features", 1, OF_VALUE))
    model = train_filter(findings)
    if model is None:
        judged = candidates.withColumn("probability", F.col("label").cast("double"))
    else:
        from pyspark.ml.functions import vector_to_array

        scored = model.transform(candidates.drop("label").withColumn("features", array_to_vector("features")))
        judged = scored.withColumn("probability", vector_to_array("probability")[1])
    return judged.where((F.col("probability") >= least) & ~F.col("finding").rlike(PLACEHOLDER)).select("doc_id", "start", "stop", "finding", "probability")
