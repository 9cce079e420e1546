"""Lexical search against scores computed text by text. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

from edgeflow.llm import lexical_search
from edgeflow.llm.lexical_search import search_documents

TERM = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


def expected(docs, items, top):
    counts = [(k, Counter(terms(t))) for k, t in docs]
    filled, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(x for _, c in counts for x in c)
    rows = []
    for item, text in items:
        scores = []
        for k, c in counts:
            m = 10 + 90 * c.total() * filled // length
            shared = [x for x in set(terms(text)) if c[x]]
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[x] + 1))) * (10**9 * c[x] // (1000 * c[x] + 8 * m)) for x in shared)
            scores += [(-score, k)] if score else []
        rows += [(item, place, k, -score) for place, (score, k) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows)


def test_search_matches_direct_scores(spark, monkeypatch):
    draw = random.Random(2)
    words = ["the", "a", "the-a", "ab", "abc", "Bc", "É", "é1", "日本", "x_y", "__", "42"]
    docs = [(k, " ".join(draw.choices(words, k=draw.randint(1, 30)))) for k in range(300)]
    docs += [(1000, None), (1001, ""), (1002, "--- "), (1003, "The the THE"), (5, docs[5][1]), (1004, "the ab " * 20_000)]
    items = [(1, "the ab"), (2, None), (3, "  "), (4, "unseen"), (5, "É 42, é1 the The"), (6, "x bc abc 日本"), (None, "a")]
    frame = spark.createDataFrame([(k, t, 1, "x") for k, t in docs], "doc_id long, text string, item_id int, score string").repartition(3)
    asked = spark.createDataFrame([(k, t, 1) for k, t in items], "item_id int, text string, doc_id int")
    for top, block in ((10, 50_000), (3, 2)):
        monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block)
        found = [tuple(r) for r in search_documents(frame, asked, top).collect()]
        assert sorted(found, key=str) == sorted(_keyed(docs, items, top), key=str)


def _keyed(docs, items, top):
    """Expected rows, with the null item keyed apart because nulls do not sort."""
    return [(None if item == -1 else item, *rest) for item, *rest in expected(docs, [(-1 if k is None else k, t) for k, t in items], top)]


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search_documents(docs.limit(0), items).collect() == []
    assert search_documents(docs, items.limit(0)).collect() == []
    assert search_documents(docs, items).columns == ["item_id", "rank", "doc_id", "score"]
