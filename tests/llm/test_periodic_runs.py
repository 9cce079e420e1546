"""Periodic runs against a direct search for every period. All texts are made up for the tests."""

import random

import pytest

from edgeflow.llm.periodic_runs import collapse_periodic_runs


def expected(text, exponent=4, least=6):
    """Runs and remaining text, by comparing each word with the one `period` before it."""
    words = (text or "").replace("\x0b", " ").split()
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [words[k] == words[k - period] for k in range(period, len(words))] + [False]
        start = None
        for k, equal in enumerate(same):
            if equal and start is None:
                start = k
            elif not equal and start is not None:
                if k - start >= period:
                    found.setdefault((start, k - start + period), period)
                start = None
    runs = sorted((s, q, n) for (s, n), q in found.items() if n >= max(least, exponent * q))
    gone = {k for s, q, n in runs for k in range(s + q, s + n)}
    return [(s, n, q) for s, q, n in runs], " ".join(w for k, w in enumerate(words) if k not in gone)


def results(frame):
    return {r.doc_id: ([tuple(x) for x in r.runs], r.text) for r in frame.collect()}


@pytest.mark.parametrize(("exponent", "least"), [(4, 6), (2, 1)])
def test_runs_match_direct_search(spark, exponent, least):
    draw = random.Random(11)
    texts = [None, "", " \n ", "one", "a a a a a a", "A a a a a a", "b " * 5_000, "x y\n" * 40 + "end", "é ñ\x0b" * 9]
    for _ in range(150):
        words = [draw.choice("abc"[: draw.randint(1, 3)]) for _ in range(draw.randint(1, 60))]
        start, period = draw.randrange(len(words)), draw.randint(1, 7)
        for k in range(start + period, len(words)):
            words[k] = words[k - period]
        texts.append(" ".join(words + [draw.choice("abc") for _ in range(draw.randint(0, 9))]))
    short = [t for t in texts if len(t or "") < 5_000]
    docs = spark.createDataFrame([(k, t, "clash", 0) for k, t in enumerate(short)], "doc_id long, text string, runs string, start int")
    assert results(collapse_periodic_runs(docs, exponent, least)) == {k: expected(t, exponent, least) for k, t in enumerate(short)}
    long = spark.createDataFrame([(1, "b " * 5_000)], "doc_id long, text string")
    assert results(collapse_periodic_runs(long)) == {1: ([(0, 5_000, 1)], "b")}


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(7, "a b " * 6), (7, "a b " * 6), (None, "c")], "doc_id long, text string")
    rows = sorted(((r.doc_id, len(r.runs), r.text) for r in collapse_periodic_runs(docs).collect()), key=str)
    assert rows == [(7, 1, "a b"), (7, 1, "a b"), (None, 0, "c")]
    assert collapse_periodic_runs(docs.limit(0)).count() == 0
