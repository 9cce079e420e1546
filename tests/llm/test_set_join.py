"""The parity-sketch join against all pairs compared directly. All texts are made up for the tests."""

import random
from itertools import combinations

import numpy as np
import pytest

from edgeflow.llm import grouped_links
from edgeflow.llm.set_join import similar_sets, sketch_keys


def shingles(text, size=4):
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))) if words else frozenset()


def expected(rows, percent=85):
    sets = {k: shingles(t) for k, t in rows}
    component = {k: k for k in sets}

    def root(k):
        while component[k] != k:
            k = component[k]
        return k

    for a, b in combinations(sorted(sets), 2):
        one, two = sets[a], sets[b]
        if one and min(len(one), len(two)) * 100 >= percent * max(len(one), len(two)) and 100 * len(one & two) >= percent * len(one | two):
            low, high = sorted((root(a), root(b)))
            component[high] = low
    return {(k, len(sets[k]), root(k)) for k in sets}


def edited(words, changes, draw):
    words = list(words)
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


def test_join_matches_all_pairs(spark):
    draw = random.Random(4)
    texts = [None, "", " \n", "one", "ONE", "one two three", "one two three four", "one two three four five"]
    for size in (8, 12, 30, 90, 400):
        for _ in range(4):
            words = [f"w{draw.randrange(10**5)}" for _ in range(size)]
            texts += [edited(words, draw.randrange(1 + size // 25), draw) for _ in range(6)]
            texts += [" ".join(words[draw.randrange(1 + size // 6) :]) for _ in range(3)]
    rows = list(enumerate(texts, 1))
    draw.shuffle(rows)
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in rows], "doc_id long, text string, cluster string, component int")
    found = similar_sets(docs)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert {tuple(r) for r in found.collect()} == expected(rows)


@pytest.mark.parametrize("block", [16, 100])
def test_groups_larger_than_a_block(spark, monkeypatch, block):
    """One large group of near copies, and a template whose texts are close but mostly not linked."""
    monkeypatch.setattr(grouped_links, "BLOCK", block)
    draw = random.Random(9)
    base, form = ([f"{name}{k}" for k in range(120)] for name in "bf")
    rows = [(k, edited(base, draw.randrange(4), draw)) for k in range(150)]
    rows += [(k, edited(form, draw.choice([2, 3, 4, 5]), draw)) for k in range(200, 300)]
    rows += [(400, rows[3][1]), (400, rows[3][1])]
    found = similar_sets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in found} == expected(rows)
    assert len(found) == len(rows)
    assert len({r.component_id for r in found if 200 <= r.doc_id < 300}) > 2


def test_every_pair_at_the_threshold_shares_a_key():
    draw = np.random.default_rng(3)
    for size in (7, 13, 20, 27, 40, 100, 333, 2_000):
        for _ in range(20):
            common = draw.integers(0, 2**63, size, dtype=np.uint64)
            extra = draw.integers(0, 2**63, size * 15 // 85, dtype=np.uint64)
            cut = int(draw.integers(0, len(extra) + 1))
            if not len(extra):
                continue
            number, keys, _ = sketch_keys([np.concatenate([common, extra[:cut]]), np.concatenate([common, extra[cut:]])], 85)
            assert set(keys[number == 0].tolist()) & set(keys[number == 1].tolist())


def test_empty_table(spark):
    assert similar_sets(spark.createDataFrame([], "doc_id long, text string")).collect() == []
