"""Corpus operators against brute force, exact round trips and held-out scores. All texts are made up for the tests."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from edgeflow.llm import grouped_links, jobs, language_model, packing, repeated_spans, subwords
from edgeflow.llm.credential_scan import label_findings, scan_credentials
from edgeflow.llm.near_duplicates import near_duplicates, without_near_duplicates
from edgeflow.llm.packing import best_fit, pack_texts
from edgeflow.llm.personal_data import find_personal_data, pattern_spans, redact_personal_data
from edgeflow.llm.quality import acceptable_documents, apply_policy, quality_ledger, rule_ablation
from edgeflow.llm.repeated_spans import without_repeated_spans
from edgeflow.llm.subwords import decode_tokens, encode_documents, load_pieces
from edgeflow.llm.url_trust import judge_pages, spread_trust
from edgeflow.llm.vector_search import nearest_vectors

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string, component string"
_random = random.Random(5)
VOCABULARY = ["".join(_random.choices("abcdefghij", k=_random.randint(2, 7))) for _ in range(400)]


def prose(words, seed):
    draw = random.Random(seed)
    return " ".join(draw.choice(VOCABULARY) + ("." if draw.random() < 0.1 else "") for _ in range(words))


def documents(spark, texts):
    """Rows with ids from 1, and columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, None, f"s{k % 3}" if k % 4 else None, len(t or ""), "x", "y") for k, t in enumerate(texts, 1)], DOCS)


@pytest.fixture(scope="module")
def texts():
    base = prose(300, 1).split(" ")
    copies = []
    for k in range(12):
        words = list(base)
        for at in random.Random(k).sample(range(300), k):
            words[at] = "changed"
        copies.append(" ".join(words))
    return [None, "", " \n\t ", "one two", "One\ntwo", *copies, copies[3].upper(), prose(120, 2), prose(5_000, 3), "a.b@c.example +1 555 123 4567 " * 3, "é ▁ 日本\x0b\x85x"]


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_brute_force(spark, texts):
    sets = {k: shingles(t) for k, t in enumerate(texts, 1)}
    component = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[b] = min(component[a], component[b])
    rows = near_duplicates(documents(spark, texts)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows} == {(k, len(sets[k]), component[k], component[k] == k) for k in sets}
    assert len(set(component.values())) < len(component) - 5
    kept = without_near_duplicates(documents(spark, texts))
    assert kept.columns == documents(spark, []).columns
    assert {r.doc_id for r in kept.collect()} == set(component.values())


def test_near_duplicates_in_groups_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(grouped_links, "BLOCK", 24)
    draw, base = random.Random(2), prose(120, 4).split(" ")
    texts = []
    for k in range(160):
        words = list(base)
        for at in draw.sample(range(120), draw.randint(0, 5)):
            words[at] = f"new{k}"
        texts.append(" ".join(words))
    sets = {k: shingles(t) for k, t in enumerate(texts, 1)}
    component = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if component[a] < component[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[b], changed = component[a], True
    assert {(r.doc_id, r.component_id) for r in near_duplicates(documents(spark, texts)).collect()} == set(component.items())


def test_trust_settles_to_personalised_pagerank(spark):
    """A chain of 30 hosts behind one trusted seed, and a blocked host at its end."""
    chain = [(f"h{k}", f"h{k + 1}", 1.0) for k in range(30)]
    links = spark.createDataFrame(chain, "source string, target string, weight double")
    seeds = spark.createDataFrame([("h0", 1.0, 0.0), ("h30", 0.0, 1.0)], "host string, trust double, distrust double")
    found = {r.host: (r.trust, r.distrust) for r in spread_trust(links, seeds).collect()}
    for k in range(31):
        assert found[f"h{k}"] == pytest.approx((0.15 * 0.85**k, 0.15 * 0.85 ** (30 - k)), rel=0.01)


def test_long_documents_fill_several_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 100)
    docs = documents(spark, ["word " * 1_000 for _ in range(30)])
    placed = pack_texts(docs, capacity=64).collect()
    assert sum(r.n_words for r in placed) == 30_000 and len({r.bin_id >> 32 for r in placed}) > 2


def test_pipeline_drops_copies_that_share_four_fifths(spark):
    words = [f"word{k}" for k in range(300)]
    copy = ["changed" if k % 50 == 25 else word for k, word in enumerate(words)]
    one, two = shingles(" ".join(words)), shingles(" ".join(copy))
    assert 0.8 <= len(one & two) / len(one | two) < 0.85
    docs = documents(spark, [" ".join(words), " ".join(copy), prose(300, 8)])
    assert {r.doc_id for r in corpus_pipeline.near_copies(spark, docs, "").collect()} == {1, 3}


def test_quality_measurements_and_verdicts(spark, texts):
    texts = [*texts, "same line here\n" * 30, prose(60, 9) + " ### $$$" * 10]
    rows = {r.doc_id: r for r in apply_policy(quality_ledger(documents(spark, texts))).collect()}
    for k, text in enumerate(texts, 1):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        repeated = len({i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(3)})
        assert (rows[k].n_words, rows[k].word_chars, rows[k].n_repeat_words) == (len(words), sum(map(len, words)), repeated)
        assert rows[k].base_failed == (len(words) < 50 or 100 * repeated > 50 * len(words))
    assert rows[len(texts) - 1].n_dup_lines == 29
    kept = acceptable_documents(documents(spark, texts))
    assert kept.columns == documents(spark, []).columns
    assert {r.doc_id for r in kept.collect()} == {k for k, r in rows.items() if r.kept}
    ablation = {r.rule: r for r in rule_ablation(quality_ledger(documents(spark, texts))).collect()}
    assert ablation["too_short"].n_failed == sum(r.n_words < 50 for r in rows.values())
    assert ablation["many_symbols"].n_only_this_rule >= 1


def test_repeated_passages_stay_only_in_their_first_place(spark):
    passage = "The first shared sentence has quite a few words in it. The second shared sentence also has many words. And a third one closes the whole passage here."
    own = [f"Opening words number {k} of this text. {passage} Closing words {k * 7} follow now." for k in range(3)]
    rows = [r.text for r in without_repeated_spans(documents(spark, [None, "", *own, "Short. Line."])).orderBy("doc_id").collect()]
    assert rows[:3] == [None, "", own[0]]
    assert rows[3:] == ["Opening words number 1 of this text. Closing words 7 follow now.", "Opening words number 2 of this text. Closing words 14 follow now.", "Short. Line."]


def sentences(text):
    """The sentences of a text as lists of lower-case words."""
    found, end = [], 0
    for word in re.finditer(r"[^\x20\x09-\x0D]+", text or ""):
        if not found or found[-1][-1][-1] in ".!?" or "\n" in text[end : word.start()]:
            found.append([])
        found[-1].append(word[0].lower())
        end = word.end()
    return found


def shortest_runs(own):
    """First and last sentence of the shortest long-enough run from each sentence on, and up to each sentence."""
    long_enough = [(a, b) for a in range(len(own)) for b in range(a + 1, len(own)) if sum(map(len, own[a : b + 1])) >= 20]
    ahead = {min((r for r in long_enough if r[0] == a), default=None) for a in range(len(own))}
    back = {max((r for r in long_enough if r[1] == b), default=None) for b in range(len(own))}
    return (ahead | back) - {None}


@pytest.mark.parametrize("common", [10_000, 1])
def test_repeated_passages_match_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(repeated_spans, "COMMON", common)
    shared, often = prose(90, 71), "A notice that many pages carry. " * 9
    made = [None, "", often, *[f"{prose(30, k)}.\n{often if k % 3 else shared}\n{prose(40, k % 7)}" for k in range(100, 130)]]
    frame = documents(spark, made)
    cut = [sentences(text) for text in made]
    places = {}
    for doc_id, own in enumerate(cut):
        for a, b in shortest_runs(own):
            places.setdefault(tuple(map(tuple, own[a : b + 1])), []).append((doc_id, a, b))
    gone = {(doc_id, k) for found in places.values() for doc_id, a, b in sorted(found)[1:] for k in range(a, b + 1)}
    expected = [[w for k, words in enumerate(own) if (doc_id, k) not in gone for w in words] for doc_id, own in enumerate(cut)]
    found = without_repeated_spans(frame.unionByName(frame.where("doc_id = 5"))).orderBy("doc_id").collect()
    assert found[4] == found[5]
    assert [(r.text or "").lower().split() for r in [*found[:5], *found[6:]]] == expected
    assert len(gone) > 100


def test_personal_data_patterns_and_redaction(spark, texts):
    text = "a@b.example x.y@z.c.d 1.2.3.4.5.6.7.300 card 4111 1111 1111 1111 and +1 (555) 123-4567."
    kinds = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", 2), (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", 1)]
    spans = pattern_spans(text)
    for kind, (pattern, n) in enumerate(kinds):
        assert [s[1:] for s in spans if s[0] == kind] == [m.span() for m in re.finditer(pattern, text)][:n]
    assert [text[a:b] for k, a, b in spans if k > 1] == ["4111 1111 1111 1111", "+1 (555) 123-4567"]
    rows = find_personal_data(documents(spark, [*texts, text])).collect()
    assert len(rows) == len(texts) + 1
    assert (rows[-1].n_email, rows[-1].n_ip, rows[-1].n_card, rows[-1].n_phone) == (2, 1, 1, 1)
    redacted = {r.doc_id: r.text for r in redact_personal_data(documents(spark, [*texts, text])).collect()}
    assert redacted[1] is None and redacted[2] == ""
    assert redacted[len(texts) + 1].startswith("<email> <email> <ip>") and redacted[len(texts) + 1].endswith("<card> and <phone>.")


def test_nearest_vectors_with_ties_and_unusable_rows(spark):
    draw = np.random.default_rng(1)
    vectors = [draw.normal(size=8).tolist() for _ in range(200)] + [[1.0] * 8] * 60 + [None, [0.0] * 8, [float("nan")] * 8, [None] * 8]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    usable = {k: np.array(v) for k, v in enumerate(vectors[:260])}
    found = {}
    for row in nearest_vectors(frame, frame.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
    assert set(found) == {k for k in usable if k % 20 == 0}
    for query, ids in found.items():
        assert ids == sorted((k for k in usable if k != query), key=lambda k, q=query: (-(usable[k] * usable[q]).sum(), k))[:20]


def test_routed_search_finds_nearly_all_neighbours(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(30, 16))
    vectors = centres[draw.integers(30, size=4_000)] + 0.7 * draw.normal(size=(4_000, 16))
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(5_000, [1.0] * 3)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for row in nearest_vectors(frame, frame.where("vec_id % 20 = 0"), part_size=200).collect():
        assert math.isclose(row.score, float(vectors[row.query_id] @ vectors[row.vec_id]), abs_tol=1e-9)
        found.setdefault(row.query_id, {})[row.rank] = row.vec_id
    assert set(found) == set(range(0, 4_000, 20)) and all(set(x) == set(range(1, 21)) for x in found.values())
    scores = vectors[::20] @ vectors.T
    scores[np.arange(200), np.arange(0, 4_000, 20)] = -np.inf
    near = np.argsort(-scores, axis=1)[:, :20]
    assert np.mean([len(set(near[k].tolist()) & set(found[20 * k].values())) / 20 for k in range(200)]) >= 0.9


@pytest.mark.parametrize("dropout", [0.0, 0.3])
def test_subwords_decode_exactly(spark, texts, dropout):
    from sentencepiece import SentencePieceProcessor

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    names = {k: piece for piece, (k, _) in load_pieces(model).items()}
    plain, changed = SentencePieceProcessor(model_file=model), 0
    for row in encode_documents(documents(spark, texts), model, dropout, seed=3).collect():
        text = texts[row.doc_id - 1]
        assert (row.token_ids is None) == (text is None)
        if text is not None:
            assert decode_tokens(row.token_ids, names) == text
            changed += list(row.token_ids) != plain.encode(text) and text.isascii() and "  " not in text
    assert (changed > 10) == (dropout > 0)


def test_decoded_table_equals_its_texts(spark, texts, tmp_path):
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = jobs.document_tokens(spark, str(tmp_path)).select("doc_id", "text_hash").collect()
    expected = documents(spark, texts).select("doc_id", F.xxhash64("text").alias("text_hash")).collect()
    assert sorted(rows) == sorted(expected)


def test_pieces_of_source_code_are_used(spark):
    from sentencepiece import SentencePieceProcessor

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    text = "def __init__(self): ____;\r\n"
    (row,) = encode_documents(documents(spark, [text]), model, 0.0).collect()
    assert row.token_ids == SentencePieceProcessor(model_file=model).encode(text)


def test_each_occurrence_of_a_word_is_cut_up_anew(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    names = {k: piece for piece, (k, _) in load_pieces(model).items()}
    rows = encode_documents(documents(spark, ["something " * 200] * 8), model, 0.3).collect()
    found = []
    for row in rows:
        words = "|".join(names[k] for k in row.token_ids).split("▁")
        found.append(tuple(w.strip("|") for w in words))
    assert len(set(found)) == len(rows)
    assert all(len(set(words)) > 10 for words in found)


def test_long_and_short_segments_merge_alike(monkeypatch):
    merges = subwords.Merges(load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    texts, keys = [prose(200, 6), "", "a" * 50 + " ===== é▁"], np.arange(3, dtype=np.uint64)
    in_step = subwords.encode_batch(texts, keys, merges, 0.2)
    monkeypatch.setattr(subwords, "LONGEST", 1)
    for one, other in zip(in_step, subwords.encode_batch(texts, keys, merges, 0.2), strict=True):
        assert one.tolist() == other.tolist()


def test_language_model_counts_and_held_out_gain(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 300)
    nouns, verbs = [f"noun{k}" for k in range(40)], [f"verb{k}" for k in range(40)]
    draw = random.Random(2)
    texts = [None, "", *(" ".join(draw.choice(nouns if k % 2 else verbs) for k in range(60)) for _ in range(150)), "unseen Words"]
    tokens = {k: [*(t or "").lower().split(), None] for k, t in enumerate(texts, 1)}
    counts = Counter(w for k, t in tokens.items() if zlib.crc32(str(k).encode()) % 10 for w in t)
    total = sum(counts.values())
    rows = language_model.score_documents(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = tokens[row.doc_id]
        expected = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert row.base_score == pytest.approx(expected)
    held = [r for r in rows if r.held_out and r.n_tokens > 10]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 5 * len(held)


def test_model_probabilities_sum_to_one():
    codes = np.arange(0, 50_000, 7)
    table = language_model.train_log_bilinear(codes, np.ones(len(codes), int), steps=20)
    assert np.allclose((10.0**table).sum(axis=1), 1, atol=1e-4)


def test_context_decides_between_words_that_share_a_class(spark):
    draw, common = random.Random(3), [f"{a}{b}" for a in "abcdefghijk" for b in "lmnopqrstu"]
    held = [k for k in range(1, 1_000) if not zlib.crc32(str(k).encode()) % 10][:2]
    pairs = [("left", "zza"), ("right", "zzb")]
    texts = {k: " ".join([*draw.sample(common, 110), *(f"{a} {b}{draw.randrange(20)}" for a, b in pairs * 3)]) for k in range(1, 400)}
    texts |= {held[0]: " ".join(f"left zza{k} right zzb{k}" for k in range(20)), held[1]: " ".join(f"left zzb{k} right zza{k}" for k in range(20))}
    scores = {r.doc_id: r.score for r in language_model.score_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert scores[held[0]] > scores[held[1]] + 1


def test_word_shares_sum_to_one_in_every_context():
    draw = np.random.default_rng(1)
    two, one, vectors = (draw.normal(0, 0.3, (n, w)) for n, w in ((129, 24), (129, 24), (50, 25)))
    shares = draw.dirichlet(np.ones(51))[:50]
    raised = shares * np.exp((two[3] + one[7]) @ vectors[:, :24].T + vectors[:, 24])
    assert language_model.class_sums(shares, vectors, two, one)[3 * 129 + 7] == pytest.approx(raised.sum() + 1 - shares.sum())


def test_url_rules_and_trust(spark):
    urls = [None, "no scheme", "http://Sub.Example.NET/en/a?x", "http://a.net/x", "http://a.net", "https://x.example.com/de/1", "http://y.org/fr/", "http://friend.org/", "http://bad.org/?q"]
    html = [None, "", "", "", "", "", '<a href="http://friend.org/">', "", '<a href="http://x.example.com/de/1">']
    pages = spark.createDataFrame([(k, u, h, "v") for k, (u, h) in enumerate(zip(urls, html, strict=True))], "page_id long, url string, html string, verdict string")
    rows = {r.page_id: r for r in judge_pages(pages).collect()}
    assert [rows[k].rule for k in range(9)] == [None, None, "example.net/en/", "net/", None, "example.com/de/", "org/fr/", None, None]
    assert [rows[k].verdict for k in range(9)] == ["allow", "allow", "allow", "block", "block", "block", "allow", "allow", "block"]
    assert (rows[0].host, rows[1].path, rows[2].host, rows[2].path, rows[8].path) == ("", "", "sub.example.net", "/en/a", "/")


def test_best_fit_takes_the_tightest_compatible_bin():
    assert best_fit([(6, 1, 0), (5, 2, 0), (4, 1, 0), (4, 2, 0), (1, 0, 0)], 10, 1) == [0, 1, 1, 0, 1]
    assert best_fit([(4, 0, 1), (4, 0, 1), (4, 0, 0)], 10, 1) == [0, 1, 0]


def test_packing_holds_its_limits(spark, texts):
    docs = documents(spark, texts)
    rows = pack_texts(docs, capacity=512).collect()
    words, sources = Counter(), Counter()
    for row in rows:
        words[row.doc_id] += row.n_words
        sources[row.bin_id, f"s{row.doc_id % 3}" if row.doc_id % 4 else row.doc_id] += 1
        assert row.bin_id is None or row.n_words <= row.bin_words <= 512
    assert words == Counter({k: len((t or "").encode().split()) for k, t in enumerate(texts, 1)})
    assert max(n for (b, _), n in sources.items() if b is not None) <= 2


def test_credentials_are_told_from_long_words(spark):
    draw = random.Random(4)
    keys = ["".join(draw.choices("0123456789abcdef", k=40)) for _ in range(30)]
    texts = [f'{prose(20, k)} token = "{key}" {prose(5, k)}' for k, key in enumerate(keys)]
    texts += [f"{prose(20, k)} see /usr/share/{VOCABULARY[k]}/{VOCABULARY[k + 1]}/page{k} now" for k in range(30)]
    assert {r.finding for r in scan_credentials(documents(spark, [None, "", *texts])).collect()} == set(keys)


def test_short_and_digit_free_credentials(spark):
    # All keys and passwords are made up for the test.
    draw = random.Random(6)
    letters = "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ"
    keys = ["".join(draw.choices(letters, k=20)) for _ in range(20)]
    short = ["".join(draw.choices(letters + "!#%", k=9)) + "!" for _ in range(20)]
    texts = [f'{prose(20, k)} secret = "{key}" {prose(5, k)}' for k, key in enumerate(keys)]
    texts += [f'{prose(20, k)} {{"password": "{value}"}} {prose(5, k)}' for k, value in enumerate(short)]
    texts += [f"{prose(20, k)} see /usr/share/{VOCABULARY[k]}/{VOCABULARY[k + 1]}/page{k} now" for k in range(30)]
    assert {r.finding for r in scan_credentials(documents(spark, texts)).collect()} == {*keys, *short}
    rows = [(keys[0], "we found "), (short[0], '"token": "'), ("/usr/share/page1", "see "), ("never", "The secret: ")]
    labels = label_findings(spark.createDataFrame(rows, "finding string, near string")).collect()
    assert [r.label for r in labels] == [None, 1, 0, None]


def test_bare_keys_are_found_and_placeholders_are_not(spark):
    # All keys are made up for the test.
    draw = random.Random(8)
    letters = "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ0123456789"
    keys = ["".join(draw.choices(letters, k=40)) for _ in range(60)]
    stand_ins = ["null", "None", "changeme", "$PASSWORD", "xxxxxxxx", "<token>", "os.environ"]
    texts = [f"{prose(20, k)} {key} {prose(5, k)}" for k, key in enumerate(keys)]
    texts += [f"{prose(20, k)} password: {stand_ins[k % 7]} {prose(5, k)}" for k in range(60)]
    texts += [f"{prose(9, k)} see {VOCABULARY[k]}{VOCABULARY[k + 1]}{VOCABULARY[k + 2]}abcdefgh" for k in range(40)]
    texts += ["the key: 5 is here", "key: x", 'token = "' + "ab1" * 3_000 + '"']
    found = {r.finding for r in scan_credentials(documents(spark, texts)).collect()}
    assert len(found & set(keys)) >= 57
    assert not found & {*stand_ins, "x"} and not {f for f in found if f.endswith("abcdefgh")}


def test_empty_tables(spark):
    empty = documents(spark, [])
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    for operator in (near_duplicates, quality_ledger, without_repeated_spans, find_personal_data, redact_personal_data, language_model.score_documents, pack_texts, scan_credentials):
        assert operator(empty).count() == 0
    assert encode_documents(empty, model).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_vectors(vectors, vectors).count() == 0
    assert judge_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
