"""Score texts with a log-bilinear language model.

Every word belongs to a class: the most frequent words have one of their own, and the
rest share classes by their first two letters. The model predicts the next class from
the two before it, trained by noise-contrastive estimation: each context class has a vector per
position, their sum meets the vector of each candidate class in a dot product.

Within a shared class, the context also decides which word comes. Every word that makes up at least one
in FREQUENT of the training tokens has a vector of its own, fitted to the contexts it was seen in, which
raises or lowers its smoothed share of the class. Rarer words keep their share. All parts are
normalised, so scores are proper probabilities.

Word counts, class sequences and the contexts of each word come from all training texts and are summed
in Spark. The driver sees the class sequences, at most CLASSES ** 3 sums, and the vectors of frequent words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.llm.words import Words, slices, split_words

CLASSES, SINGLE_WORDS, WIDTH = 128, 95, 24
#: Words that make up at least one in FREQUENT of all training tokens have vectors and are sent to every task: at most so many.
FREQUENT = 4_000_000
SMOOTHING = 0.1
#: A word's vector counts as if seen this often in average contexts too, which keeps rare words near their share.
PRIOR = 60.0
#: Contexts drawn per class, to which a word's own contexts are compared.
DRAWN = 512
END = np.uint64(0x5851F42D4C957F2D)
START_CLASS = CLASSES
SHARED = CLASSES - SINGLE_WORDS - 1


def shared_classes(words: Words) -> np.ndarray:
    """The class that each word has if it is not frequent, by its first two bytes with A-Z lowered."""
    folded = np.where((words.data >= 65) & (words.data <= 90), words.data + 32, words.data).astype(np.int64)
    second = np.where(words.end - words.start > 1, folded[np.minimum(words.start + 1, max(len(folded) - 1, 0))], 0)
    return SINGLE_WORDS + 1 + (folded[words.start] * 31 + second * 7) % SHARED


def token_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and shared class of every token, each text closed by an end token (class 0), and where texts start."""
    words = split_words(texts)
    hashes = np.insert(words.hashes, words.first[1:], END)
    classes = np.insert(shared_classes(words), words.first[1:], 0)
    return hashes, classes, words.first + np.arange(len(words.first))


def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high in slices(batch["text"], 8 << 20):
            hashes, classes, _ = token_stream(batch["text"].slice(low, high - low))
            found, at, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(classes[at].astype(np.int32)), pa.array(n)], ["word", "class", "n"])


def _look_up(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places of hashes in a sorted array, -1 where absent."""
    if not len(known):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at, -1)


def _single_classes(hashes: np.ndarray, classes: np.ndarray, singles: np.ndarray, order: np.ndarray) -> np.ndarray:
    at = _look_up(singles, hashes)
    return np.where(at >= 0, order[at] if len(order) else 0, classes)


def count_contexts(singles: np.ndarray, order: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch["text"], 8 << 20):
                hashes, classes, first = token_stream(batch["text"].slice(low, high - low))
                found, n = np.unique(_context_codes(_single_classes(hashes, classes, singles, order), first), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["code", "n"])

    return count


def _context_codes(classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The two classes before each token, and its own, as one number."""
    one, two = np.append(START_CLASS, classes[:-1]), np.append([START_CLASS] * 2, classes[:-2])[: len(classes)]
    begins = first[:-1]
    one[begins] = two[begins] = START_CLASS
    two[begins[begins + 1 < first[1:]] + 1] = START_CLASS
    return (two * (CLASSES + 1) + one) * CLASSES + classes


def train_log_bilinear(codes: np.ndarray, counts: np.ndarray, steps: int = 1500, batch: int = 2048, noise: int = 8, seed: int = 1) -> np.ndarray:
    """Fit the class model to weighted class sequences; returns log10 probabilities [context pair, class]."""
    return _class_probabilities(_class_vectors(codes, counts, steps, batch, noise, seed))


def _class_vectors(codes: np.ndarray, counts: np.ndarray, steps: int = 1500, batch: int = 2048, noise: int = 8, seed: int = 1) -> list[np.ndarray]:
    """Vectors of the class two places before, of the class before and of the next class, and the next class's offset.

    Noise-contrastive estimation: each true next class is told apart from `noise` classes drawn from
    their overall frequencies.
    """
    draw = np.random.default_rng(seed)
    contexts, targets = np.divmod(codes, CLASSES)
    before, last = np.divmod(contexts, CLASSES + 1)
    overall = np.bincount(targets, counts, CLASSES) + 1.0
    overall /= overall.sum()
    tables = [draw.normal(0, 0.1, (CLASSES + 1, WIDTH)), draw.normal(0, 0.1, (CLASSES + 1, WIDTH)), draw.normal(0, 0.1, (CLASSES, WIDTH)), np.log(overall)]
    squares = [np.full_like(t, 1e-6) for t in tables]
    reach, heard = np.cumsum(counts) / counts.sum(), np.cumsum(overall)
    for step in range(steps):
        rows = np.minimum(np.searchsorted(reach, draw.random(batch)), len(codes) - 1)
        a, b = before[rows], last[rows]
        words = np.minimum(np.searchsorted(heard, draw.random((batch, noise + 1))), CLASSES - 1)
        words[:, 0] = targets[rows]
        context, vectors = tables[0][a] + tables[1][b], tables[2][words]
        margin = np.einsum("nd,nkd->nk", context, vectors) + tables[3][words] - np.log(noise * overall[words])
        slope = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        slope[:, 0] -= 1
        pull = np.einsum("nk,nkd->nd", slope, vectors)
        push = slope[:, :, None] * context[:, None, :]
        flat = words.ravel()
        marks = np.zeros((CLASSES, len(flat)), np.float32)
        marks[flat, np.arange(len(flat))] = 1
        gradients = [np.zeros_like(t) for t in tables[:2]] + [marks @ push.reshape(-1, WIDTH), np.bincount(flat, slope.ravel(), CLASSES)]
        np.add.at(gradients[0], a, pull)
        np.add.at(gradients[1], b, pull)
        rate = 0.3 * (1 - step / steps) + 0.01
        for table, square, gradient in zip(tables, squares, gradients, strict=True):
            gradient /= batch
            square += gradient**2
            table -= rate * gradient / np.sqrt(square)
    return tables


def _class_probabilities(tables: list[np.ndarray]) -> np.ndarray:
    """Normalise all contexts with one matrix product."""
    pairs = (tables[0][:, None, :] + tables[1][None, :, :]).reshape(-1, WIDTH)
    scores = pairs @ tables[2].T + tables[3]
    scores -= scores.max(axis=1, keepdims=True)
    return ((scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))) / np.log(10)).astype(np.float32)


def context_features(tables: list[np.ndarray], codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the class two places before and the class before add to a context's vector, [class, WIDTH] each.

    The class model's vectors are turned and scaled so that, over all training contexts, each part of
    the sum has mean 0 and variance 1.
    """
    weights = np.bincount(codes // CLASSES, counts, (CLASSES + 1) ** 2)
    both = (tables[0][:, None, :] + tables[1][None, :, :]).reshape(-1, WIDTH)
    mean = np.average(both, axis=0, weights=weights)
    spread, axes = np.linalg.eigh(np.cov(both.T, aweights=weights, ddof=0))
    turn = axes / np.sqrt(np.maximum(spread, max(1e-3 * spread.max(), 1e-9)))
    return ((tables[0] - mean) @ turn).astype(np.float32), (tables[1] @ turn).astype(np.float32)


def typical_contexts(codes: np.ndarray, counts: np.ndarray, two: np.ndarray, one: np.ndarray) -> np.ndarray:
    """DRAWN context vectors of each class, evenly spaced over its training contexts and with their exact mean."""
    typical = np.zeros((CLASSES, DRAWN, WIDTH), np.float32)
    contexts, targets = np.divmod(codes, CLASSES)
    for own in np.unique(targets):
        here = np.flatnonzero(targets == own)
        reach = np.cumsum(counts[here])
        before, last = np.divmod(contexts[here], CLASSES + 1)
        rows = np.searchsorted(reach, (np.arange(DRAWN) + 0.5) * reach[-1] / DRAWN)
        drawn = two[before[rows]] + one[last[rows]]
        mean = (np.bincount(before, counts[here], CLASSES + 1) @ two + np.bincount(last, counts[here], CLASSES + 1) @ one) / reach[-1]
        typical[own] = drawn - drawn.mean(axis=0) + mean
    return typical


def sum_word_contexts(model: dict) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For every frequent word without a class of its own: the sum of the context vectors it was seen in."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model["shared"].value
        for batch in batches:
            for low, high in slices(batch["text"], 8 << 20):
                hashes, classes, first = token_stream(batch["text"].slice(low, high - low))
                own = _single_classes(hashes, classes, m["singles"], m["order"])
                at = _look_up(m["words"], hashes)
                seen = np.flatnonzero((at >= 0) & (own > SINGLE_WORDS))
                before, last = np.divmod(_context_codes(own, first)[seen] // CLASSES, CLASSES + 1)
                found, place = np.unique(at[seen], return_inverse=True)
                sums = np.zeros((len(found), WIDTH), np.float32)
                for start in range(0, len(found), 20_000):
                    part = (place >= start) & (place < start + 20_000)
                    size = min(20_000, len(found) - start)
                    for vectors, near in ((m["two"], before), (m["one"], last)):
                        times = np.bincount((place[part] - start) * (CLASSES + 1) + near[part], minlength=size * (CLASSES + 1))
                        sums[start : start + size] += times.reshape(size, -1).astype(np.float32) @ vectors
                columns = [pa.array(m["words"][found].view(np.int64)), *map(pa.array, np.ascontiguousarray(sums.T))]
                yield pa.RecordBatch.from_arrays(columns, ["word", *(f"s{k}" for k in range(WIDTH))])

    return add


def fit_word_vectors(means: np.ndarray, seen: np.ndarray, typical: np.ndarray, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of one class's words, from the mean context of each, and offsets that keep each word's share of the class.

    Maximum likelihood: under its vector, a word's expected context moves to the mean of those it was seen in.
    """
    weight = (PRIOR / seen)[:, None]
    vectors = np.zeros_like(means)
    for _ in range(steps):
        pull = vectors @ typical.T
        pull = np.exp(pull - pull.max(axis=1, keepdims=True))
        expected = pull @ typical / pull.sum(axis=1, keepdims=True)
        vectors += 0.7 * (means - expected - weight * vectors) / (1 + weight)
    pull = vectors @ typical.T
    top = pull.max(axis=1)
    return vectors, -top - np.log(np.exp(pull - top[:, None]).mean(axis=1))


def word_vectors(typical: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, seen = batch["class"].to_numpy(), batch["n"].to_numpy().astype(np.float32)
            means = np.stack([batch[f"s{k}"].to_numpy() for k in range(WIDTH)], axis=1).astype(np.float32) / seen[:, None]
            fitted = np.zeros((len(own), WIDTH + 1), np.float32)
            for group in np.unique(own):
                rows = np.flatnonzero(own == group)
                for part in np.array_split(rows, len(rows) // 2_000 + 1):
                    fitted[part, :WIDTH], fitted[part, WIDTH] = fit_word_vectors(means[part], seen[part], typical[group])
            vectors = pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1, dtype=np.int32) * (WIDTH + 1)), pa.array(fitted.ravel()))
            yield pa.RecordBatch.from_arrays([batch["word"], batch["class"], batch["n"], vectors], ["word", "class", "n", "vector"])

    return fit


def class_sums(shares: np.ndarray, vectors: np.ndarray, two: np.ndarray, one: np.ndarray) -> np.ndarray:
    """What the shares of one class's words add up to in every context, once the context has raised or lowered them."""
    total = np.full((CLASSES + 1, CLASSES + 1), 1 - shares.sum())
    for low in range(0, len(shares), 50_000):
        part = vectors[low : low + 50_000].astype(np.float64)
        raised = np.exp(part[:, :WIDTH] @ two.T) * shares[low : low + 50_000, None]
        total += raised.T @ np.exp(part[:, :WIDTH] @ one.T + part[:, WIDTH:])
    return total.ravel()


def score_texts(model: dict) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums over each text's frequent words, and the hashes of its other words with their counts left to add."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model["shared"].value
        for batch in batches:
            for low, high in slices(batch["text"]):
                part = batch.slice(low, high - low)
                hashes, classes, first = token_stream(part["text"])
                at = _look_up(m["words"], hashes)
                known = np.where(at >= 0, m["log_counts"][at], 0.0) if len(m["words"]) else np.zeros(len(hashes))
                own = _single_classes(hashes, classes, m["singles"], m["order"])
                contexts, _ = np.divmod(_context_codes(own, first), CLASSES)
                share = np.where(own > SINGLE_WORDS, known - m["log_class"][own], 0.0)
                led = np.flatnonzero((at >= 0) & (own > SINGLE_WORDS))
                before, last = np.divmod(contexts[led], CLASSES + 1)
                vectors = m["vectors"][at[led]]
                share[led] += (np.einsum("nd,nd->n", m["two"][before] + m["one"][last], vectors[:, :WIDTH]) + vectors[:, WIDTH]) / np.log(10)
                sums = [np.add.reduceat(x, first[:-1]) for x in (known, m["table"][contexts, own] + share, (at >= 0).astype(np.int64))]
                rare = np.flatnonzero(at < 0)
                cuts = np.searchsorted(rare, first).astype(np.int32)
                tail = pa.ListArray.from_arrays(pa.array(cuts), pa.array(hashes[rare].view(np.int64)))
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(first[1:] - first[:-1]), *map(pa.array, sums), tail], ["doc_id", "n_tokens", "base", "score", "n_known", "rare"])

    return score


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 probability of each text of docs (doc_id, text) under a unigram and a log-bilinear model.

    Texts are lower-cased (A-Z), split at white space and closed by an end token; a null
    text is only that token. The models learn from texts whose crc32(doc_id) is not
    divisible by 10 and score all. Returns doc_id, held_out, n_tokens, n_known (tokens seen in
    training), train_tokens, base_score (unigrams, smoothed by 0.1) and score. Rows without a
    doc_id are left out; repeated rows are scored as often as given.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).where("doc_id is not null")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    training = texts.where(~held_out).select("text")
    counts = training.mapInArrow(count_tokens, "word long, class int, n long").groupBy("word").agg(F.first("class").alias("class"), F.sum("n").alias("n")).checkpoint()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    end = int(END.astype(np.int64))
    top = [end, *(r.word for r in counts.where(F.col("word") != end).orderBy(F.desc("n"), "word").limit(SINGLE_WORDS).collect())]
    top_words = np.array(top, np.int64).view(np.uint64)
    order = np.argsort(top_words)
    singles = top_words[order]
    sequences = training.mapInArrow(count_contexts(singles, order), "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    codes, seen = sequences["code"].to_numpy(), sequences["n"].to_numpy()
    arranged = np.argsort(codes)
    codes, seen = codes[arranged], seen[arranged]
    log_class = np.full(CLASSES, np.log10(SMOOTHING))
    for row in counts.where(~F.col("word").isin(top)).groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("types")).collect():
        log_class[row["class"]] = np.log10(row["n"] + SMOOTHING * (row["types"] + 1))
    listed = counts.where(F.col("n") * FREQUENT >= total).select("word", "n").toArrow()
    words, often = listed["word"].to_numpy().view(np.uint64), listed["n"].to_numpy()
    by_word = np.argsort(words)
    words, often = words[by_word], often[by_word]
    model = {"words": words, "log_counts": np.log10(often + SMOOTHING), "singles": singles, "order": order, "log_class": log_class}
    if total:
        tables = _class_vectors(codes, seen)
        two, one = context_features(tables, codes, seen)
        model |= {"two": two, "one": one}
        sums = training.mapInArrow(sum_word_contexts({"shared": spark.sparkContext.broadcast(model)}), "word long, " + ", ".join(f"s{k} float" for k in range(WIDTH)))
        sums = sums.groupBy("word").agg(*[F.sum(f"s{k}").alias(f"s{k}") for k in range(WIDTH)]).join(counts, "word")
        fitted = sums.mapInArrow(word_vectors(typical_contexts(codes, seen, two, one)), "word long, class int, n long, vector array<float>").toArrow()
        own, vectors = fitted["class"].to_numpy(), fitted["vector"].combine_chunks().flatten().to_numpy().reshape(-1, WIDTH + 1)
        shares = (fitted["n"].to_numpy() + SMOOTHING) / 10 ** log_class[own]
        table = _class_probabilities(tables)
        for group in np.unique(own):
            table[:, group] -= np.log10(class_sums(shares[own == group], vectors[own == group], two, one))
        model["vectors"] = np.zeros((len(words), WIDTH + 1), np.float32)
        model["vectors"][_look_up(words, fitted["word"].to_numpy().view(np.uint64))] = vectors
    else:
        table = np.full(((CLASSES + 1) ** 2, CLASSES), -np.log10(CLASSES), np.float32)
        model |= {"two": np.zeros((CLASSES + 1, WIDTH)), "one": np.zeros((CLASSES + 1, WIDTH)), "vectors": np.zeros((len(words), WIDTH + 1))}
    shared = spark.sparkContext.broadcast(model | {"table": table})
    scored = texts.mapInArrow(score_texts({"shared": shared}), "doc_id long, n_tokens long, base double, score double, n_known long, rare array<long>").withColumn("row", F.monotonically_increasing_id())
    placed = scored.select("doc_id", "row", "n_tokens", "base", "score", "n_known", F.posexplode_outer("rare").alias("place", "word"))
    once = F.coalesce("place", F.lit(0)) == 0
    parts = placed.select(
        "doc_id", "row", F.coalesce("word", F.xxhash64("row")).alias("word"), F.col("word").isNotNull().alias("rare"),
        *[F.when(once, F.col(c)).otherwise(F.lit(0)).alias(c) for c in ("n_tokens", "base", "score", "n_known")],
    )
    others = counts.where(F.col("n") * FREQUENT < total).select("word", "n")
    added = F.sum(F.when(F.col("rare"), F.log10(F.coalesce("n", F.lit(0)) + F.lit(SMOOTHING))).otherwise(0.0))
    summed = parts.join(others, "word", "left").groupBy("row", "doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"), (F.sum("n_known") + F.count(F.when(F.col("rare"), F.col("n")))).alias("n_known"),
        (F.sum("base") + added).alias("base"), (F.sum("score") + added).alias("score"),
    )
    size = float(np.log10(total + SMOOTHING * (distinct + 1)))
    return summed.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * size).alias("base_score"), "score",
    )
