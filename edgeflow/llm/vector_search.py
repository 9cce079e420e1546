"""Nearest neighbours by inner product through learned, balanced partitions.

A neighbour graph over a sample of vectors is cut into balanced parts that keep
neighbours together. A softmax classifier learns the part of a vector and then
places every vector and routes each query to its most probable parts, where scores are exact.

Parts are visited in rounds, each with four times as many as all before. A query takes its k-th best
score along, and later rounds hand on only rows that reach it. So the rows handed on for a query
grow with the logarithm of the parts it visits.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

#: The classifier and the neighbour graph are fitted on at most this many vectors.
SAMPLE = 8_000
PART_SIZE, MOST_PARTS, BLOCK = 1_000, 256, 4_096
GRAPH_NEIGHBOURS, SAMPLE_RECALL, WIDENING = 10, 0.94, 4


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """The k nearest other rows of each row by inner product."""
    found = []
    for at in range(0, len(vectors), 1024):
        scores = vectors[at : at + 1024] @ vectors.T
        scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
        found.append(np.argpartition(-scores, min(k, len(vectors) - 1), axis=1)[:, :k])
    return np.concatenate(found)


def balanced_parts(vectors: np.ndarray, neighbours: np.ndarray, parts: int, seed: int = 3) -> np.ndarray:
    """Cut a neighbour graph into parts of near-equal size with few neighbours apart.

    Starts from nearest random centres, then moves each node to the part of most of its
    neighbours that still has room for it.
    """
    draw, n = np.random.default_rng(seed), len(vectors)
    room = int(np.ceil(1.15 * n / parts))
    centres = vectors[draw.choice(n, parts, replace=False)]
    for _ in range(5):
        part = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[part == p].sum(axis=0) if (part == p).any() else vectors[draw.integers(n)] for p in range(parts)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    choices, sizes = np.argsort(-(vectors @ centres.T), axis=1), np.zeros(parts, int)
    for node in draw.permutation(n):
        part[node] = next(p for p in choices[node] if sizes[p] < room)
        sizes[part[node]] += 1
    for _ in range(5):
        for node in draw.permutation(n):
            votes = np.bincount(part[neighbours[node]], minlength=parts)
            votes[(sizes >= room) & (np.arange(parts) != part[node])] = -1
            best = votes.argmax()
            if votes[best] > votes[part[node]]:
                sizes[part[node]] -= 1
                sizes[best] += 1
                part[node] = best
    return part


def fit_router(vectors: np.ndarray, part: np.ndarray, parts: int, steps: int = 300) -> np.ndarray:
    """Softmax regression from vector to part; the last row of the weights is the bias."""
    inputs = np.column_stack([vectors, np.ones(len(vectors))]).astype(np.float32)
    truth = np.eye(parts, dtype=np.float32)[part]
    weights, speed, square = (np.zeros((inputs.shape[1], parts), np.float32) for _ in range(3))
    for step in range(1, steps + 1):
        scores = inputs @ weights
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        slope = inputs.T @ (chance / chance.sum(axis=1, keepdims=True) - truth) / len(inputs)
        speed, square = 0.9 * speed + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def route(vectors: np.ndarray, weights: np.ndarray, probes: int) -> np.ndarray:
    """The most probable parts of each vector, best first."""
    return np.argsort(-(vectors @ weights[:-1] + weights[-1]), axis=1, kind="stable")[:, :probes]


def _probes(vectors: np.ndarray, weights: np.ndarray, k: int) -> int:
    """How many parts a query must visit to find SAMPLE_RECALL of its nearest k in the sample."""
    queries = np.arange(min(1_000, len(vectors)))
    near = neighbour_graph(vectors, min(k, len(vectors) - 1))[queries]
    order = route(vectors, weights, weights.shape[1])
    rank = np.argsort(order, axis=1)[queries]
    needed = np.sort(np.take_along_axis(rank, order[:, 0][near], axis=1).ravel())
    return int(needed[int(np.ceil(SAMPLE_RECALL * len(needed))) - 1]) + 1 if len(needed) else 1


def _best(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best rows for each query that reach its bound; equal vectors get equal scores, so ties are true ties."""
    found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
    if len(queries) and len(rows):
        vectors, ids = np.stack(rows.vector.to_numpy()), rows.vec_id.to_numpy()
        for at in range(0, len(queries), 256):
            some = queries.iloc[at : at + 256]
            asked, names, bound = np.stack(some.vector.to_numpy()), some.query_id.to_numpy(), some.bound.to_numpy()
            rough = asked @ vectors.T
            rough[names[:, None] == ids] = -np.inf
            least = np.partition(rough, -k, axis=1)[:, -k] if len(rows) > k else np.full(len(some), -np.inf)
            least = np.maximum(least, bound)
            slack = 1e-9 * np.maximum(1.0, np.abs(np.where(np.isfinite(least), least, 0.0)))
            query, near = np.nonzero((rough >= (least - slack)[:, None]) & (rough > -np.inf))
            score = (vectors[near] * asked[query]).sum(axis=1)
            order = np.lexsort((ids[near], -score, query))
            kept = order[(np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k) & (score[order] >= bound[query[order]])]
            found.append(pd.DataFrame({"query_id": names[query[kept]], "vec_id": ids[near[kept]], "score": score[kept]}))
    return pd.concat([x for x in found if len(x)] or found)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, part_size: int = PART_SIZE) -> DataFrame:
    """The k rows of vectors with the largest inner product for each query, other than itself.

    Both hold vec_id and embedding. Returns query_id, rank (from 1, ties to the smaller vec_id),
    vec_id and score. Vectors that are null, zero, or hold a null or non-finite
    component take no part, nor do those whose length is not the most common one. Parts hold about
    `part_size` vectors; with a single part, the search is exact. Of equal vectors, only the k + 1 smallest ids can be among
    the best, so the others are set aside before the search.
    """

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")).where("vec_id is not null")
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        return rows.where(finite & F.exists("vector", lambda x: x != 0))

    length = usable(vectors).agg(F.mode(F.size("vector"), True)).first()[0] or 0
    copies = Window.partitionBy("vector").orderBy("vec_id")
    rows = usable(vectors).where(F.size("vector") == length).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy").checkpoint()
    total = rows.count()
    share = max(1, -(-total // SAMPLE))
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(share)) == 0).limit(SAMPLE).select("vector").toPandas()
    known = np.stack(sample.vector.to_numpy()) if len(sample) else np.zeros((0, 1))
    parts = int(min(MOST_PARTS, total // part_size, len(known) // 40))
    if parts > 1:
        weights = fit_router(known, balanced_parts(known, neighbour_graph(known, GRAPH_NEIGHBOURS), parts), parts)
        probes = _probes(known, weights, k)
    else:
        weights, probes = np.zeros((known.shape[1] + 1, 1), np.float32), 1

    def routed(count: int):
        @F.pandas_udf(ArrayType(IntegerType()))
        def parts_of(column: pd.Series) -> pd.Series:
            return pd.Series(list(route(np.stack(column.to_numpy()), weights, count).astype(np.int32)))

        return parts_of

    placed = rows.withColumn("part", routed(1)("vector")[0]).checkpoint()
    asked = usable(queries).where(F.size("vector") == length)
    asked = asked.select(F.col("vec_id").alias("query_id"), "vector", F.posexplode(routed(probes)("vector")).alias("turn", "part")).checkpoint()
    blocks = placed.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    best, low, high = None, 0, 1
    while best is None or low < probes:
        now = asked.where(F.col("turn").between(low, high - 1))
        if best is None:
            now = now.withColumn("bound", F.lit(float("-inf")))
        else:
            bounds = best.where(F.col("rank") == k).select("query_id", F.col("score").alias("bound"))
            now = now.join(bounds, "query_id", "left").fillna(float("-inf"), ["bound"])
        found = _visit(now, placed, blocks, k)
        every = found if best is None else found.unionByName(best.drop("rank"))
        best = every.withColumn("rank", place).where(F.col("rank") <= k).checkpoint()
        low, high = high, high * WIDENING
    return best.select("query_id", "rank", "vec_id", "score")


def _visit(asked: DataFrame, placed: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """Search the part named in each row of asked; large parts and crowds of queries are split over several tasks."""
    # Both tables of sizes have a row per part, of which there are at most MOST_PARTS.
    sizes = F.broadcast(blocks.join(asked.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("askers")), "part"))
    keys = ["part", "block", "asker"]
    rows = placed.join(sizes, "part").select("vec_id", "vector", "part", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.col("askers") - 1)).alias("asker"))
    queries = asked.join(sizes, "part").select(
        "query_id", "vector", "bound", "part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.pmod(F.xxhash64("query_id"), "askers").cast("int").alias("asker")
    )
    return queries.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInPandas(lambda a, b: _best(a, b, k), "query_id long, vec_id long, score double")
