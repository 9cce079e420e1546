"""Linking alike members inside groups of any size, without copying a group for every pair.

Members of a group are compared in blocks of about BLOCK rows. A member linked to another
needs no further comparison with it, so a block is walked from member to linked member.
Groups of several blocks then need a second look across blocks, but only where their members
are still apart: the members outside the group's largest component visit the other blocks,
and the rest stay where they are. If most members are alike, the rows shuffled for a group
grow with its size and not with its square.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.llm.components import connected_components
from edgeflow.session import new_work_dir

BLOCK = 512
#: Large groups are looked up in a broadcast table up to this many, and joined by a shuffle beyond it.
MOST_BROADCAST = 1_000_000

#: Given a batch, returns a function that tells for row numbers i and j whether rows i[k] and j[k] are alike.
Matcher = Callable[[pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]]


def stored(frame: DataFrame) -> DataFrame:
    """Write a frame once below the shared checkpoint folder, and read it from there."""
    spark = frame.sparkSession
    path = f"{new_work_dir(spark, 'stored')}/rows"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Join sorted batches so that no group is cut; yields rows of whole groups and where each group starts."""
    held: list[pa.RecordBatch] = []

    def merged() -> tuple[pa.RecordBatch, np.ndarray]:
        batch = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        columns = [batch[k].to_numpy() for k in keys]
        return batch, np.flatnonzero(np.append(True, np.any([c[1:] != c[:-1] for c in columns], axis=0)))

    for batch in batches:
        if not len(batch):
            continue
        goes_on = held and all(held[-1][k][-1].as_py() == batch[k][0].as_py() == batch[k][-1].as_py() for k in keys)
        held.append(batch)
        if goes_on:
            continue
        whole, starts = merged()
        held = [whole.slice(starts[-1])]
        if len(starts) > 1:
            yield whole.slice(0, starts[-1]), starts[:-1]
    if held:
        yield merged()


def _as_links(ids: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    a, b = (np.concatenate([x[side] for x in pairs]) for side in (0, 1))
    found = np.unique(np.stack([ids[a], ids[b]]), axis=1)
    return pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["a", "b"])


def _within_blocks(matcher: Matcher) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links that connect all alike members of each block; all groups start with their first member at once."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, starts in _whole_groups(batches, ["cluster", "block"]):
            alike = matcher(batch)
            sizes = np.diff(np.append(starts, len(batch)))
            first = np.repeat(starts, sizes)
            others = np.flatnonzero(first != np.arange(len(batch)))
            found = alike(first[others], others)
            pairs = [(first[others][found], others[found])]
            apart = np.zeros(len(batch), bool)
            apart[others[~found]] = True
            for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
                waiting = start + np.flatnonzero(apart[start : start + size])
                front = (start + 1 + np.flatnonzero(~apart[start + 1 : start + size])).tolist()
                while len(waiting):
                    if not front:
                        front, waiting = [waiting[0]], waiting[1:]
                    member = front.pop()
                    found = alike(np.full(len(waiting), member), waiting)
                    pairs.append((np.full(found.sum(), member), waiting[found]))
                    front += waiting[found].tolist()
                    waiting = waiting[~found]
            yield _as_links(batch["doc_id"].to_numpy(), pairs)

    return link


def _across_blocks(matcher: Matcher) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between each visiting member and the members of other components that stay in a block."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, starts in _whole_groups(batches, ["cluster", "block", "visit"]):
            alike, component, guest = matcher(batch), batch["component"].to_numpy().copy(), batch["guest"].to_numpy(zero_copy_only=False)
            pairs = [(starts[:0], starts[:0])]
            for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(batch)], strict=True):
                hosts = start + np.flatnonzero(~guest[start:end])
                for member in (start + np.flatnonzero(guest[start:end])).tolist():
                    others = hosts[component[hosts] != component[member]]
                    found = others[alike(np.full(len(others), member), others)]
                    if len(found):
                        pairs.append((np.full(len(found), member), found))
                        joined = np.isin(component[start:end], component[found])
                        component[start:end][joined] = component[member]
            yield _as_links(batch["doc_id"].to_numpy(), pairs)

    return link


def _place(share: str, parts: str) -> F.Column:
    return F.pmod(F.xxhash64("doc_id", "cluster", F.lit(share)), F.col(parts)).cast("int")


def linked_components(members: DataFrame, matcher: Matcher) -> DataFrame:
    """Connect members of the same cluster that are alike.

    members has long columns cluster and doc_id, and the columns that matcher reads; rows
    may be computed more than once. Returns node and component for each linked doc_id that is
    not the smallest of its component; see connected_components. Clusters may overlap.
    """
    large = stored(members.groupBy("cluster").count().where(F.col("count") > BLOCK).select("cluster", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    groups = large.count()
    if not groups:
        dealt = members.withColumn("block", F.lit(0))
    else:
        known = F.broadcast(large) if groups <= MOST_BROADCAST else large
        dealt = members.join(known, "cluster", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("block", _place("block", "blocks"))
    inside = dealt.drop("blocks").repartition("cluster", "block").sortWithinPartitions("cluster", "block", "doc_id")
    components = connected_components(stored(inside.mapInArrow(_within_blocks(matcher), "a long, b long")))
    if not groups:
        return components
    named = dealt.where("blocks > 1").join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    named = stored(named)
    counts = named.groupBy("cluster", "component").count()
    largest = counts.groupBy("cluster").agg(F.max_by("component", F.struct("count", "component")).alias("largest"), (F.sum("count") - F.max("count")).alias("apart"))
    largest = largest.where("apart > 0").select("cluster", "largest", F.ceil(F.col("apart") / BLOCK).cast("int").alias("visits"))
    if groups <= MOST_BROADCAST:
        largest = F.broadcast(largest)
    open_groups = named.join(largest, "cluster")
    hosts = open_groups.withColumn("guest", F.lit(False)).withColumn("visit", F.explode(F.sequence(F.lit(0), F.col("visits") - 1)))
    guests = open_groups.where("component != largest").withColumn("guest", F.lit(True)).withColumn("visit", _place("visit", "visits"))
    guests = guests.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = hosts.unionByName(guests).drop("blocks", "visits", "largest").repartition("cluster", "block", "visit").sortWithinPartitions("cluster", "block", "visit")
    across = met.mapInArrow(_across_blocks(matcher), "a long, b long")
    return connected_components(stored(across.unionByName(components.select(F.col("node").alias("a"), F.col("component").alias("b")))))
