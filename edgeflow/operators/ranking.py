"""Gap-free positions within groups, safe for groups of any size.

``row_number()`` over ``Window.partitionBy(group)`` sorts each group inside one
task, so a user holding a third of all rows would stall one executor. Instead:

1. Range-partition on (group keys, order keys). The sampled range bounds split a
   large group across many partitions, each holding a contiguous slice of the
   group's order. The partition count is explicit, so adaptive execution never
   merges these partitions and the partition id stays a stable slice label.
2. Number rows within each (partition, group) slice with ``row_number``. The
   slices are at most one partition's worth of rows.
3. Count each slice; a running sum over the group's slices (a group spans at
   most all partitions, so this window is small) gives the rows of the group in
   earlier partitions. Only the first group of a partition can have any, so the
   offsets table has fewer rows than there are partitions and is broadcast.

Both branches must cut the slices at the same rows, so they read one shared exchange. It
holds the key and order columns only: both branches need all of those, so no later
selection can prune one branch alone. Other columns are joined back by the key and order columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeflow.session import shuffle_partitions

_SLICE = "_slice"
_LOCAL = "_local"
_BEFORE = "_before"


def rank_within(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 1, 2, ... within each ``keys`` group, following ``order``.

    ``order`` names columns; a leading ``-`` sorts a column downwards.
    ``keys + order`` must identify a row uniquely, so positions are
    deterministic (ties would otherwise be numbered arbitrarily). With no
    ``keys`` the whole frame is one group.
    """
    n = partitions or shuffle_partitions(df.sparkSession)
    unique = list(dict.fromkeys([*keys, *(c.removeprefix("-") for c in order)]))
    if set(df.columns) != set(unique):
        ranked = rank_within(df.select(*unique), keys, order, name, partitions)
        ranked = ranked.select(*[F.col(c).alias(f"_r_{c}") for c in unique], name)
        return df.join(ranked, [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in unique]).select(*df.columns, name)
    by = [F.desc(c[1:]) if c.startswith("-") else F.asc(c) for c in order]
    sort = [F.asc(k) for k in keys] + by
    sliced = df.repartitionByRange(n, *sort).withColumn(_SLICE, F.spark_partition_id())
    if df.sparkSession.conf.get("spark.sql.exchange.reuse", "true") != "true":
        # Both branches below must see the same slices; without exchange reuse
        # the range bounds could be sampled twice, so keep one copy instead.
        sliced = sliced.persist()

    within = Window.partitionBy(_SLICE, *keys).orderBy(*by)
    numbered = sliced.withColumn(_LOCAL, F.row_number().over(within))

    # Reading every column here too keeps both branches on one exchange, and so on the same slices.
    every = F.max(F.xxhash64(*df.columns)).alias("_every")
    slices = numbered.groupBy(_SLICE, *keys).agg(F.max(_LOCAL).alias("_rows"), every).where(F.col("_every").isNotNull())
    earlier = Window.partitionBy(*keys).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        slices.withColumn(_BEFORE, F.sum("_rows").over(earlier))
        .where(F.col(_BEFORE) > 0)
        .select(F.col(_SLICE).alias("_o_slice"), *[F.col(k).alias(f"_o_{k}") for k in keys], _BEFORE)
    )

    cond = [F.col(_SLICE) == F.col("_o_slice")] + [F.col(k).eqNullSafe(F.col(f"_o_{k}")) for k in keys]
    joined = numbered.join(F.broadcast(offsets), cond, "left")
    position = (F.col(_LOCAL) + F.coalesce(F.col(_BEFORE), F.lit(0))).cast("int")
    return joined.select(*df.columns, position.alias(name))
