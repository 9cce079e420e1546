"""Lookups over the connection log, for one user or for every user at once.

The log is a directed multigraph read as undirected: a row (a, b, s) gives user
a the connection (b, s) and user b the connection (a, s); a self-loop gives the
user once. A lookup answer is the set of distinct (connected_to,
connection_strength) pairs. Strengths are per-batch counts and are never summed,
so one neighbour can appear with several strengths, and counts of answers count
strength variants rather than neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgeflow.operators.ranking import rank_within
from edgeflow.schemas import CONNECTION_LIST

PAIR = ["connected_to", "connection_strength"]


def rank_order() -> list[str]:
    """Lookup order: strength descending, then ``connected_to`` ascending."""
    return ["-connection_strength", "connected_to"]


DRAW_LIMIT = 30


def incident_edges(log: DataFrame, user_id: int) -> DataFrame:
    """Log rows with the user at either end; repeats are kept as stored.

    The OR of two equalities on literals reaches the Parquet scan as a pushed
    filter, so row groups without the user are skipped.
    """
    u = F.lit(user_id).cast("bigint")
    return log.where((F.col("source_user") == u) | (F.col("friend") == u))


def other_endpoint(incident: DataFrame, user_id: int) -> DataFrame:
    """For each incident row, the user at the other end and the row's strength."""
    u = F.lit(user_id).cast("bigint")
    other = F.when(F.col("source_user") == u, F.col("friend")).otherwise(F.col("source_user"))
    return incident.select(other.alias("connected_to"), "connection_strength")


def get_connections(log: DataFrame, user_id: int) -> DataFrame:
    """One user's distinct (connected_to, connection_strength) pairs."""
    return other_endpoint(incident_edges(log, user_id), user_id).distinct()


def order_connections(connections: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Add ``position`` 1..n per user: strength descending, then ``connected_to``.

    ``keys`` defaults to ``["user_id"]`` when that column exists, else the frame
    is one user's answer.
    """
    if keys is None:
        keys = ["user_id"] if "user_id" in connections.columns else []
    return rank_within(connections, keys, rank_order())


def both_directions(log: DataFrame) -> DataFrame:
    """Each log row once per endpoint: ``user_id, connected_to, connection_strength``."""
    a, b, s = F.col("source_user"), F.col("friend"), F.col("connection_strength")
    sides = F.array(
        F.struct(a.alias("user_id"), b.alias("connected_to"), s.alias("connection_strength")),
        F.struct(b.alias("user_id"), a.alias("connected_to"), s.alias("connection_strength")),
    )
    return log.select(F.inline(sides)).where(F.col("user_id").isNotNull())


def connections_for(log: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Every user's lookup answer at once: distinct ``user_id, connected_to, connection_strength``.

    With ``users`` (a frame with ``user_id``), only those users are answered;
    the restriction is a semi join applied before the distinct, so rows of
    other users never reach the shuffle. The distinct is keyed on all three
    columns, so a user with many neighbours is spread over many tasks.
    """
    rows = both_directions(log.select("source_user", "friend", "connection_strength"))
    if users is not None:
        rows = rows.join(users.select("user_id").distinct(), "user_id", "left_semi")
    return rows.distinct()


def known_users(log: DataFrame, profiles: DataFrame | None = None) -> DataFrame:
    """Every id at either end of the log, plus every profile id, once each."""
    ids = log.select(F.col("source_user").alias("user_id")).unionByName(
        log.select(F.col("friend").alias("user_id"))
    )
    if profiles is not None:
        ids = ids.unionByName(profiles.select("user_id"))
    return ids.where(F.col("user_id").isNotNull()).distinct()


def total_connections(connections: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Per user, the number of lookup rows (strength variants count separately).

    With ``users``, every listed user gets a row and 0 when it has no rows.
    """
    counts = connections.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_connections"))
    if users is None:
        return counts
    return users.select("user_id").join(counts, "user_id", "left").select(
        "user_id", F.coalesce("total_connections", F.lit(0).cast("bigint")).alias("total_connections")
    )


def size_gate(counts: DataFrame, max_connections: int = DRAW_LIMIT) -> DataFrame:
    """Flag users whose ego graph is small enough to draw (bound inclusive)."""
    return counts.withColumn("drawable", F.col("total_connections") <= F.lit(max_connections))


def _sorted_list(pairs: Column) -> Column:
    # Sort (-strength, connected_to) keys, then keep the two public fields.
    ordered = F.array_sort(pairs)
    return F.transform(
        ordered,
        lambda x: F.struct(x["connected_to"].alias("connected_to"), x["connection_strength"].alias("connection_strength")),
    )


def _list_entry() -> Column:
    return F.struct(
        (-F.col("connection_strength")).alias("_key"),
        F.col("connected_to").alias("connected_to"),
        F.col("connection_strength").alias("connection_strength"),
    )


def connections_document(connections: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Each user's response document: status, ordered connection list, its length.

    The list is the whole answer, strongest first with ties on
    ``connected_to``, and is sorted inside the aggregate, so no global sort is
    needed. With ``users``, users without connections get an empty list and 0.
    A document is one row, so very large users are better served page by page
    (``paginate_connections``).
    """
    docs = connections.groupBy("user_id").agg(_sorted_list(F.collect_list(_list_entry())).alias("connections"))
    if users is not None:
        docs = users.select("user_id").join(docs, "user_id", "left")
    empty = F.array().cast(CONNECTION_LIST)
    listed = F.coalesce(F.col("connections"), empty)
    return docs.select(
        "user_id",
        F.lit("success").alias("status"),
        listed.alias("connections"),
        F.size(listed).cast("bigint").alias("total_connections"),
    )


def single_document(connections: DataFrame, user_id: int) -> DataFrame:
    """One user's response document, one row even when the user is unknown."""
    return connections.agg(_sorted_list(F.collect_list(_list_entry())).alias("connections")).select(
        F.lit(user_id).cast("bigint").alias("user_id"),
        F.lit("success").alias("status"),
        F.col("connections"),
        F.size("connections").cast("bigint").alias("total_connections"),
    )


def paginate_connections(connections: DataFrame, page_size: int = 5) -> DataFrame:
    """Grid layout of each user's ranked answer: ``page`` and ``slot`` from rank 0."""
    ranked = order_connections(connections)
    rank = F.col("position") - 1
    return ranked.select(
        *[c for c in connections.columns],
        F.floor(rank / F.lit(page_size)).cast("int").alias("page"),
        (rank % F.lit(page_size)).cast("int").alias("slot"),
    )


def first_rows(connections: DataFrame, limit: int) -> DataFrame:
    """Each user's first ``limit`` ranked rows, and whether more exist.

    Returns ``user_id, neighbours (distinct, ascending), shown, more``. Groups
    are bounded by ``limit`` before they are collected, so the largest users
    cost no more than small ones.
    """
    ranked = order_connections(connections).where(F.col("position") <= F.lit(limit + 1))
    return ranked.groupBy("user_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("position") <= F.lit(limit), F.col("connected_to")))).alias(
            "neighbours"
        ),
        F.max("position").alias("_max"),
    ).select("user_id", "neighbours", (F.col("_max") > F.lit(limit)).alias("more"))


def drawable_ego_edges(connections: DataFrame, max_connections: int = DRAW_LIMIT) -> DataFrame:
    """Star edges of users whose answer has at most ``max_connections`` rows."""
    heads = first_rows(connections, max_connections).where(~F.col("more"))
    return heads.select(F.col("user_id").alias("ego"), F.explode("neighbours").alias("connected_to"))


def explore_users(connections: DataFrame, users: DataFrame, max_connections: int = DRAW_LIMIT, grid: int = 5) -> DataFrame:
    """Explorer view per user: count, drawable flag, graph nodes, grid rows.

    One aggregate over the ranked answer gives both the count (the largest
    position) and the first ``max_connections`` neighbours, which are only
    kept while positions are within the bound, so no collected set grows with
    a user's size.
    """
    ranked = order_connections(connections)
    within = F.col("position") <= F.lit(max_connections)
    per_user = ranked.groupBy("user_id").agg(
        F.max("position").cast("bigint").alias("_total"),
        F.collect_set(F.when(within, F.col("connected_to"))).alias("_first"),
    )
    view = users.select("user_id").join(per_user, "user_id", "left")
    total = F.coalesce(F.col("_total"), F.lit(0).cast("bigint"))
    drawable = total <= F.lit(max_connections)
    first = F.coalesce(F.col("_first"), F.array().cast("array<bigint>"))
    nodes = F.array_sort(F.array_distinct(F.concat(F.array(F.col("user_id")), first)))
    return view.select(
        "user_id",
        total.alias("total_connections"),
        drawable.alias("drawable"),
        F.when(drawable, nodes).alias("graph_nodes"),
        F.ceil(total / F.lit(grid)).cast("bigint").alias("grid_rows"),
    )


def top_connected_users(connections: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the most distinct neighbours (ties on ``user_id``), ranked from 1.

    The limit is the report itself. Counting is a hash aggregate; the ordered
    take keeps only ``k`` rows per task before merging, so no task sorts all
    users.
    """
    degrees = connections.select("user_id", "connected_to").distinct().groupBy("user_id").agg(
        F.count(F.lit(1)).alias("neighbours")
    )
    top = degrees.orderBy(F.col("neighbours").desc(), F.col("user_id").asc()).limit(k)
    return top.select(
        "user_id", "neighbours", F.row_number().over(Window.orderBy(F.col("neighbours").desc(), "user_id")).alias("rank")
    )
