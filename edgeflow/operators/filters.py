"""Property highlight filters over user profiles (nodes) and log rows (edges).

A filter names a column and a list of accepted values as text. Each filtered
table is unpivoted into ``(key..., property, text)`` for just the columns the
filters name, then equi-joined with the exploded filter values on
``(property, text)``. The filter side is small, so adaptive execution
broadcasts it and the large side is never shuffled for the match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.functions.props import is_falsy, text_form
from edgeflow.operators.graph import induced_subgraph


def _filter_values(filters: DataFrame, target: str) -> DataFrame:
    return (
        filters.where(F.col("target") == F.lit(target))
        .select("filter_id", "property", F.explode(F.array_distinct("match_values")).alias("value"))
        .where(F.col("value").isNotNull())
    )


def _named_columns(filters: DataFrame, target: str, table: DataFrame) -> list[str]:
    # Intersect with the table's own columns before collecting, so the driver
    # receives at most one row per column of the table.
    spark = table.sparkSession
    columns = spark.createDataFrame([(c,) for c in table.columns], "property string")
    named = filters.where(F.col("target") == F.lit(target)).select("property").join(columns, "property", "left_semi")
    wanted = {r.property for r in named.distinct().collect()}
    return [c for c in table.columns if c in wanted]


def _unpivot(table: DataFrame, keys: list[str], columns: list[str], skip_falsy: bool) -> DataFrame:
    types = dict(table.dtypes)
    schema = {f.name: f.dataType for f in table.schema.fields}
    entries = [
        F.struct(
            F.lit(c).alias("property"),
            text_form(F.col(c), schema[c]).alias("text"),
            is_falsy(F.col(c), schema[c]).alias("falsy"),
        )
        for c in columns
        if c in types
    ]
    long = table.select(*keys, F.inline(F.array(*entries)))
    long = long.where(F.col("text").isNotNull())
    if skip_falsy:
        long = long.where(~F.col("falsy"))
    return long.drop("falsy")


def filter_nodes(filters: DataFrame, profiles: DataFrame, skip_falsy: bool = False) -> DataFrame:
    """``filter_id, user_id`` for each node filter and each matching profile.

    A profile matches when the named column is non-null and its text form is
    one of the values. ``skip_falsy`` also refuses 0, empty text and false.
    Filters naming no column, or with no values, match nothing.
    """
    columns = _named_columns(filters, "node", profiles)
    if not columns:
        return filters.sparkSession.createDataFrame([], "filter_id bigint, user_id bigint")
    long = _unpivot(profiles, ["user_id"], columns, skip_falsy)
    values = _filter_values(filters, "node")
    matched = long.join(values, (long["property"] == values["property"]) & (long["text"] == values["value"]))
    return matched.select("filter_id", "user_id").where(F.col("user_id").isNotNull()).distinct()


def filter_edge_nodes(filters: DataFrame, log: DataFrame, skip_falsy: bool = False) -> DataFrame:
    """``filter_id, user_id`` for both ends of every log row an edge filter matches.

    The filter selects users, not edges: other edges among them stay visible.
    """
    columns = _named_columns(filters, "edge", log)
    if not columns:
        return filters.sparkSession.createDataFrame([], "filter_id bigint, user_id bigint")
    long = _unpivot(log, ["source_user", "friend"], columns, skip_falsy)
    values = _filter_values(filters, "edge")
    matched = long.join(values, (long["property"] == values["property"]) & (long["text"] == values["value"]))
    ends = matched.select("filter_id", F.explode(F.array("source_user", "friend")).alias("user_id"))
    return ends.where(F.col("user_id").isNotNull()).distinct()


def filtered_subgraph(filters: DataFrame, profiles: DataFrame, log: DataFrame) -> DataFrame:
    """Per node filter, the log rows whose two ends the filter selects."""
    selected = filter_nodes(filters, profiles).withColumnRenamed("filter_id", "set_id")
    return induced_subgraph(log, selected).withColumnRenamed("set_id", "filter_id")
