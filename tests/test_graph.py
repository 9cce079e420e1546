"""Ego graphs, neighbourhoods, induced subgraphs and highlight filters on the small graph."""

import pytest

from conftest import rows
from edgeflow.operators import filters as FL

NODES_DDL = "user_id long, segment string, score int"
NODES = [(0, "a", 0), (1, "a", 5), (2, "b", 0), (3, "a", 5), (4, None, 7), (5, "", 5), (6, "b", None)]


@pytest.fixture
def nodes(spark):
    return spark.createDataFrame(NODES, NODES_DDL)


def _filters(spark, *entries):
    return spark.createDataFrame(
        [(i, t, p, v) for i, (t, p, v) in enumerate(entries)],
        "filter_id long, target string, property string, match_values array<string>",
    )


def test_node_filters_default_and_original(spark, nodes):
    cases = [
        (("node", "segment", ["a"]), [0, 1, 3], [0, 1, 3]),
        (("node", "score", ["0", "7"]), [0, 2, 4], [4]),
        (("node", "segment", [""]), [5], []),
        (("node", "missing", ["a"]), [], []),
        (("node", "segment", []), [], []),
        (("node", "segment", None), [], []),
    ]
    for entry, default, original in cases:
        filters = _filters(spark, entry)
        assert [u for _, u in rows(FL.filter_nodes(filters, nodes))] == default, entry
        assert [u for _, u in rows(FL.filter_nodes(filters, nodes, skip_falsy=True))] == original, entry


def test_edge_filter_selects_both_ends(spark, small_log):
    filters = _filters(spark, ("edge", "connection_strength", ["3"]), ("node", "segment", ["a"]))
    assert rows(FL.filter_edge_nodes(filters, small_log)) == [(0, 1), (0, 3)]


def test_filtered_subgraph_keeps_mutual_edges(spark, nodes, small_log):
    filters = _filters(spark, ("node", "segment", ["a"]))
    got = rows(FL.filtered_subgraph(filters, nodes, small_log), "filter_id", "source_user", "friend")
    assert got == [(0, 1, 1), (0, 1, 3), (0, 3, 1)]
