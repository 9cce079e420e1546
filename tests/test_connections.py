"""Lookups on the small graph, the size gate, ranking and documents."""

import random

import pandas as pd
from pyspark.sql import functions as F

from conftest import SMALL_EVENTS, rows
from edgeflow.operators import connections as C
from edgeflow.operators.deltas import connection_deltas
from edgeflow.operators.log import connection_totals
from edgeflow.operators.ranking import rank_within


def test_deltas_count_within_each_batch(spark):
    events = [(b, u1, u2) for b, pairs in SMALL_EVENTS.items() for u1, u2 in pairs]
    df = spark.createDataFrame(events, "batch_id long, user_id_1 long, user_id_2 long")
    got = rows(connection_deltas(df), "batch_id", "source_user", "friend", "connection_strength")
    assert got == sorted([
        (0, 1, 2, 2), (0, 2, 1, 1), (0, 1, 3, 1), (0, 1, 1, 1), (0, 3, 4, 1),
        (2, 1, 2, 1), (2, 3, 1, 3), (2, 4, 5, 1), (2, 0, 6, 1),
    ])
    assert sum(r[3] for r in got) == len(events)


def test_user_lookup_keeps_strength_variants_in_order(small_log):
    ranked = C.order_connections(C.get_connections(small_log, 1), keys=[])
    got = sorted((r.position, r.connected_to, r.connection_strength) for r in ranked.collect())
    assert [(c, s) for _, c, s in got] == [(3, 3), (2, 2), (1, 1), (2, 1), (3, 1)]
    assert [p for p, _, _ in got] == [1, 2, 3, 4, 5]


def test_user_zero_is_ordinary_and_unknown_user_is_empty(small_log):
    assert rows(C.get_connections(small_log, 0)) == [(6, 1)]
    assert C.get_connections(small_log, 99).count() == 0


def test_all_users_answer_is_symmetric_and_matches_single_lookup(small_log):
    everyone = C.connections_for(small_log)
    triples = set(rows(everyone))
    assert all((v, u, s) in triples for u, v, s in triples)
    for user in range(7):
        single = set(rows(C.get_connections(small_log, user)))
        assert single == {(v, s) for u, v, s in triples if u == user}


def test_totals_count_rows_not_neighbours(spark, small_log):
    users = spark.createDataFrame([(u,) for u in range(8)], "user_id long")
    got = dict(rows(C.total_connections(C.connections_for(small_log), users)))
    assert got == {0: 1, 1: 5, 2: 2, 3: 3, 4: 2, 5: 1, 6: 1, 7: 0}


def test_size_gate_bound_is_inclusive(spark):
    log = [(100, 1000 + i, 1, "s", 0) for i in range(30)]
    log += [(200, 2000 + i, 1, "s", 0) for i in range(31)]
    log += [(300, 3000 + i, s, "s", s) for i in range(16) for s in (1, 2)]
    df = spark.createDataFrame(log, "source_user long, friend long, connection_strength long, stream_id string, batch_id long")
    users = spark.createDataFrame([(100,), (200,), (300,), (400,)], "user_id long")
    gate = C.size_gate(C.total_connections(C.connections_for(df), users))
    assert rows(gate) == [(100, 30, True), (200, 31, False), (300, 32, False), (400, 0, True)]
    drawn = {r.ego for r in C.drawable_ego_edges(C.connections_for(df)).collect()}
    assert 100 in drawn and 200 not in drawn and 300 not in drawn


def test_pages_of_two(small_log):
    pages = C.paginate_connections(C.connections_for(small_log).where("user_id = 1"), page_size=2)
    got = sorted((r.page, r.slot, r.connected_to, r.connection_strength) for r in pages.collect())
    assert [(p, s) for p, s, _, _ in got] == [(0, 0), (0, 1), (1, 0), (1, 1), (2, 0)]
    assert [(c, st) for _, _, c, st in got] == [(3, 3), (2, 2), (1, 1), (2, 1), (3, 1)]


def test_documents_are_ordered_and_cover_unknown_users(spark, small_log):
    users = spark.createDataFrame([(1,), (99,)], "user_id long")
    docs = {r.user_id: r for r in C.connections_document(C.connections_for(small_log), users).collect()}
    assert [(c.connected_to, c.connection_strength) for c in docs[1].connections] == [(3, 3), (2, 2), (1, 1), (2, 1), (3, 1)]
    assert docs[1].total_connections == 5 and docs[1].status == "success"
    assert docs[99].connections == [] and docs[99].total_connections == 0
    single = C.single_document(C.get_connections(small_log, 99), 99).first()
    assert single.connections == [] and single.total_connections == 0 and single.status == "success"


def test_unordered_totals(small_log):
    assert rows(connection_totals(small_log)) == [(0, 6, 1), (1, 1, 1), (1, 2, 4), (1, 3, 4), (3, 4, 1), (4, 5, 1)]


def test_ranking_splits_a_hot_group_and_matches_brute_force(spark):
    # A made-up answer table where user 1 holds most rows, so its range spans
    # several partitions and positions must carry across them.
    rnd = random.Random(7)
    data = {(1, v, rnd.randint(1, 5)) for v in range(3000)}
    data |= {(u, v, rnd.randint(1, 3)) for u in range(2, 40) for v in rnd.sample(range(100), 8)}
    df = spark.createDataFrame(sorted(data), "user_id long, connected_to long, connection_strength long")
    ranked = rank_within(df, ["user_id"], C.rank_order(), partitions=6)
    slices = ranked.select(F.spark_partition_id().alias("p")).distinct().count()
    assert slices > 1
    pdf = pd.DataFrame(sorted(data), columns=["user_id", "connected_to", "connection_strength"])
    pdf = pdf.sort_values(["user_id", "connection_strength", "connected_to"], ascending=[True, False, True])
    pdf["position"] = pdf.groupby("user_id").cumcount() + 1
    expected = sorted(map(tuple, pdf[["user_id", "connected_to", "connection_strength", "position"]].values.tolist()))
    assert rows(ranked, "user_id", "connected_to", "connection_strength", "position") == expected


def test_ranking_result_does_not_depend_on_partitioning(spark):
    data = [(u, v, (u * v) % 4 + 1) for u in range(5) for v in range(60)]
    df = spark.createDataFrame(data, "user_id long, connected_to long, connection_strength long")
    outcomes = {tuple(rows(rank_within(df, ["user_id"], C.rank_order(), partitions=n))) for n in (1, 3, 7)}
    assert len(outcomes) == 1


def test_explorer_view(spark, small_log):
    users = spark.createDataFrame([(u,) for u in range(8)], "user_id long")
    view = {r.user_id: r for r in C.explore_users(C.connections_for(small_log), users).collect()}
    assert view[1].graph_nodes == [1, 2, 3] and view[1].grid_rows == 1 and view[1].drawable
    assert view[7].total_connections == 0 and view[7].graph_nodes == [7] and view[7].grid_rows == 0


def test_mutual_connections(spark, small_log):
    from edgeflow.operators.log import mutual_connections

    assert rows(mutual_connections(small_log)) == [(1, 2, 3, 1), (1, 3, 1, 3)]


def test_top_connected_users(small_log):
    top = rows(C.top_connected_users(C.connections_for(small_log), k=3), "rank", "user_id", "neighbours")
    assert top == [(1, 1, 3), (2, 3, 2), (3, 4, 2)]


def test_positions_are_exact_with_an_extra_column_written_out(spark, tmp_path):
    from pyspark.sql import functions as F

    from edgeflow.operators.ranking import rank_within

    frame = spark.range(400_000).select((F.col("id") % 3).alias("g"), F.xxhash64("id").alias("v"), F.col("id").cast("string").alias("extra"))
    rank_within(frame, ["g"], ["-v"]).write.parquet(str(tmp_path / "ranked"))
    found = spark.read.parquet(str(tmp_path / "ranked")).groupBy("g").agg(F.count("*"), F.count_distinct("position"), F.min("position"), F.max("position"))
    assert all(n == distinct == highest and lowest == 1 for _, n, distinct, lowest, highest in found.collect())


def test_positions_stay_exact_when_other_columns_are_dropped(spark):
    frame = spark.range(60_000).select((F.col("id") % 3).alias("g"), F.xxhash64("id").alias("v"), F.repeat(F.lit("x"), 50).alias("extra"))
    ranked = rank_within(frame, ["g"], ["-v"], partitions=7)
    for kept in (ranked.drop("extra"), ranked.select("g", "position"), ranked):
        found = kept.groupBy("g").agg(F.count_distinct("position").alias("n"), F.max("position").alias("top")).collect()
        assert [(r.n, r.top) for r in found] == [(20_000, 20_000)] * 3
    assert ranked.columns == ["g", "v", "extra", "position"]
