"""Recommendations keep their promises on any network, and foresee withheld connections better than chance."""

from collections import defaultdict

import duckdb
from pyspark.sql import functions as F

from edgeflow.operators.reach import hourly_viewers, viewers_between
from edgeflow.operators.recommend import SLOT, WALKS, _in_slots, _step, recommend_connections, recovered_share
from edgeflow.plans.trends import EXACT_AUDIENCE_REACH_SQL, audience_reach
from edgeflow.schemas import LOG_DDL


def _check(log, answer):
    links, users = defaultdict(set), set()
    for r in log.collect():
        users |= {r.source_user, r.friend}
        if r.source_user != r.friend:
            links[r.source_user].add(r.friend)
            links[r.friend].add(r.source_user)
    lists = defaultdict(list)
    for r in sorted(answer.collect(), key=lambda r: (r.user_id, r.position)):
        lists[r.user_id].append(r)
    for user, known in links.items():
        found = lists.pop(user, [])
        names = [r.recommended_user for r in found]
        assert len(names) == len(set(names)) == min(10, len(users) - 1 - len(known))
        assert not set(names) & (known | {user}) and set(names) <= users
        assert [r.position for r in found] == list(range(1, len(names) + 1))
        assert [r.score for r in found] == sorted((r.score for r in found), reverse=True)
    assert not lists


def test_lists_are_whole_on_small_and_uneven_networks(spark):
    """A hub that knows nearly everyone, a separate pair, a self-loop only, and an exact repeat."""
    rows = [(0, k, k, "s", 0) for k in range(1, 150)] + [(200, 201, 5, "s", 0), (300, 300, 9, "s", 0), (0, 1, 1, "s", 0), (7, 8, 2**40, "s", 1)]
    for data in (rows, rows[-3:], rows[149:150]):
        log = spark.createDataFrame(data, LOG_DDL)
        _check(log, recommend_connections(log))
    assert recommend_connections(log.limit(0)).collect() == []


def test_walks_that_came_the_same_way_share_a_row(spark):
    """User 1 has three neighbours; the hub 9 has enough for two slots. No walk gets lost or doubled."""
    near = [(1, k, 5.0) for k in (2, 3, 9)] + [(9, k, 1.0) for k in range(100, 100 + 2 * SLOT)]
    held = _in_slots(spark.createDataFrame(near, "user_id long, other long, strength double"), spark.createDataFrame([(9, 2)], "user_id long, slots int"))
    start = spark.createDataFrame([(1, 1, 1, 1, WALKS), (9, 9, 9, 2, WALKS)], "user_id long, before long, at long, slots int, walks int")
    moved = _step(start, held, 1).collect()
    assert {r.at: r.walks for r in moved if r.user_id == 1} == dict.fromkeys((2, 3, 9), WALKS // 3)
    assert [r.slots for r in moved if r.at == 9] == [2]
    assert sum(r.walks for r in moved if r.user_id == 9) == WALKS
    assert len({(r.user_id, r.at) for r in moved}) == len(moved)


def test_recommendations_beat_random_lists(spark, data_root):
    log = spark.read.parquet(f"{data_root}/sf0.01/connection_log.parquet")
    report = recovered_share(log).first()
    assert report.withheld > 500 and report.recovered > 5 * report.at_random > 0


def test_estimated_audiences_are_close_to_exact_ones(spark, data_root):
    folder = f"{data_root}/sf0.01"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW edge_messages AS SELECT * FROM '{folder}/edge_messages.parquet'")
    exact = {row[:2]: row[2:] for row in con.execute(EXACT_AUDIENCE_REACH_SQL).fetchall()}
    found = {(r.streamer_id, r.event_day): (r.viewers_day, r.viewers_week) for r in audience_reach(spark, folder).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(a - b) <= 0.05 * b for key in exact for a, b in zip(found[key], exact[key], strict=True))


def test_any_span_comes_from_the_stored_hours(spark, data_root):
    hourly = hourly_viewers(spark.read.parquet(f"{data_root}/sf0.001/edge_messages.parquet")).persist()
    ends = hourly.agg(F.min("event_hour"), F.max("event_hour")).first()
    whole = {r.streamer_id: r.viewers for r in viewers_between(hourly, *ends).collect()}
    parts = {r.streamer_id: r.viewers for r in viewers_between(hourly, ends[0], ends[0] + 100).collect()}
    assert parts and all(parts[k] <= whole[k] * 1.05 for k in parts)
