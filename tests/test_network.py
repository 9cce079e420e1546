"""Network measures and live activity against brute force and hand-worked answers."""

from itertools import combinations

import numpy as np
import pytest

from conftest import rows
from edgeflow.operators.network import _passed_by, circle_cohesion, core_groups, user_influence
from edgeflow.schemas import LOG_DDL, MESSAGE
from edgeflow.streaming.activity import hourly_activity, run_activity_stream


@pytest.fixture(scope="module")
def log_rows():
    draw = np.random.default_rng(3)
    found = [(int(a), int(b), int(s), "s", k) for k, (a, b, s) in enumerate(zip(draw.integers(0, 25, 120), draw.integers(0, 30, 120) ** 2 // 30, draw.integers(1, 9, 120), strict=True))]
    return [*found, found[0], found[1], (90, 90, 4, "s", 1), (0, 91, 2, "t", 1)]


def test_circle_cohesion_matches_brute_force(spark, log_rows):
    near = {u: set() for r in log_rows for u in r[:2]}
    for a, b, *_ in log_rows:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    expected = []
    for user, own in near.items():
        links = sum(b in near[a] for a, b in combinations(own, 2))
        expected.append((user, len(own), links, links / (len(own) * (len(own) - 1) / 2) if len(own) > 1 else None))
    found = circle_cohesion(spark.createDataFrame(log_rows, LOG_DDL)).collect()
    assert sorted(map(tuple, found)) == sorted(expected)
    assert sum(r.neighbour_links for r in found) > 0


def test_influence_solves_its_equation(spark, log_rows):
    users = sorted({u for r in log_rows for u in r[:2]})
    weight = np.zeros((len(users), len(users)))
    for a, b, strength, *_ in set(log_rows):
        weight[users.index(b), users.index(a)] += strength if a != b else 0
    sent = weight.sum(axis=0)
    flow = np.where(sent > 0, weight / np.maximum(sent, 1), 1 / len(users))
    expected = np.linalg.solve(np.eye(len(users)) - 0.85 * flow, np.full(len(users), 0.15 / len(users)))
    found = {r.user_id: r.score for r in user_influence(spark.createDataFrame(log_rows, LOG_DDL)).collect()}
    assert [found[u] for u in users] == pytest.approx(expected.tolist(), rel=1e-4)
    assert len(found) == len(users)


def test_measures_of_an_empty_log(spark):
    empty = spark.createDataFrame([], LOG_DDL)
    assert circle_cohesion(empty).count() == user_influence(empty).count() == 0


def test_activity_counts_retries_once_across_restarts(spark, tmp_path):
    hour = 3_600_000
    source, output, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))

    def deliver(*events):
        values = [e if isinstance(e, str) else '{"user_id_1":%d,"user_id_2":%d,"timestamp":%d}' % e for e in events]
        messages = [{"partition_id": 0, "msg_offset": k, "value": bytearray(v.encode())} for k, v in enumerate(values)]
        spark.createDataFrame([tuple(m.get(f.name) for f in MESSAGE.fields) for m in messages], MESSAGE).write.mode("append").parquet(source)
        run_activity_stream(spark.readStream.schema(MESSAGE).parquet(source), output, checkpoint).awaitTermination()

    deliver((1, 2, hour), (1, 2, hour), (1, 2, hour + 1), (3, 2, hour), (5, 5, -1))
    # Made-up malformed messages: no timestamp, a quoted one, and no JSON.
    deliver((1, 2, hour), (1, 2, 2 * hour - 1), (4, 2, 0), '{"user_id_1":1,"user_id_2":2}', '{"user_id_1":1,"user_id_2":2,"timestamp":"5"}', "{")
    assert rows(hourly_activity(spark, output), "event_hour", "streamer_id", "events", "viewers") == [(-1, 5, 1, 1), (0, 2, 1, 1), (1, 2, 4, 2)]
    # The events seen so far are kept on disk and not in the memory of the executors.
    assert list((tmp_path / "checkpoint" / "state").rglob("*.changelog"))


def test_cores_match_repeated_peeling(spark, data_root):
    made = [(1, 2), (2, 3), (3, 1), (3, 4), (9, 9), (0, 1)] + [(50, k) for k in range(100, 180)] + [(k, k + 1) for k in range(100, 108)]
    frames = [spark.createDataFrame([(a, b, 1, "s", 0) for a, b in made], LOG_DDL), spark.read.parquet(f"{data_root}/sf0.001/connection_log.parquet")]
    for log in frames:
        near = {}
        for r in log.collect():
            near.setdefault(r.source_user, set()).add(r.friend)
            near.setdefault(r.friend, set()).add(r.source_user)
        near = {user: others - {user} for user, others in near.items()}
        core, left, k = {}, dict(near), 0
        while left:
            weak = [user for user in left if len(left[user] & left.keys()) <= k]
            core |= dict.fromkeys(weak, k)
            left = {user: near[user] for user in left if user not in weak}
            k += not weak
        assert {r.user_id: r.core for r in core_groups(log).collect()} == core


def test_only_users_whom_a_neighbour_dropped_below_are_looked_at_again(spark):
    """User 9 drops from 6 to 3: only those who stand at 4, 5 or 6 lose a neighbour."""
    links = spark.createDataFrame([(k, 9) for k in range(1, 9)] + [(5, 8)], "user_id long, other long")
    cores = spark.createDataFrame([(k, k) for k in range(1, 9)], "user_id long, core long")
    dropped = spark.createDataFrame([(9, 3, 6)], "other long, now long, before long")
    assert rows(_passed_by(links, dropped, cores)) == [(4,), (5,), (6,)]
