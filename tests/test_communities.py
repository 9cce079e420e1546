"""Communities against moving one user at a time, and on networks with a known answer."""

import collections

import pytest

from edgeflow.operators.communities import find_communities
from edgeflow.schemas import LOG_DDL


def neighbours(log):
    near = collections.defaultdict(lambda: collections.defaultdict(int))
    for a, b, strength in {tuple(r): (r.source_user, r.friend, r.connection_strength) for r in log.collect()}.values():
        if a != b:
            near[a][b] += strength
            near[b][a] += strength
    return near


def quality(near, group):
    total, ends = sum(sum(own.values()) for own in near.values()), collections.Counter()
    for user, own in near.items():
        ends[group[user]] += sum(own.values())
    inside = sum(w for a, own in near.items() for b, w in own.items() if group[a] == group[b])
    return inside / total - sum((x / total) ** 2 for x in ends.values())


def moved_one_by_one(near):
    degree = {user: sum(own.values()) for user, own in near.items()}
    total, group, ends, moved = sum(degree.values()), {user: user for user in near}, collections.Counter(degree), True
    while moved:
        moved = False
        for user in sorted(near):
            ends[group[user]] -= degree[user]
            links = collections.Counter({group[user]: 0})
            for other, weight in near[user].items():
                links[group[other]] += weight
            gains = {g: w * total - degree[user] * ends[g] for g, w in links.items()}
            best = max(gains, key=gains.get)
            if gains[best] > gains[group[user]]:
                group[user], moved = best, True
            ends[group[user]] += degree[user]
    return group


def test_division_is_as_good_as_moving_one_by_one(spark, data_root):
    log = spark.read.parquet(f"{data_root}/sf0.001/connection_log.parquet")
    found, reached = find_communities(log)
    group, near = {r.user_id: r.community_id for r in found.collect()}, neighbours(log)
    assert reached == pytest.approx(quality(near, group))
    assert reached >= 0.9 * quality(near, moved_one_by_one(near))


def test_two_circles_and_users_alone(spark):
    circles = [(a, b, 5, "s", 0) for own in (range(1, 6), range(11, 16)) for a in own for b in own if a < b]
    log = spark.createDataFrame([*circles, (5, 11, 1, "s", 0), (5, 11, 1, "s", 0), (30, 30, 9, "s", 0)], LOG_DDL)
    found = {tuple(r) for r in find_communities(log)[0].collect()}
    assert found == {(u, 1, 5) for u in range(1, 6)} | {(u, 11, 5) for u in range(11, 16)} | {(30, 30, 1)}


def test_no_links(spark):
    found, reached = find_communities(spark.createDataFrame([(3, 3, 1, "s", 0)], LOG_DDL))
    assert ([tuple(r) for r in found.collect()], reached) == ([(3, 3, 1)], None)
    assert find_communities(spark.createDataFrame([], LOG_DDL))[0].count() == 0
