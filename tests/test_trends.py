"""Trends, audiences and follow activity against hand-worked answers."""

import pytest

from conftest import SMALL_LOG, rows
from edgeflow.operators.trends import audience_languages, connection_strength_trend, follow_activity
from edgeflow.schemas import LOG_DDL


def test_trend_counts_repeats_once_and_keeps_streams_apart(spark):
    log = spark.createDataFrame([*SMALL_LOG, SMALL_LOG[0], (1, 2, 9, "t", 5)], LOG_DDL)
    trend = connection_strength_trend(log).where("source_user = 1 and friend = 2")
    assert [tuple(r)[3:] for r in trend.orderBy("stream_id", "batch_id").collect()] == [(0, 2, None, 0, 2), (2, 1, -1, 0, 2), (5, 9, None, 5, 5)]


def test_audience_languages_are_tidied(spark, small_log):
    profiles = spark.createDataFrame([(1, " PT_br\t"), (2, ""), (3, "en")], "user_id long, language string")
    found = rows(audience_languages(small_log, profiles), "streamer_id", "language", "viewers", "total_strength", "viewer_share")
    assert found == [
        (1, "en", 1, 3, 0.5), (1, "unknown", 1, 1, 0.5), (2, "pt-br", 1, 3, 1.0), (3, "pt-br", 1, 1, 1.0),
        (4, "en", 1, 1, 1.0), (5, "unknown", 1, 1, 1.0), (6, "unknown", 1, 1, 1.0),
    ]


@pytest.mark.parametrize("ends,state,strength", [((1, 2), "active", 3), ((2, 3), "dormant", 0), ((4, 5), "new", 1), ((1, 1), "new", 1)])
def test_follow_activity(spark, small_log, ends, state, strength):
    history = spark.createDataFrame([(1, 2), (1, 2), (2, 3), (None, 4)], "user_id_1 long, user_id_2 long")
    found = {(r.user_id, r.followed_id): (r.state, r.total_strength) for r in follow_activity(history, small_log).collect()}
    assert len(found) == 9
    assert found[ends] == (state, strength)
