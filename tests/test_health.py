"""Health of a message topic against hand-worked answers."""

from datetime import datetime, timedelta

from conftest import rows
from edgeflow.operators.health import ingest_health, missing_offsets


def test_lost_offsets_across_slices_and_hours(spark):
    start = datetime(2024, 4, 1)
    made = [("t", 0, k, start + timedelta(minutes=20 * n)) for n, k in enumerate([5, 6, 9, 31, 32, 60])] + [("t", 1, 70, start)]
    found = missing_offsets(spark.createDataFrame(made, "topic string, partition_id int, msg_offset long, broker_ts timestamp"), slice_size=10)
    first = 19_814 * 24
    assert rows(found) == [("t", 0, first, 2), ("t", 0, first + 1, 21 + 27)]


def test_lag_of_unreadable_and_extreme_times(spark):
    at = datetime(1970, 1, 1, 0, 0, 1)
    # Made-up messages: one rejected with a time, one without, and one with the lowest possible time.
    values = ['{"user_id_1":1,"user_id_2":2,"timestamp":900}', '{"timestamp":1100}', "{", '{"user_id_1":1,"user_id_2":2,"timestamp":-9223372036854775808}']
    made = [("t", 0, k, at, bytearray(v.encode())) for k, v in enumerate(values)]
    found = ingest_health(spark.createDataFrame(made, "topic string, partition_id int, msg_offset long, broker_ts timestamp, value binary"))
    assert rows(found) == [("t", 0, 0, 4, 2, 0, 100.0, 2.0**63)]
