"""The partitioned log table and the ingest stream: stream equals batch, replays, restarts."""

import datetime as dt
import glob
import os
import shutil
import uuid

import pytest
from pyspark.sql import functions as F

from conftest import SMALL_LOG, rows
from edgeflow.operators.deltas import message_deltas
from edgeflow.operators.log import log_partition_stats
from edgeflow.schemas import LOG_COLUMNS, LOG_DDL, MESSAGE
from edgeflow.session import state_on_disk
from edgeflow.sinks.log_table import compact_log, create_log_table, merge_history_into_log, repair_log, write_log_batches
from edgeflow.sources.tables import read_connections
from edgeflow.streaming import ingest as I

T0 = dt.datetime(2024, 4, 1, 0, 0, 0)


def _message(partition, offset, seconds, payload):
    value = bytearray(payload.encode()) if payload is not None else None
    return ("user-edges", partition, offset, T0 + dt.timedelta(seconds=seconds), None, value)


def _edge(a, b):
    return f'{{"user_id_1":{a},"user_id_2":{b},"timestamp":1}}'


# Made-up messages over three windows. Each file holds one topic partition, so
# every window arrives over several micro-batches; a few payloads are bad.
FILES = [
    [_message(0, 0, 1, _edge(1, 2)), _message(0, 1, 5, _edge(1, 2)), _message(0, 2, 12, _edge(3, 1)), _message(0, 3, 25, "ping")],
    [_message(1, 0, 2, _edge(2, 1)), _message(1, 1, 14, _edge(3, 1)), _message(1, 2, 21, _edge(1, 1)), _message(1, 3, 22, None)],
    [_message(2, 0, 3, _edge(1, 2)), _message(2, 1, 15, '{"user_id_1":"3","user_id_2":1}'), _message(2, 2, 29, _edge(4, 5))],
]


@pytest.fixture
def topic(spark, tmp_path):
    folder = tmp_path / "topic"
    folder.mkdir()
    for i, msgs in enumerate(FILES):
        staging = tmp_path / f"staging-{i}"
        spark.createDataFrame(msgs, MESSAGE).coalesce(1).write.parquet(str(staging))
        (part,) = glob.glob(str(staging / "*.parquet"))
        target = folder / f"part-{i}.parquet"
        os.rename(part, target)
        # Distinct modification times, so the stream takes the files in order.
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))
    return str(folder)


def _store(tmp_path):
    return I.LogStore(str(tmp_path / f"store-{uuid.uuid4().hex[:6]}"))


def _batch_answer(spark, folder):
    deltas = message_deltas(spark.read.schema(MESSAGE).parquet(folder))
    return rows(deltas, "batch_id", "source_user", "friend", "connection_strength")


def _stream_answer(spark, store, stream_id="s1"):
    return rows(I.read_log(spark, store, stream_id), "batch_id", "source_user", "friend", "connection_strength")


def test_running_an_epoch_again_replaces_it_and_a_new_session_sees_the_log(spark, topic, tmp_path):
    store = _store(tmp_path)
    messages = spark.read.schema(MESSAGE).parquet(topic)
    job = I.ConnectionIngest(store, "team/a:1")
    job(messages, 0)
    job(messages, 0)
    assert job.report == {"received": 11, "written": 5}
    assert _stream_answer(spark.newSession(), I.LogStore(store.root), "team/a:1") == _batch_answer(spark, topic)


def test_replayed_windows_stay_replaced_when_later_epochs_add_to_them(spark, topic, tmp_path):
    store, w1 = _store(tmp_path), 171192961
    messages = spark.read.schema(MESSAGE).parquet(topic)
    job = I.ConnectionIngest(store, "s1")
    job(messages, 0)
    # Window 171192969 is no longer in the source, so its replay is empty.
    job(spark.createDataFrame([_message(0, 9, 95, _edge(9, 9))], MESSAGE), 1)
    I.ConnectionIngest(store, "other")(messages, 0)
    for _ in range(2):
        I.replay_windows(messages, store, "s1", from_batch=w1)
        assert _stream_answer(spark, store) == _batch_answer(spark, topic)
    job(spark.createDataFrame([_message(0, 10, 13, _edge(3, 1))], MESSAGE), 2)
    log = {r[:3]: r[3] for r in _stream_answer(spark, store)}
    assert log == {r[:3]: r[3] + (r[:3] == (w1, 3, 1)) for r in _batch_answer(spark, topic)}
    assert _stream_answer(spark, store, "other") == _batch_answer(spark, topic)


def test_an_epoch_of_only_bad_messages_is_counted_as_received(spark, tmp_path):
    store = _store(tmp_path)
    job = I.ConnectionIngest(store, "s1")
    job(spark.createDataFrame([_message(0, 0, 1, "ping"), _message(0, 1, 2, None)], MESSAGE), 0)
    assert job.report == {"received": 2, "written": 0}
    assert _stream_answer(spark, store) == []
    assert rows(I.stream_batch_summary(spark, store, "s1")) == [(171192960, 2, 0)]


def test_empty_micro_batch_writes_nothing(spark, tmp_path):
    store = _store(tmp_path)
    I.ConnectionIngest(store, "s1")(spark.createDataFrame([], MESSAGE), 0)
    assert not os.path.exists(store.root)


def test_zero_id_mode_counts_every_message(spark, topic, tmp_path):
    store = _store(tmp_path)
    messages = spark.read.schema(MESSAGE).parquet(topic)
    I.ConnectionIngest(store, "s1", on_invalid="zero")(messages, 0)
    log = I.read_log(spark, store, "s1")
    assert log.agg(F.sum("connection_strength")).first()[0] == messages.count()
    assert log.where("source_user = 0 and friend = 0").agg(F.sum("connection_strength")).first()[0] == 2


def _log_table(spark, tmp_path, data, files=1):
    name = f"t_{uuid.uuid4().hex[:8]}"
    create_log_table(spark, name, str(tmp_path / name))
    df = spark.createDataFrame(data, LOG_DDL).repartition(files)
    df.createOrReplaceTempView(f"v_{name}")
    spark.sql(f"INSERT INTO {name} SELECT {', '.join(LOG_COLUMNS)} FROM v_{name}")
    return name


def test_write_replay_keeps_one_copy(spark, tmp_path):
    name = f"t_{uuid.uuid4().hex[:8]}"
    batch = spark.createDataFrame(SMALL_LOG, LOG_DDL)
    write_log_batches(batch, name, str(tmp_path / name))
    write_log_batches(batch.where("batch_id = 2"), name)
    assert rows(read_connections(spark, name).select(*LOG_COLUMNS)) == sorted(SMALL_LOG)


def test_repair_rewrites_only_replayed_batches(spark, tmp_path):
    data = SMALL_LOG + [r for r in SMALL_LOG if r[4] == 2]
    name = _log_table(spark, tmp_path, data)
    assert repair_log(spark, name) == 1
    assert rows(read_connections(spark, name).select(*LOG_COLUMNS)) == sorted(SMALL_LOG)
    assert repair_log(spark, name) == 0


def test_compaction_writes_many_small_batches_with_several_tasks(spark, tmp_path):
    name = _log_table(spark, tmp_path, [(u, 1, 1, "s", b) for b in range(12) for u in range(8)], files=2)
    assert compact_log(spark, name) == 12
    files = [r[0] for r in read_connections(spark, name).select(F.input_file_name()).distinct().collect()]
    assert len(files) == 12 and len({f.split("/part-")[1][:5] for f in files}) > 1


def test_compaction_keeps_rows_and_reduces_files(spark, tmp_path):
    data = [(u, v, 1, "s", b) for b in range(3) for u in range(20) for v in range(5)] + [(1, 2, 1, "s", 0)]
    name = _log_table(spark, tmp_path, data, files=4)
    before = read_connections(spark, name).select(F.input_file_name()).distinct().count()
    assert compact_log(spark, name) == 3
    table = read_connections(spark, name)
    after = table.select(F.input_file_name()).distinct().count()
    assert after == 3 < before
    assert rows(table.select(*LOG_COLUMNS)) == sorted(data)


def test_history_merge_is_its_own_replaceable_batch(spark, tmp_path):
    name = _log_table(spark, tmp_path, SMALL_LOG)
    history = spark.createDataFrame(
        [(1, 2, "a.csv"), (1, 2, "a.csv"), (1, 2, "b.csv"), (2, 1, "a.csv"), (None, 3, "a.csv")],
        "user_id_1 long, user_id_2 long, source_file string",
    )
    merge_history_into_log(history, name)
    merge_history_into_log(history, name)
    table = read_connections(spark, name)
    assert rows(table.where("stream_id = 'history'").select("source_user", "friend", "connection_strength", "batch_id")) == [
        (1, 2, 2, 0), (2, 1, 1, 0)
    ]
    assert table.where("stream_id <> 'history'").count() == len(SMALL_LOG)


def test_partition_stats_flag_replays(spark):
    data = SMALL_LOG + [SMALL_LOG[0]]
    stats = {(r.stream_id, r.batch_id): r for r in log_partition_stats(spark.createDataFrame(data, LOG_DDL)).collect()}
    assert stats[("s", 0)].replayed and stats[("s", 0)].row_count == 6 and stats[("s", 0)].pair_count == 5
    assert not stats[("s", 2)].replayed and stats[("s", 2)].zero_id_rows == 1
    assert stats[("s", 0)].self_loop_rows == 1


def test_large_batch_is_written_by_several_tasks(spark, tmp_path):
    name = f"t_{uuid.uuid4().hex[:8]}"
    data = [(u, u + 1, 1, "history", 0) for u in range(200)] + [(u, u + 1, 1, "live", 1) for u in range(40)]
    write_log_batches(spark.createDataFrame(data, LOG_DDL), name, str(tmp_path / name), rows_per_file=50)
    table = read_connections(spark, name)
    files = {r.stream_id: r.n for r in table.select("stream_id", F.input_file_name()).distinct().groupBy("stream_id").agg(F.count("*").alias("n")).collect()}
    assert 1 < files["history"] <= 4 and files["live"] == 1
    assert rows(table.select(*LOG_COLUMNS)) == sorted(data)


def test_snapshots_are_cached_and_described(spark, small_log):
    from edgeflow.sources.tables import load_snapshots

    history = spark.createDataFrame([(1, None, "a.csv"), (1, None, "a.csv")], "user_id_1 long, user_id_2 long, source_file string")
    cached, summary = load_snapshots({"history_edges": history, "log": small_log}, print_schema_of="history_edges")
    assert all(df.is_cached for df in cached.values())
    got = {r.table_name: (r.row_count, r.column_count) for r in summary.collect()}
    assert got == {"history_edges": (2, 3), "log": (len(SMALL_LOG), 5)}
    assert summary.where("table_name = 'history_edges'").first().schema == "user_id_1 bigint, user_id_2 bigint, source_file string"


def test_snapshots_stay_reachable_and_can_be_refreshed(spark, data_root, tmp_path):
    from edgeflow.plans.log import external_snapshot, load_external_snapshots
    from edgeflow.sources.tables import read_snapshot

    folder = f"{data_root}/sf0.001"
    counts = {r.table_name: r.row_count for r in load_external_snapshots(spark, folder).collect()}
    for name in ("history_edges", "user_profiles"):
        kept = external_snapshot(spark, folder, name)
        assert kept.is_cached or "InMemoryTableScan" in kept._jdf.queryExecution().executedPlan().toString()
        assert kept.count() == counts[name]
    source = str(tmp_path / "users")
    spark.range(3).write.parquet(source)
    assert read_snapshot(spark, source, "users").count() == 3
    # Another application adds a file.
    spark.range(2).coalesce(1).write.parquet(str(tmp_path / "more"))
    (part,) = glob.glob(f"{tmp_path}/more/*.parquet")
    shutil.copy(part, source)
    assert read_snapshot(spark, source, "users").count() == 3
    assert read_snapshot(spark, source, "users", refresh=True).count() == 5


def test_valid_messages_pass_on_unchanged_beside_the_quarantine(spark, data_root, tmp_path):
    from edgeflow.plans.messages import quarantine_bad_messages

    folder = f"{data_root}/sf0.001"
    bad = quarantine_bad_messages(spark, folder, str(tmp_path / "bad"), str(tmp_path / "good"))
    good, every = spark.read.parquet(str(tmp_path / "good")), spark.read.parquet(f"{folder}/edge_messages.parquet")
    assert good.schema == every.schema and good.count() + bad.count() == every.count() and bad.count() > 0
    assert good.exceptAll(every).isEmpty()


def test_state_on_disk_does_not_look_up_keys_to_count_them(spark):
    setting = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
    before = spark.conf.get(setting, None)
    with state_on_disk(spark):
        assert spark.conf.get(setting) == "false"
    assert spark.conf.get(setting, None) == before
