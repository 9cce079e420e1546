"""Jobs over the sample tables against their SQL statements, and the shape of their plans."""

import collections
import json
import math

import duckdb
import pyarrow.parquet as pq
import pytest

from edgeflow.plans import log, lookup, messages

TABLES = ["edge_messages", "connection_log", "history_edges", "user_profiles", "lookup_requests", "seed_sets", "property_filters"]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def test_single_user_lookup_pushes_its_filter_to_the_scan(spark, data_root):
    plan = lookup.get_connections(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(EqualTo(source_user,41000017),EqualTo(friend,41000017))]" in plan


def test_scans_read_only_needed_columns(spark, data_root):
    plan = lookup.connections_for_all(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<source_user:bigint,friend:bigint,connection_strength:bigint>" in plan


def test_split_external_read_equals_whole_read(spark, data_root):
    folder = f"{data_root}/odd"
    whole = log.read_external_table(spark, folder).collect()
    split = log.read_external_table(spark, folder, split_column="user_id_1", num_partitions=4).collect()
    assert any(r.user_id_1 is None for r in whole)
    assert collections.Counter(map(tuple, split)) == collections.Counter(map(tuple, whole))


def _strict_reason(payload):
    """Validation written with the standard JSON parser."""
    if payload is None:
        return "unparseable"
    text = payload.decode("utf-8", "replace")
    try:
        obj = json.loads(text, parse_constant=_refuse)
    except ValueError:
        return "unparseable"
    if not isinstance(obj, dict):
        return "unparseable"
    for field in ("user_id_1", "user_id_2"):
        v = obj.get(field)
        if isinstance(v, bool) or not isinstance(v, int) or not -(2**63) <= v < 2**63:
            return f"bad_{field}"
    return None


def _refuse(constant):
    raise ValueError(constant)


def test_text_jobs_match_a_strict_python_parse(spark, folder):
    table = pq.read_table(f"{folder}/edge_messages.parquet").to_pydict()
    keys = list(zip(table["partition_id"], table["msg_offset"]))
    decoded = [v.decode("utf-8", "replace") if v is not None else None for v in table["value"]]
    assert {(r.partition_id, r.msg_offset, r.value) for r in messages.decode_payload(spark, folder).collect()} == {
        (p, o, t) for (p, o), t in zip(keys, decoded)
    }
    expected_bad = {(p, o, t, r) for (p, o), t, v in zip(keys, decoded, table["value"]) for r in [_strict_reason(v)] if r}
    got_bad = {(r.partition_id, r.msg_offset, r.raw_value, r.reason) for r in messages.quarantine_bad_messages(spark, folder).collect()}
    assert got_bad == expected_bad
    arrivals = collections.defaultdict(list)
    for v, ts in zip(table["value"], table["broker_ts"]):
        if v:
            arrivals[v].append(ts.replace(tzinfo=None))
    expected_dups = {(k.decode("utf-8", "replace"), len(t), min(t), max(t)) for k, t in arrivals.items() if len(t) > 1}
    got_dups = {(r.value, r.deliveries, r.first_broker_ts, r.last_broker_ts) for r in messages.duplicate_deliveries(spark, folder).collect()}
    assert got_dups == expected_dups


def test_ranking_branches_share_one_slicing(spark, data_root):
    ranked = lookup.order_connections(spark, f"{data_root}/sf0.001")
    ranked.collect()
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan and "rangepartitioning" in plan
