"""Payload decoding, strict parsing, encoding and request-id validation."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from edgeflow.functions import arrival_window, decode_text, encode_edge, is_json_object, parse_edge
from edgeflow.functions.codec import _CANONICAL
from edgeflow.operators.deltas import connection_deltas
from edgeflow.operators.messages import classify_messages, edge_endpoints, parse_edges

# Made-up payloads, many deliberately malformed, with the expected
# (user_id_1, user_id_2, timestamp); None stands for a null field.
PAYLOADS = [
    ('{"user_id_1":1,"user_id_2":2,"timestamp":1000}', (1, 2, 1000)),
    ('{"user_id_1":1,"user_id_2":2}', (1, 2, None)),
    ('{"user_id_1":1,"user_id_2":2,"timestamp":1000,"x":9}', (1, 2, 1000)),
    ('{"user_id_1":7,"timestamp":1000}', (7, None, 1000)),
    ('{"user_id_1":"7","user_id_2":2,"timestamp":1000}', (None, 2, 1000)),
    ("not json", (None, None, None)),
    ("", (None, None, None)),
    (None, (None, None, None)),
    ('[{"user_id_1":1,"user_id_2":2}]', (None, None, None)),
    ('{"user_id_1":9007199254740993,"user_id_2":-1,"timestamp":1000}', (9007199254740993, -1, 1000)),
    ('{"user_id_1":1.0,"user_id_2":5}', (None, 5, None)),
    ('{"user_id_1":99999999999999999999,"user_id_2":5}', (None, 5, None)),
    ('{"user_id_1":9223372036854775807,"user_id_2":-9223372036854775808}', (9223372036854775807, -9223372036854775808, None)),
    ('{ "timestamp" : 5, "user_id_2" : 4, "user_id_1" : 3 }', (3, 4, 5)),
    ('{"USER_ID_1":1,"user_id_2":5}', (None, 5, None)),
    ('{"user_id_1":null,"user_id_2":5}', (None, 5, None)),
    ('{"user_id_1":true,"user_id_2":5}', (None, 5, None)),
    ("{'user_id_1':1,'user_id_2':5}", (None, None, None)),
    ('{"user_id_1":1,"user_id_2":5} trailing', (None, None, None)),
    ('{"user_id_1":1,"user_id_2":5}{"x":1}', (None, None, None)),
    ('{"user_id_1":1,"user_id_2":5} }', (None, None, None)),
    ('{"user_id_1":1,"user_id_2":5},}', (None, None, None)),
    ('{"user_id_1":1,"user_id_2":5},{"x":1}', (None, None, None)),
    ('{"user_id_1":01,"user_id_2":5}', (None, None, None)),
    ('{"user_id_1":NaN,"user_id_2":5}', (None, None, None)),
    ('{"user_id_1":1,"user_id_2":5', (None, None, None)),
    ('{"user_id_1":1,"user_id_2":5,"note":"café 日本"}', (1, 5, None)),
    (" {\"user_id_1\":1,\"user_id_2\":5}\n", (1, 5, None)),
]


def test_parse_edge_follows_strict_json(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(PAYLOADS)], "i int, v string")
    got = {r.i: (r.user_id_1, r.user_id_2, r.timestamp) for r in df.select("i", parse_edge("v").alias("e")).select("i", "e.*").collect()}
    for i, (payload, expected) in enumerate(PAYLOADS):
        assert got[i] == expected, payload


def test_decode_replaces_invalid_utf8_like_python(spark):
    # Made-up byte strings with truncated and invalid UTF-8 sequences.
    samples = [b"ab\xffcd", b"\xe2\x82x", b"\xf0\x9f\x98", b"\xc0\xaf", b"\xed\xa0\x80z", b"plain", b""]
    df = spark.createDataFrame([(i, bytearray(b)) for i, b in enumerate(samples)], "i int, b binary")
    got = {r.i: r.t for r in df.select("i", decode_text("b").alias("t")).collect()}
    assert got == {i: b.decode("utf-8", "replace") for i, b in enumerate(samples)}


def test_invalid_utf8_inside_extra_field_still_parses(spark):
    payload = b'{"user_id_1":11,"user_id_2":12,"bio":"\xff\xfe"}'
    df = spark.createDataFrame([(bytearray(payload),)], "value binary")
    r = df.select(parse_edge(decode_text("value")).alias("e")).select("e.*").first()
    assert (r.user_id_1, r.user_id_2) == (11, 12)


def test_quarantine_reasons(spark):
    # Made-up payloads, deliberately broken in different ways.
    cases = [
        ('{"user_id_1":1,"user_id_2":2}', None),
        ('{"user_id_1":1,"user_id_2":2,"timestamp":"late"}', None),
        ("", "unparseable"),
        (None, "unparseable"),
        ("ping", "unparseable"),
        ("[1,2]", "unparseable"),
        ('{"user_id_1":1', "unparseable"),
        ('{"user_id_2":2}', "bad_user_id_1"),
        ('{"user_id_1":"1","user_id_2":2}', "bad_user_id_1"),
        ('{"user_id_1":1,"user_id_2":2.5}', "bad_user_id_2"),
        ("{}", "bad_user_id_1"),
    ]
    rows = [(0, i, None, bytearray(v.encode()) if v is not None else None) for i, (v, _) in enumerate(cases)]
    df = spark.createDataFrame(rows, "partition_id int, msg_offset long, broker_ts timestamp, value binary")
    got = {r.msg_offset: r.reason for r in classify_messages(df).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(cases)}


def test_is_json_object(spark):
    cases = {'{"a":1}': True, "{}": True, "[]": False, "1": False, '"x"': False, "{'a':1}": False, '{"a":1} x': False}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.ok for r in df.select("v", is_json_object("v").alias("ok")).collect()}
    assert got == cases


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(-(2**63), 2**63 - 1), st.integers(0, 2**62)),
        min_size=1,
        max_size=20,
    )
)
def test_parse_undoes_encode(spark, edges):
    df = spark.createDataFrame(edges, "a long, b long, t long")
    text = df.select("a", "b", "t", encode_edge("a", "b", "t").alias("v"))
    back = text.select("a", "b", "t", "v", parse_edge("v").alias("e")).collect()
    for r in back:
        assert (r.e.user_id_1, r.e.user_id_2, r.e.timestamp) == (r.a, r.b, r.t)
        assert r.v == json.dumps({"user_id_1": r.a, "user_id_2": r.b, "timestamp": r.t}, separators=(",", ":"))


def test_canonical_messages_are_read_without_the_json_reader(spark):
    # Made-up ids. A space behind the text leaves its meaning alone, but sends it to the JSON reader.
    long, longer = 999_999_999_999_999_999, 2**63 - 1
    edges = [(1, 2, 3), (0, -7, 0), (long, -long, 1_711_929_602_599), (longer, 5, 1)]
    written = spark.createDataFrame(edges, "a long, b long, t long").select("a", encode_edge("a", "b", "t").alias("v"))
    assert {r.a: r.short for r in written.select("a", F.col("v").rlike(_CANONICAL).alias("short")).collect()} == {1: True, 0: True, long: True, longer: False}
    odd = ["-0", "00", "01", "-", "", "+1", "1e3", "1.0", "1 ", '"1"', "9" * 18, "9" * 19, "9" * 20, "1}", "null"]
    texts = [(('{"user_id_1":%s,"user_id_2":%s,"timestamp":%s}' % tuple(x if k == place else "4" for k in range(3))) + end,) for x in odd for place in range(3) for end in ("", "\n")]
    both = spark.createDataFrame(texts, "v string").select("v", parse_edge("v").alias("short"), parse_edge(F.concat("v", F.lit(" "))).alias("whole"))
    assert [r.v for r in both.collect() if r.short != r.whole] == []


def test_arrival_window_is_floor_of_ten_seconds(spark):
    df = spark.createDataFrame(
        [("2024-04-01 00:00:09.999999",), ("2024-04-01 00:00:10",), ("1969-12-31 23:59:59",)], "s string"
    ).select(F.to_timestamp("s").alias("ts"))
    got = [r.w for r in df.select(arrival_window("ts").alias("w")).collect()]
    assert got == [171192960, 171192961, -1]


def test_null_handling_modes_match_worked_example(spark):
    payloads = [p for p, _ in PAYLOADS[:10]]
    df = spark.createDataFrame(
        [(0, i, bytearray(p.encode()) if p is not None else None) for i, p in enumerate(payloads)],
        "partition_id int, msg_offset long, value binary",
    )
    parsed = parse_edges(df)
    dropped = connection_deltas(edge_endpoints(parsed, "drop"), batch_col=None)
    zeroed = connection_deltas(edge_endpoints(parsed, "zero"), batch_col=None)
    assert _triples(dropped) == [(1, 2, 3), (9007199254740993, -1, 1)]
    assert _triples(zeroed) == sorted([(1, 2, 3), (9007199254740993, -1, 1), (7, 0, 1), (0, 2, 1), (0, 0, 4)])


def _triples(deltas):
    return sorted((r.source_user, r.friend, r.connection_strength) for r in deltas.collect())
