"""Edge cases of parsing, id extraction and the small column helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from changefeed.functions.events import (
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    bot_flag,
    extract_entity_id,
    is_ip_address,
    is_json_object,
    parse_events,
    record_key,
    schema_from_example,
    strip_escaped_newlines,
)


def test_example_document_gives_the_event_schema(spark):
    assert schema_from_example(spark) == EVENT_SCHEMA
    assert len(EVENT_COLUMNS) == 26 and EVENT_COLUMNS[0] == "schema"


def test_entity_id_is_an_unanchored_q_number(spark):
    df = spark.createDataFrame(
        [("https://x/wiki/Q42",), ("Audi_Q7",), ("FAQ2",), ("P31",), (None,), ("q5 Q05x",), ("Q12345678901234567890",)],
        "u string",
    )
    got = [r[0] for r in df.select(extract_entity_id(F.col("u"))).collect()]
    assert got == ["Q42", "Q7", "Q2", "", None, "Q05", "Q12345678901234567890"]


def test_permissive_parse_keeps_every_row(spark):
    rows = [
        ('{"id": 1, "wiki": "a", "bot": true}',),
        ('{"id": 2, "wiki": "b", "bot": true, "length": {"new": 5',),  # truncated
        ("<html>502</html>",),
        ("",),
        (None,),
        ('[1, "x"]',),
        ('{"id": "3", "wiki": 7, "bot": "yes", "length": "12", "log_params": [], "zzz": 1}',),
        ('{"id": 4.0, "namespace": 1e2, "title": "caf\\u00e9"}',),
    ]
    df = spark.createDataFrame(rows, "json_payload string")
    got = parse_events(df).collect()
    assert len(got) == len(rows)
    assert (got[0].id, got[0].wiki, got[0].bot) == (1, "a", True)
    for r in got[1:6]:
        assert all(v is None for v in r)
    mixed = got[6]
    assert (mixed.id, mixed.wiki, mixed.bot, mixed.length, mixed.log_params) == (None, "7", None, None, None)
    assert (got[7].id, got[7].namespace, got[7].title) == (None, None, "café")


def test_json_object_check(spark):
    df = spark.createDataFrame([('{"a": 1}',), ("[1]",), ('"s"',), ('{"a": ',), ("",), (None,)], "v string")
    assert [r[0] for r in df.select(is_json_object(F.col("v"))).collect()] == [True, False, False, False, False, False]


def test_missing_bot_flag_counts_as_human(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "bot boolean")
    assert [r[0] for r in df.select(bot_flag(F.col("bot"))).collect()] == [True, False, False]


def test_record_key_always_has_six_fraction_digits(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 3, 5, 1, 2, 3),), (dt.datetime(2026, 3, 5, 1, 2, 3, 450),)], "t timestamp"
    )
    assert [r[0] for r in df.select(record_key(F.col("t"))).collect()] == [
        "2026-03-05T01:02:03.000000",
        "2026-03-05T01:02:03.000450",
    ]


def test_strip_escaped_newlines_is_literal(spark):
    # Payloads made up for the test: an escaped newline, and an escaped backslash before n.
    df = spark.createDataFrame([('{"c": "a\\nb"}',), ('{"c": "x\\\\ny"}',), ("no backslash",)], "v string")
    rows = df.select(strip_escaped_newlines(F.col("v")).alias("p"), is_json_object(strip_escaped_newlines(F.col("v"))).alias("ok")).collect()
    assert rows[0].p == '{"c": "ab"}' and rows[0].ok
    assert rows[1].p == '{"c": "x\\y"}' and not rows[1].ok
    assert rows[2].p == "no backslash"


def test_ip_addresses(spark):
    names = ["192.0.2.7", "255.255.255.255", "256.1.1.1", "1.2.3", "2001:db8::1", "::1", "::", "fe80::1:2:3:4:5",
             "2001:db8:0:0:0:0:2:1", "::ffff:192.0.2.1", "2001:db8::g", "1::2::3", "Example", "12345", None]
    df = spark.createDataFrame([(n,) for n in names], "u string")
    got = dict(zip(names, [r[0] for r in df.select(is_ip_address(F.col("u"))).collect()]))
    assert got["192.0.2.7"] and got["255.255.255.255"] and got["2001:db8::1"] and got["::1"] and got["::"]
    assert got["fe80::1:2:3:4:5"] and got["2001:db8:0:0:0:0:2:1"] and got["::ffff:192.0.2.1"]
    assert not any(got[n] for n in ["256.1.1.1", "1.2.3", "2001:db8::g", "1::2::3", "Example", "12345"])
    assert got[None] is None


def test_sessions_join_across_bucket_edges(spark):
    from changefeed.operators.sessions import sessionize

    # Event times made up for the test: gaps of exactly 1800 s join, 1801 s split.
    times = [0, 100, 1900, 3700, 5501, 5501, 9000, 10800, 12601]
    df = spark.createDataFrame([("u", t, f"w{t % 3}") for t in times] + [("v", 50, None)],
                               "user string, timestamp long, wiki string")
    for bucket in (60, 600, 3600, 86400):
        got = sorted((r.user, r.session_start, r.session_end, r.events, r.distinct)
                     for r in sessionize(df, bucket_seconds=bucket).collect())
        assert got == [("u", 0, 3700, 4, 2), ("u", 5501, 5501, 2, 1), ("u", 9000, 10800, 2, 1),
                       ("u", 12601, 12601, 1, 1), ("v", 50, 50, 1, 0)]


def test_corrupt_record_column_keeps_raw_text(spark):
    rows = [('{"id": 1}',), ('{"id": "x"}',), ('{"id": 2',), (None,), ("",)]
    df = spark.createDataFrame(rows, "json_payload string")
    got = [(r.id, r.bad) for r in parse_events(df, corrupt_col="bad").collect()]
    assert got == [(1, None), (None, '{"id": "x"}'), (None, '{"id": 2'), (None, None), (None, "")]


def test_flatten_event_lifts_one_level(spark):
    from changefeed.functions.events import flatten_event, parsed_event

    df = spark.createDataFrame([("k", '{"id": 3, "meta": {"id": "m"}}')], "message_key string, v string")
    row = flatten_event(df.select("message_key", parsed_event(F.col("v")).alias("event"))).first()
    assert (row.message_key, row.id, row.meta.id, len(row)) == ("k", 3, "m", 27)
