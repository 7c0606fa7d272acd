"""What counts as a JSON record, with made-up records and expected values written by hand."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from changefeed.functions.events import _text_or_null, event_time, is_json_object, parse_events
from changefeed.plans.activity import activity_spikes
from changefeed.plans.parsing import validate_records


@pytest.mark.parametrize(
    ("text", "is_object"),
    [
        ('{"id": 1}', True), (' {"id": 1} \n', True), ("{}", True), ('{"id": 1, "id": 2}', True),
        ('{"id": 1} trailing', False), ('{"id": 1}{"id": 2}', False), ("{'id': 1}", False), ('{"id": NaN}', False),
        ('[{"id": 1}]', False), ('{"id": 1', False), ("", False), ("7", False), (None, False),
    ],
)
def test_only_one_whole_object_is_parsed(spark, text, is_object):
    df = spark.createDataFrame([(text,)], "json_payload string")
    assert df.select(is_json_object(F.col("json_payload"))).first()[0] is is_object
    event = parse_events(df).first()
    assert (event["id"] is not None) == (is_object and "id" in text)


def test_text_fields_take_text_only(spark):
    rows = [('{"title": true, "wiki": "a"}',), ('{"title": {"a": 1}, "wiki": "a"}',), ('{"title": "true", "wiki": "a"}',), ('{"title": "{x}", "wiki": "a"}',)]
    events = parse_events(spark.createDataFrame(rows, "json_payload string"), keep=["json_payload"]).collect()
    assert [event["title"] for event in events] == [None, None, "true", "{x}"]
    assert [event["wiki"] for event in events] == ["a"] * 4


def test_reasons_for_quarantine(spark):
    rows = {
        '{"id": 1}': None, '{"id": 1} trailing': "not_json", "{'id': 1}": "not_json", "[1]": "not_object", "7": "not_object",
        '{"bot": "yes"}': "bad_field", '{"meta": {"id": "a"}, "meta.id": 5}': None, '{"id": 1, "id": 2}': None,
    }
    records = spark.createDataFrame([(None, bytearray(text.encode())) for text in rows], "key binary, value binary")
    assert {row["raw"]: row["reason"] for row in validate_records(records).collect()} == rows


def test_times_out_of_range_are_null(spark):
    times = spark.createDataFrame([(0,), (1_772_668_800_000_000,), (None,)], "s long").select(event_time(F.col("s")).cast("long").alias("t"))
    assert [row["t"] for row in times.collect()] == [0, None, None]


def test_spikes_treat_a_missing_wiki_as_a_wiki(spark):
    """Twelve windows of alternately 1 and 3 events, then one of 9, for a named and for no wiki."""
    counts = [1, 3] * 6 + [9]
    rows = [(wiki, 300 * window) for wiki in ("a", None) for window, n in enumerate(counts) for _ in range(n)]
    events = spark.createDataFrame(rows, "wiki string, timestamp long")
    last = [row for row in activity_spikes(spark, None, events=events).collect() if row["events"] == 9]
    assert {row["wiki"]: (row["baseline_mean"], row["baseline_std"], row["z"], row["spike"]) for row in last} == {"a": (2.0, 1.0, 7.0, True), None: (2.0, 1.0, 7.0, True)}


def test_missing_text_is_not_looked_up_again(spark):
    """A second look at the record would raise the error that stands in for it here."""
    values = spark.createDataFrame([(None,), ("plain",), ("truely",), ("",)], "value string")
    record = F.raise_error(F.concat(F.lit("parsed again: "), F.coalesce("value", F.lit("missing")))).cast("string")
    assert [row[0] for row in values.select(_text_or_null(F.col("value"), record, "title")).collect()] == [None, "plain", "truely", ""]


def test_lifting_all_fields_stays_compiled(spark, capsys):
    """Java interprets methods of more than 8000 bytes of code, which takes many times as long."""
    parse_events(spark.createDataFrame([("{}",)], "json_payload string")).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
