"""The stored entity table against a plain simulation, and recorded requests that fail."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from changefeed.operators.lookup import fetch_responses, lookup_entities, parse_entity_responses, recorded_transport
from changefeed.plans.common import PARSED_EVENTS_SQL
from changefeed.plans.entity_table import COLUMNS, entity_table_refresh, read_entity_table, refresh_entity_table
from changefeed.plans.lookups import PARSED_RESPONSES_SQL
from oracle import duck_rows, spark_rows


def _simulated(tables):
    """Run day after day over the mentioned ids and the log, one id at a time."""
    mentions, log = defaultdict(set), defaultdict(list)
    for day, qid in duck_rows(tables, "WITH " + PARSED_EVENTS_SQL + " SELECT DISTINCT broker_ts::DATE, qid FROM events WHERE qid <> ''"):
        mentions[day].add(qid)
    sql = "WITH " + PARSED_RESPONSES_SQL.replace("lookup_responses", "lookup_log") + """,
        asked AS (SELECT request_id, timezone('UTC', requested_at) AS at, unnest(string_split(ids, '|')) AS qid FROM lookup_log)
        SELECT asked.qid, asked.at, asked.request_id, label, "desc" FROM asked LEFT JOIN answers USING (request_id, qid)"""
    for qid, *answer in duck_rows(tables, sql):
        log[qid].append(tuple(answer))
    table = {}
    for day in sorted(mentions):
        now = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        for qid in mentions[day]:
            label, desc, labelled, tried, lookups = table.get(qid, (None, None, None, None, 0))
            if tried and now - tried < dt.timedelta(hours=72 if labelled == tried else 48):
                continue
            answer = max((a for a in log[qid] if a[0] <= now), key=lambda a: a[:2], default=(None,) * 4)
            table[qid] = (*answer[2:], now, now, lookups + 1) if answer[2] is not None else (label, desc, labelled, now, lookups + 1)
    return {(qid, *row) for qid, row in table.items()}


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_refreshed_table_equals_a_simulation(spark, folder, request):
    tables = request.getfixturevalue(folder)
    assert set(spark_rows(entity_table_refresh(spark, tables))) == _simulated(tables)


def test_failures_keep_labels_and_are_retried_later(spark, scratch):
    path, asked = f"{scratch}/entities", spark.createDataFrame([("Q1",), ("Q1",), ("",), (None,)], "qid string")
    answers = {"Q1": "one"}
    look_up = lambda ids: ids.withColumns({"label": F.lit(answers.get("Q1")), "desc": F.lit(answers.get("Q1"))})
    at = lambda day: F.lit(f"2026-03-{day:02d} 00:00:00").cast("timestamp")
    due = [refresh_entity_table(spark, path, asked, at(day), look_up) for day in (1, 1, 3)]
    answers.clear()
    due += [refresh_entity_table(spark, path, asked, at(day), look_up) for day in (4, 5, 6)]
    assert due == [1, 0, 0, 1, 0, 1]
    (row,) = read_entity_table(spark, path).select(*COLUMNS).collect()
    assert (row["label"], row["labelled_at"].day, row["tried_at"].day, row["lookups"]) == ("one", 1, 6, 3)


def test_a_failed_request_leaves_its_ids_without_texts(spark):
    body = '{"entities": {"%s": {"labels": {"en": {"value": "found"}}}}}'
    recorded = [("Q1", 200, body % "Q1"), ("Q2", None, None), ("Q3", 429, "slow down"), ("Q4", 200, body[:20]), ("Q5", 503, body % "Q5")]
    requests = spark.createDataFrame(recorded, "ids string, status int, body string")
    responses = fetch_responses(requests, recorded_transport, given=["status", "body"])
    assert [row["qid"] for row in parse_entity_responses(responses).collect()] == ["Q1"]
    ids = spark.createDataFrame([("Q1",), ("Q2",)], "qid string")
    known = spark.createDataFrame([("Q1", "found", ""), ("Q2", None, None), ("Q9", "x", "")], "qid string, label string, desc string")
    assert {tuple(row) for row in lookup_entities(ids, recorded_transport, recordings=known).collect()} == {("Q1", "found", ""), ("Q2", None, None)}
