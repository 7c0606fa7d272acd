"""Scheduled runs over named tables, and captures relayed into silver."""

from __future__ import annotations

import json
import uuid

from changefeed.plans.relay import RELAY_CAPTURES_TO_SILVER_SQL, relay_captures_to_silver
from changefeed.sources.tables import ensure_namespace
from changefeed.streaming import scheduled
from changefeed.streaming.ingest import write_batches
from changefeed.plans.silver import build_silver
from oracle import assert_same

MIDNIGHT = 1_772_755_200  # 2026-03-06 00:00 UTC


def _silver(spark, times, batch):
    """Made-up edits at the given seconds, as silver rows of one batch."""
    rows = [(json.dumps({"timestamp": t, "wiki": "w", "type": "edit"}), batch) for t in times]
    records = spark.createDataFrame(rows, "text string, batch_id long").selectExpr("cast(null as binary) as key", "cast(text as binary) as value", "batch_id")
    return build_silver(records, spark.createDataFrame([], "qid string, label string, desc string"), ["batch_id"])


def _counts(spark, gold):
    return {row["window_start_timestamp"].timestamp(): row["event_count"] for row in spark.table(gold).collect()}


def test_gold_follows_new_batches_only(spark, scratch):
    namespace = f"refresh_{uuid.uuid4().hex[:8]}"
    ensure_namespace(spark, namespace, select=False, location=f"{scratch}/tables")
    silver, gold = f"{namespace}.silver", f"{namespace}.gold"
    write_batches(_silver(spark, [MIDNIGHT - 90_000, MIDNIGHT - 60], 0), silver, "s")
    assert len(scheduled.refresh_gold(spark, silver, gold)) == 2
    assert scheduled.refresh_gold(spark, silver, gold) == []

    # An event just after midnight also counts in the last windows of the day before.
    write_batches(_silver(spark, [MIDNIGHT + 30], 1), silver, "s")
    days = scheduled.refresh_gold(spark, silver, gold)
    assert [str(day) for day in days] == ["2026-03-05", "2026-03-06"]
    counts = _counts(spark, gold)
    assert counts[MIDNIGHT - 120] == 2 and counts[MIDNIGHT] == 1 and sum(counts.values()) == 3 + 2 + 3

    # A crash before the batch was marked as done: counting it again changes nothing.
    spark.sql(f"DROP TABLE {gold}_batches")
    scheduled.refresh_gold(spark, silver, gold)
    assert _counts(spark, gold) == counts


def test_relayed_silver_matches_duckdb(spark, sf_small):
    assert_same(relay_captures_to_silver(spark, sf_small), sf_small, RELAY_CAPTURES_TO_SILVER_SQL)
