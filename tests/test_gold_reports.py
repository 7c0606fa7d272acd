"""Gold window counts and reports against DuckDB over the same tables."""

from __future__ import annotations

import pytest

from changefeed.plans import gold
from oracle import assert_same


@pytest.mark.parametrize(
    "query, sql, ordered",
    [
        (gold.silver_to_gold, gold.GOLD_SQL, False),
        (gold.report_events_over_time, gold.EVENTS_OVER_TIME_SQL, True),
        (gold.report_top_wikis, gold.TOP_WIKIS_SQL, True),
        (gold.report_bot_vs_human, gold.BOT_VS_HUMAN_SQL, False),
        (gold.bot_share_over_time, gold.BOT_SHARE_OVER_TIME_SQL, False),
        (gold.busiest_windows, gold.BUSIEST_WINDOWS_SQL, True),
        (gold.tumbling_window_counts, gold.TUMBLING_WINDOW_COUNTS_SQL, False),
    ],
)
def test_reports_match_duckdb(spark, sf_mid, query, sql, ordered):
    assert_same(query(spark, sf_mid), sf_mid, sql, ordered)


def test_reports_on_odd_rows(spark, odd_dir):
    assert_same(gold.silver_to_gold(spark, odd_dir), odd_dir, gold.GOLD_SQL)
    assert_same(gold.report_top_wikis(spark, odd_dir), odd_dir, gold.TOP_WIKIS_SQL, ordered=True)


def test_window_edges(spark):
    """Epoch 0 and 59 fall in three windows, 60 and 119 in two, 300 starts at 120."""
    from changefeed.operators.windows import gold_from_events

    df = spark.createDataFrame(
        [(0, "w", None, "edit"), (59, "w", True, "edit"), (60, "w", False, "edit"), (119, "w", None, "edit"),
         (300, "x", None, "new"), (None, "w", None, "edit")],
        "timestamp long, wiki string, bot boolean, type string",
    )
    rows = gold_from_events(df).collect()
    starts = {}
    for r in rows:
        key = int(r.window_start_timestamp.timestamp()) if r.window_start_timestamp.tzinfo else None
        starts.setdefault((r.wiki, r.is_bot), []).append(r)
    total = sum(r.event_count for r in rows)
    assert total == 3 + 3 + 2 + 2 + 2
    x_rows = sorted(r.window_start_timestamp for r in rows if r.wiki == "x")
    assert [t.minute for t in x_rows] == [2, 4]


def test_sliding_sum_law(spark, sf_small):
    """Gold's total equals the sum over events of their window count."""
    from changefeed.plans.common import timed_events
    from pyspark.sql import functions as F

    events = timed_events(spark, sf_small, [])
    per_event = events.select(F.when(F.col("timestamp") % 120 < 60, 3).otherwise(2).alias("n")).agg(F.sum("n")).first()[0]
    total = gold.topic_gold(spark, sf_small).agg(F.sum("event_count")).first()[0]
    assert per_event == total


def test_reports_from_stored_gold(spark, sf_mid, scratch):
    stored = gold.silver_to_gold(spark, sf_mid)
    for job in (gold.report_top_wikis, gold.report_events_over_time, gold.report_bot_vs_human,
                gold.bot_share_over_time, gold.busiest_windows):
        direct = sorted(map(tuple, job(spark, sf_mid).collect()), key=repr)
        from_table = sorted(map(tuple, job(spark, None, gold=stored).collect()), key=repr)
        assert direct == from_table
