"""Events whose time is no date, such as one in microseconds, must not fail or distort a job."""

from __future__ import annotations

import json

import pytest

from changefeed.plans import activity, daily_reports, entities, gold, quality, sketches
from changefeed.streaming import state
from oracle import assert_same

#: Made-up times: microseconds, just beyond the first and last valid second, and the limits of a long.
TIMES = [1_772_672_400_000_000, -62_135_596_801, 253_402_300_800, 59, 2**63 - 1, -(2**63), 1_772_672_400]

CASES = [
    (activity.user_sessions, activity.USER_SESSIONS_SQL),
    (activity.activity_spikes, activity.ACTIVITY_SPIKES_SQL),
    (activity.daily_activity_by_wiki, activity.DAILY_ACTIVITY_BY_WIKI_SQL),
    (activity.user_activity_summary, activity.USER_ACTIVITY_SUMMARY_SQL),
    (activity.new_accounts_per_day, activity.NEW_ACCOUNTS_PER_DAY_SQL),
    (activity.contested_pages_daily, activity.CONTESTED_PAGES_DAILY_SQL),
    (activity.net_bytes_by_wiki_daily, activity.NET_BYTES_BY_WIKI_DAILY_SQL),
    (entities.entity_mentions_daily, entities.ENTITY_MENTIONS_DAILY_SQL),
    (quality.ingest_lag_by_hour, quality.INGEST_LAG_BY_HOUR_SQL),
    (quality.stream_late_event_drops, quality.STREAM_LATE_EVENT_DROPS_SQL),
    (gold.tumbling_window_counts, gold.TUMBLING_WINDOW_COUNTS_SQL),
    (gold.report_events_over_time, gold.EVENTS_OVER_TIME_SQL),
]


@pytest.fixture(scope="module")
def odd_times(spark, tmp_path_factory):
    """A topic of two edits at each of the times."""
    folder = str(tmp_path_factory.mktemp("odd-times"))
    values = [
        json.dumps({"timestamp": time, "user": f"u{i % 2}", "wiki": "testwiki", "type": "edit", "title": "T", "title_url": "https://w.org/Q5", "length": {"old": 1, "new": 3}})
        for i in range(2)
        for time in TIMES
    ]
    rows = spark.createDataFrame([(i, value) for i, value in enumerate(values)], "offset long, value string")
    rows.selectExpr(
        "cast(null as binary) as key", "cast(value as binary) as value", "'t' as topic", "0 as partition", "offset",
        "timestamp'2026-03-05 01:00:00' + make_interval(0, 0, 0, 0, offset) as timestamp", "0 as timestampType",
    ).coalesce(1).write.parquet(f"{folder}/parts")
    (part,) = (tmp for tmp in __import__("pathlib").Path(folder, "parts").glob("*.parquet"))
    part.rename(f"{folder}/topic_records.parquet")
    return folder


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_leave_out_invalid_times(spark, odd_times, query, sql):
    assert_same(query(spark, odd_times), odd_times, sql)


def test_lag_quantiles_leave_out_invalid_times(spark, odd_times):
    (row,) = sketches.ingest_lag_quantiles_approx(spark, odd_times).collect()
    assert row["n"] == 4


def test_session_stream_passes_invalid_times(spark, odd_times, scratch):
    records = spark.readStream.schema(spark.read.parquet(f"{odd_times}/topic_records.parquet").schema).parquet(f"{odd_times}/topic_records.parque[t]")
    query = state.run_user_sessions(records, f"{scratch}/sessions", f"{scratch}/checkpoint")
    assert query.exception() is None
