"""Every deterministic job against its DuckDB statement, on regular and odd-row tables."""

from __future__ import annotations

import pytest

from changefeed.plans import activity, capture, daily_reports, entities, gold, lookups, parsing, quality, silver
from oracle import assert_same

CASES = [
    (parsing.parse_change_events, parsing.PARSE_CHANGE_EVENTS_SQL, False),
    (parsing.extract_entity_ids, parsing.EXTRACT_ENTITY_IDS_SQL, False),
    (parsing.schema_from_example, parsing.SCHEMA_FROM_EXAMPLE_SQL, False),
    (parsing.malformed_record_quarantine, parsing.MALFORMED_RECORD_QUARANTINE_SQL, False),
    (entities.distinct_entity_ids, entities.DISTINCT_ENTITY_IDS_SQL, False),
    (entities.batch_profile, entities.BATCH_PROFILE_SQL, False),
    (entities.top_entities_by_events, entities.TOP_ENTITIES_BY_EVENTS_SQL, True),
    (entities.unresolved_entity_ids, entities.UNRESOLVED_ENTITY_IDS_SQL, False),
    (entities.entity_label_coverage, entities.ENTITY_LABEL_COVERAGE_SQL, False),
    (entities.entity_mentions_daily, entities.ENTITY_MENTIONS_DAILY_SQL, False),
    (lookups.parse_entity_responses, lookups.PARSE_ENTITY_RESPONSES_SQL, False),
    (lookups.resolve_entities_latest, lookups.RESOLVE_ENTITIES_LATEST_SQL, False),
    (lookups.lookup_replay_transport, lookups.LOOKUP_REPLAY_TRANSPORT_SQL, False),
    (lookups.label_mismatches, lookups.LABEL_MISMATCHES_SQL, False),
    (lookups.lookup_health_by_hour, lookups.LOOKUP_HEALTH_BY_HOUR_SQL, False),
    (lookups.enrich_events_from_lookups, lookups.ENRICH_EVENTS_FROM_LOOKUPS_SQL, False),
    (lookups.entity_label_history, lookups.ENTITY_LABEL_HISTORY_SQL, False),
    (daily_reports.silver_partitioned_reports, daily_reports.SILVER_PARTITIONED_REPORTS_SQL, False),
    (capture.relay_coverage_gaps, capture.RELAY_COVERAGE_GAPS_SQL, False),
    (capture.read_sse_frames, capture.READ_SSE_FRAMES_SQL, False),
    (capture.keep_message_frames, capture.KEEP_MESSAGE_FRAMES_SQL, False),
    (capture.bound_capture, capture.BOUND_CAPTURE_SQL, False),
    (capture.relay_capture_to_topic, capture.RELAY_CAPTURE_TO_TOPIC_SQL, False),
    (capture.capture_to_top_wikis, capture.CAPTURE_TO_TOP_WIKIS_SQL, True),
    (capture.strip_escaped_newlines, capture.STRIP_ESCAPED_NEWLINES_SQL, False),
    (capture.sse_capture_stats, capture.SSE_CAPTURE_STATS_SQL, False),
    (activity.top_pages_per_wiki, activity.TOP_PAGES_PER_WIKI_SQL, False),
    (activity.user_activity_summary, activity.USER_ACTIVITY_SUMMARY_SQL, False),
    (activity.cross_wiki_users, activity.CROSS_WIKI_USERS_SQL, False),
    (activity.namespace_breakdown, activity.NAMESPACE_BREAKDOWN_SQL, False),
    (activity.log_action_counts, activity.LOG_ACTION_COUNTS_SQL, False),
    (activity.new_pages_per_day, activity.NEW_PAGES_PER_DAY_SQL, False),
    (activity.edit_stats_by_wiki, activity.EDIT_STATS_BY_WIKI_SQL, False),
    (activity.user_sessions, activity.USER_SESSIONS_SQL, False),
    (activity.activity_spikes, activity.ACTIVITY_SPIKES_SQL, False),
    (activity.anonymous_edit_share, activity.ANONYMOUS_EDIT_SHARE_SQL, False),
    (activity.new_accounts_per_day, activity.NEW_ACCOUNTS_PER_DAY_SQL, False),
    (activity.activity_rollup_cube, activity.ACTIVITY_ROLLUP_CUBE_SQL, False),
    (activity.daily_activity_by_wiki, activity.DAILY_ACTIVITY_BY_WIKI_SQL, False),
    (activity.top_wikis_per_day, activity.TOP_WIKIS_PER_DAY_SQL, False),
    (activity.bot_share_by_wiki, activity.BOT_SHARE_BY_WIKI_SQL, False),
    (activity.contested_pages_daily, activity.CONTESTED_PAGES_DAILY_SQL, False),
    (activity.net_bytes_by_wiki_daily, activity.NET_BYTES_BY_WIKI_DAILY_SQL, False),
    (quality.dedup_replayed_events, quality.DEDUP_REPLAYED_EVENTS_SQL, False),
    (quality.replay_report, quality.REPLAY_REPORT_SQL, False),
    (quality.topic_offset_gaps, quality.TOPIC_OFFSET_GAPS_SQL, False),
    (quality.ingest_lag_by_hour, quality.INGEST_LAG_BY_HOUR_SQL, False),
    (quality.stream_late_event_drops, quality.STREAM_LATE_EVENT_DROPS_SQL, False),
]


@pytest.mark.parametrize("query, sql, ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf_mid, query, sql, ordered):
    assert_same(query(spark, sf_mid), sf_mid, sql, ordered)


@pytest.mark.parametrize("query, sql, ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_on_odd_rows(spark, odd_dir, query, sql, ordered):
    assert_same(query(spark, odd_dir), odd_dir, sql, ordered)


def test_silver_batch_matches_duckdb(spark, sf_mid, scratch):
    path = gold.write_silver_batch(spark, sf_mid, scratch + "/silver")
    df = spark.read.parquet(path).select(*silver.SILVER_COLUMNS)
    assert_same(df, sf_mid, silver.SILVER_SQL)
