"""Analytics over stored silver equal those over the topic, and read only what they need."""

from __future__ import annotations

import uuid

import pytest

from changefeed.plans import activity, gold
from changefeed.plans.common import silver_events


@pytest.fixture(scope="module")
def silver_path(spark, sf_mid, tmp_path_factory):
    return gold.write_silver_batch(spark, sf_mid, str(tmp_path_factory.mktemp("silver") / "silver"))


@pytest.mark.parametrize("job", [
    activity.user_activity_summary, activity.top_pages_per_wiki, activity.activity_spikes,
    activity.namespace_breakdown, activity.bot_share_by_wiki, activity.user_sessions,
])
def test_same_answer_from_silver(spark, sf_mid, silver_path, job):
    from_topic = sorted(map(tuple, job(spark, sf_mid).collect()), key=repr)
    from_silver = sorted(map(tuple, job(spark, None, events=silver_events(spark, silver_path)).collect()), key=repr)
    assert from_topic == from_silver


def test_silver_scan_is_pruned(spark, silver_path):
    df = activity.namespace_breakdown(spark, None, events=silver_events(spark, silver_path))
    plan = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("comment" not in line and "title_url" not in line for line in schemas)
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp,-62135596800)" in plan


def test_topic_scan_reads_only_the_payload(spark, sf_mid):
    df = gold.report_top_wikis(spark, sf_mid)
    plan = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "ReadSchema: struct<value:binary>" in plan
    assert "BroadcastExchange" not in plan


def test_reports_read_gold_by_table_name(spark, sf_mid, silver_path):
    table = f"gold_{uuid.uuid4().hex[:8]}"
    try:
        stored = gold.gold_job(spark, silver_path, table)
        assert gold.report_top_wikis(spark, None, gold=stored).collect() == gold.report_top_wikis(spark, sf_mid).collect()
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
