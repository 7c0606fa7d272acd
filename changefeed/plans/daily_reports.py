"""The three activity reports for each event day, from silver partitioned by day.

A report for chosen days reads those days' partitions only.  Windows are counted
within a day: one that spans midnight appears under both days, each time with
that day's events, so other days never change a day's rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from changefeed.operators.ranking import top_k_per_group
from changefeed.operators.windows import GOLD_COLUMNS, GOLD_DDL, GOLD_KEYS, flatten_windows, window_counts, with_bot_flag, with_event_time
from changefeed.plans.common import PARSED_EVENTS_SQL, SILVER_SCHEMA, topic_records, utc_session, with_event_day
from changefeed.plans.silver import build_silver, label_dimension
from changefeed.sources.tables import overwrite_partitions, scan_table, shared_dir, write_gold

REPORT_COLUMNS = ["event_day", "report", "window_start_timestamp", "wiki", "is_bot", "total"]


def write_daily_silver(silver: DataFrame, path: str) -> None:
    """Store silver by ``event_day``, the UTC date of event time (NULL without one).

    Only the days present in ``silver`` are replaced.  Rows are gathered by day
    before the write, and large days are split over several files.
    """
    overwrite_partitions(with_event_day(silver).hint("rebalance", "event_day"), path, ["event_day"])


def read_daily_silver(spark: SparkSession, path: str, days: list[dt.date] | None = None) -> DataFrame:
    """Silver rows with an event day, of the given days or of all."""
    utc_session(spark)
    silver = scan_table(spark, path, StructType([*SILVER_SCHEMA.fields, StructField("event_day", DateType())]))
    return silver.where(F.col("event_day").isin(days) if days is not None else F.col("event_day").isNotNull())


def daily_gold(silver: DataFrame) -> DataFrame:
    """Sliding-window counts of each event day's own events."""
    keys = ["event_day", *GOLD_KEYS]
    events = with_bot_flag(with_event_time(silver)).select("event_timestamp", *keys)
    return flatten_windows(window_counts(events, keys=keys), keys).select("event_day", *GOLD_COLUMNS)


def daily_reports(gold: DataFrame, k: int = 10) -> DataFrame:
    """Activity over time, the ``k`` busiest wikis and bot versus human traffic, per event day.

    Columns that a report does not group by are NULL.  Ties between wikis go to
    the smaller name, NULL last.
    """
    total = F.sum("event_count").alias("total")
    wikis = gold.groupBy("event_day", "wiki").agg(total)
    order = [F.col("total").desc(), F.col("wiki").asc_nulls_last()]
    reports = {
        "events_over_time": gold.groupBy("event_day", "window_start_timestamp").agg(total),
        "top_wikis": top_k_per_group(wikis, ["event_day"], order, k).drop("rank"),
        "bot_vs_human": gold.groupBy("event_day", "is_bot").agg(total),
    }
    named = [rows.withColumn("report", F.lit(name)) for name, rows in reports.items()]
    return named[0].unionByName(named[1], True).unionByName(named[2], True).select(*REPORT_COLUMNS)


def silver_partitioned_reports(spark: SparkSession, tables_dir: str, days: list[dt.date] | None = None) -> DataFrame:
    """Write silver by event day, then report on the given days (default: all) from stored gold."""
    path, gold_path = shared_dir(spark, "daily-silver"), shared_dir(spark, "daily-gold")
    write_daily_silver(build_silver(topic_records(spark, tables_dir), label_dimension(spark, tables_dir)), path)
    write_gold(daily_gold(read_daily_silver(spark, path, days)), gold_path)
    return daily_reports(scan_table(spark, gold_path, "event_day DATE, " + GOLD_DDL))


# DuckDB statement of the reports for all days.
SILVER_PARTITIONED_REPORTS_SQL = "WITH " + PARSED_EVENTS_SQL + """,
windows AS (
  SELECT event_ts::DATE AS event_day, make_timestamp(("timestamp" // 120 - i) * 120000000) AS start_at,
         wiki, COALESCE(bot, false) AS is_bot
  FROM timed, (VALUES (0), (1), (2)) AS t(i) WHERE "timestamp" < ("timestamp" // 120 - i) * 120 + 300
),
wikis AS (
  SELECT event_day, wiki, count(*) AS total,
         row_number() OVER (PARTITION BY event_day ORDER BY count(*) DESC, wiki ASC NULLS LAST) AS place
  FROM windows GROUP BY event_day, wiki
)
SELECT event_day, 'events_over_time' AS report, start_at AS window_start_timestamp, NULL AS wiki, NULL AS is_bot,
       count(*)::BIGINT AS total FROM windows GROUP BY event_day, start_at
UNION ALL SELECT event_day, 'top_wikis', NULL, wiki, NULL, total FROM wikis WHERE place <= 10
UNION ALL SELECT event_day, 'bot_vs_human', NULL, NULL, is_bot, count(*) FROM windows GROUP BY event_day, is_bot"""
