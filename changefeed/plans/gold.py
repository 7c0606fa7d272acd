"""Gold window counts and the three activity reports built on them.

Report jobs take an optional ``gold`` DataFrame (the stored gold table, e.g.
from ``gold_job``); without one they compute gold from the topic first.

Reports read gold, never silver: gold is already aggregated per window and
key, so each report is a small second aggregation.  Because sliding windows
overlap, report totals count every event two or three times (about 2.5 on
average); ``tumbling_window_counts`` gives true totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.operators.windows import GOLD_COLUMNS, GOLD_DDL, GOLD_FIELDS, gold_from_events
from changefeed.plans.common import PARSED_EVENTS_SQL, parse_records, silver_events, topic_records
from changefeed.plans.silver import build_silver, label_dimension
from changefeed.sources.tables import scan_table, shared_dir, write_gold


def events_over_time(gold: DataFrame) -> DataFrame:
    """Summed counts per window start, newest first (``total_edits`` counts every type)."""
    return (
        gold.groupBy("window_start_timestamp")
        .agg(F.sum("event_count").alias("total_edits"))
        .orderBy(F.col("window_start_timestamp").desc())
    )


def top_wikis(gold: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` wikis with the largest summed counts; ties by wiki, NULL last."""
    return (
        gold.groupBy("wiki")
        .agg(F.sum("event_count").alias("total_edits"))
        .orderBy(F.col("total_edits").desc(), F.col("wiki").asc_nulls_last())
        .limit(k)
    )


def bot_vs_human(gold: DataFrame) -> DataFrame:
    """Summed counts for bot and for human traffic."""
    return gold.groupBy("is_bot").agg(F.sum("event_count").alias("total"))


def bot_share(gold: DataFrame) -> DataFrame:
    """Bot and human totals per window start, with the bot share."""
    return (
        gold.groupBy("window_start_timestamp")
        .agg(
            F.sum(F.when(F.col("is_bot"), F.col("event_count")).otherwise(0)).alias("bot_total"),
            F.sum(F.when(~F.col("is_bot"), F.col("event_count")).otherwise(0)).alias("human_total"),
        )
        .withColumn("bot_share", F.col("bot_total") / (F.col("bot_total") + F.col("human_total")))
    )


def busiest(gold: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` windows with the most events overall; ties by earlier start."""
    return (
        gold.groupBy("window_start_timestamp", "window_end_timestamp")
        .agg(F.sum("event_count").alias("total"))
        .orderBy(F.col("total").desc(), F.col("window_start_timestamp").asc())
        .limit(k)
    )


def topic_gold(spark: SparkSession, tables_dir: str, size: str = "5 minutes", slide: str = "2 minutes") -> DataFrame:
    """Gold computed straight from the topic (labels never change a count)."""
    events = parse_records(topic_records(spark, tables_dir), [], GOLD_FIELDS)
    return gold_from_events(events, size, slide)


def write_silver_batch(spark: SparkSession, tables_dir: str, silver_path: str) -> str:
    """Build silver from the whole topic as one batch and store it."""
    silver = build_silver(topic_records(spark, tables_dir), label_dimension(spark, tables_dir))
    silver.write.mode("overwrite").parquet(silver_path)
    return silver_path


def gold_job(spark: SparkSession, silver_table: str, gold_table: str, mode: str = "overwrite",
             size: str = "5 minutes", slide: str = "2 minutes") -> DataFrame:
    """Read silver as a batch, count windows and store gold (replaced unless ``mode="append"``).

    Both tables are catalog tables, or folders when given as paths.
    """
    gold = gold_from_events(silver_events(spark, silver_table), size, slide)
    write_gold(gold, gold_table, mode)
    return scan_table(spark, gold_table, GOLD_DDL)


def silver_to_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver from the topic and label snapshot, then gold written and read back."""
    silver_path = write_silver_batch(spark, tables_dir, shared_dir(spark, "silver"))
    return gold_job(spark, silver_path, shared_dir(spark, "gold")).select(*GOLD_COLUMNS)


def report_events_over_time(spark: SparkSession, tables_dir: str | None, gold: DataFrame | None = None) -> DataFrame:
    """Activity-over-time chart data from gold."""
    return events_over_time(gold if gold is not None else topic_gold(spark, tables_dir))


def report_top_wikis(spark: SparkSession, tables_dir: str | None, gold: DataFrame | None = None) -> DataFrame:
    """The ten busiest wikis by summed gold counts."""
    return top_wikis(gold if gold is not None else topic_gold(spark, tables_dir))


def report_bot_vs_human(spark: SparkSession, tables_dir: str | None, gold: DataFrame | None = None) -> DataFrame:
    """Bot versus human totals from gold."""
    return bot_vs_human(gold if gold is not None else topic_gold(spark, tables_dir))


def bot_share_over_time(spark: SparkSession, tables_dir: str | None, gold: DataFrame | None = None) -> DataFrame:
    """Bot share per sliding window start."""
    return bot_share(gold if gold is not None else topic_gold(spark, tables_dir))


def busiest_windows(spark: SparkSession, tables_dir: str | None, gold: DataFrame | None = None) -> DataFrame:
    """The ten sliding windows with the most events."""
    return busiest(gold if gold is not None else topic_gold(spark, tables_dir))


def tumbling_window_counts(spark: SparkSession, tables_dir: str, size: str = "5 minutes") -> DataFrame:
    """Non-overlapping window counts: every event in exactly one window (true totals)."""
    return topic_gold(spark, tables_dir, size, size)


# DuckDB statement of the gold table: each event's two or three sliding windows.


_GOLD_CTE = PARSED_EVENTS_SQL + """,
win AS (
  SELECT ("timestamp" // 120 - i) * 120 AS s, wiki, COALESCE(bot, false) AS is_bot, "type"
  FROM timed, (VALUES (0), (1), (2)) AS t(i)
  WHERE "timestamp" < ("timestamp" // 120 - i) * 120 + 300
),
gold AS (
  SELECT make_timestamp(s * 1000000) AS window_start_timestamp,
         make_timestamp((s + 300) * 1000000) AS window_end_timestamp,
         wiki, is_bot, "type", count(*)::BIGINT AS event_count
  FROM win GROUP BY ALL
)"""

GOLD_SQL = "WITH " + _GOLD_CTE + "\nSELECT * FROM gold"

EVENTS_OVER_TIME_SQL = "WITH " + _GOLD_CTE + """
SELECT window_start_timestamp, sum(event_count)::BIGINT AS total_edits
FROM gold GROUP BY 1 ORDER BY 1 DESC"""

TOP_WIKIS_SQL = "WITH " + _GOLD_CTE + """
SELECT wiki, sum(event_count)::BIGINT AS total_edits
FROM gold GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 10"""

BOT_VS_HUMAN_SQL = "WITH " + _GOLD_CTE + """
SELECT is_bot, sum(event_count)::BIGINT AS total FROM gold GROUP BY 1"""

BOT_SHARE_OVER_TIME_SQL = "WITH " + _GOLD_CTE + """
SELECT window_start_timestamp,
       sum(CASE WHEN is_bot THEN event_count ELSE 0 END)::BIGINT AS bot_total,
       sum(CASE WHEN NOT is_bot THEN event_count ELSE 0 END)::BIGINT AS human_total,
       sum(CASE WHEN is_bot THEN event_count ELSE 0 END) / sum(event_count) AS bot_share
FROM gold GROUP BY 1"""

BUSIEST_WINDOWS_SQL = "WITH " + _GOLD_CTE + """
SELECT window_start_timestamp, window_end_timestamp, sum(event_count)::BIGINT AS total
FROM gold GROUP BY 1, 2 ORDER BY 3 DESC, 1 ASC LIMIT 10"""

TUMBLING_WINDOW_COUNTS_SQL = "WITH " + PARSED_EVENTS_SQL + """
SELECT make_timestamp(("timestamp" // 300) * 300 * 1000000) AS window_start_timestamp,
       make_timestamp((("timestamp" // 300) * 300 + 300) * 1000000) AS window_end_timestamp,
       wiki, COALESCE(bot, false) AS is_bot, "type", count(*)::BIGINT AS event_count
FROM timed GROUP BY ALL"""
