"""Jobs about the entities that events mention and the label snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.operators.enrich import distinct_entity_ids as count_ids
from changefeed.operators.enrich import with_entity_id
from changefeed.plans.common import PARSED_EVENTS_SQL, parse_records, topic_records, utc_session, with_event_timestamp
from changefeed.sources.tables import read_table


def _records_with_ids(spark: SparkSession, tables_dir: str, keep: list[str]) -> DataFrame:
    records = topic_records(spark, tables_dir).withColumnRenamed("timestamp", "broker_ts")
    return with_entity_id(parse_records(records, keep, ["title_url", "timestamp"]))


def _has_id(df: DataFrame) -> DataFrame:
    return df.where(F.col("qid").isNotNull() & (F.col("qid") != ""))


def distinct_entity_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct mentioned id once, with how many records carry it."""
    return count_ids(_records_with_ids(spark, tables_dir, []))


def batch_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hourly micro-batch of broker time: rows, distinct ids, and whether a lookup is needed."""
    events = _records_with_ids(spark, tables_dir, ["broker_ts"])
    return (
        events.groupBy(F.date_trunc("hour", "broker_ts").alias("batch_start"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct(F.nullif(F.col("qid"), F.lit(""))).alias("distinct_ids"),
        )
        .withColumn("has_ids", F.col("distinct_ids") > 0)
    )


def english_labels(spark: SparkSession, tables_dir: str, language: str = "en") -> DataFrame:
    """Snapshot rows in one language: ``qid, label, description``."""
    labels = read_table(spark, tables_dir, "entity_labels")
    return labels.where(F.col("lang") == language).select("qid", "label", "description")


def top_entities_by_events(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most mentioned entities with their English label.

    Counting happens before the join, so only ``k`` rows meet the snapshot.
    """
    top = (
        count_ids(_records_with_ids(spark, tables_dir, []))
        .orderBy(F.col("events").desc(), F.col("qid").asc())
        .limit(k)
    )
    labels = english_labels(spark, tables_dir).select("qid", "label")
    return top.join(labels, "qid", "left").select("qid", "label", "events").orderBy(
        F.col("events").desc(), F.col("qid").asc()
    )


def unresolved_entity_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentioned ids with no snapshot row in any language: the lookup backlog."""
    mentions = _has_id(_records_with_ids(spark, tables_dir, ["broker_ts"])).groupBy("qid").agg(
        F.count(F.lit(1)).alias("events"), F.min("broker_ts").alias("first_seen")
    )
    known = read_table(spark, tables_dir, "entity_labels").select("qid")
    return mentions.join(known, "qid", "left_anti")


_TRIM_WS = r"(?U)^\s+|\s+$"


def entity_label_coverage(spark: SparkSession, tables_dir: str, language: str = "en") -> DataFrame:
    """Per snapshot language: entities, usable labels and descriptions.

    One extra row with a NULL language counts entities that lack a
    ``language`` row.
    """
    utc_session(spark)
    labels = read_table(spark, tables_dir, "entity_labels")
    per_lang = labels.groupBy("lang").agg(
        F.count(F.lit(1)).alias("entities"),
        F.count(F.when(F.regexp_replace("label", _TRIM_WS, "") != "", 1)).alias("with_label"),
        F.count("description").alias("with_description"),
    )
    lacking = (
        labels.groupBy("qid")
        .agg(F.max((F.col("lang") == language).cast("int")).alias("has"))
        .agg(F.count(F.when(F.col("has") == 0, 1)).alias("entities"))
        .select(F.lit(None).cast("string").alias("lang"), "entities",
                F.lit(0).cast("long").alias("with_label"), F.lit(0).cast("long").alias("with_description"))
    )
    return per_lang.unionByName(lacking)


def entity_mentions_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mention counts per entity (UTC day of event time)."""
    events = with_event_timestamp(_has_id(_records_with_ids(spark, tables_dir, [])))
    return events.groupBy(F.to_date("event_timestamp").alias("day"), "qid").agg(F.count(F.lit(1)).alias("events"))


_IDS_CTE = PARSED_EVENTS_SQL + """,
ided AS (SELECT * FROM events WHERE qid IS NOT NULL AND qid <> '')"""

# DuckDB statements of what the jobs above return.
DISTINCT_ENTITY_IDS_SQL = "WITH " + _IDS_CTE + """
SELECT qid, count(*)::BIGINT AS events FROM ided GROUP BY qid"""

BATCH_PROFILE_SQL = "WITH " + PARSED_EVENTS_SQL + """
SELECT date_trunc('hour', broker_ts) AS batch_start, count(*)::BIGINT AS records,
       count(DISTINCT NULLIF(qid, ''))::BIGINT AS distinct_ids,
       count(DISTINCT NULLIF(qid, '')) > 0 AS has_ids
FROM events GROUP BY 1"""

TOP_ENTITIES_BY_EVENTS_SQL = "WITH " + _IDS_CTE + """,
top AS (SELECT qid, count(*)::BIGINT AS events FROM ided GROUP BY qid ORDER BY events DESC, qid LIMIT 10)
SELECT top.qid, l.label, top.events FROM top
LEFT JOIN (SELECT DISTINCT qid, label FROM entity_labels WHERE lang = 'en') l ON l.qid = top.qid
ORDER BY top.events DESC, top.qid"""

UNRESOLVED_ENTITY_IDS_SQL = "WITH " + _IDS_CTE + """
SELECT qid, count(*)::BIGINT AS events, min(broker_ts) AS first_seen FROM ided
WHERE qid NOT IN (SELECT qid FROM entity_labels) GROUP BY qid"""

ENTITY_MENTIONS_DAILY_SQL = "WITH " + _IDS_CTE + """
SELECT CAST(event_ts AS DATE) AS day, qid, count(*)::BIGINT AS events
FROM ided WHERE event_ts IS NOT NULL GROUP BY 1, 2"""

ENTITY_LABEL_COVERAGE_SQL = """
SELECT lang, count(*)::BIGINT AS entities,
       count(*) FILTER (WHERE regexp_replace(label, '^\\s+|\\s+$', '', 'g') <> '')::BIGINT AS with_label,
       count(description)::BIGINT AS with_description
FROM entity_labels GROUP BY lang
UNION ALL
SELECT NULL, count(*)::BIGINT, 0::BIGINT, 0::BIGINT
FROM (SELECT qid FROM entity_labels GROUP BY qid HAVING count(*) FILTER (WHERE lang = 'en') = 0)"""
