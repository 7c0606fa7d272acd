"""Feed-quality jobs: replays, repeats, offset gaps and ingest lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changefeed.functions.events import parsed_event, valid_seconds
from changefeed.plans.common import PARSED_EVENTS_SQL, timed_events, topic_events, topic_records
from changefeed.sources.tables import checkpoint_root


def lag_seconds():
    """Broker time minus event time, in fractional seconds."""
    return (F.unix_micros("broker_ts") - F.col("timestamp") * F.lit(1_000_000)) / F.lit(1_000_000.0)


def dedup_replayed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per change (meta id): the earliest copy and how many copies exist.

    ``min`` over a struct picks the earliest copy with partial aggregation, so
    a change resent thousands of times is reduced before the shuffle.
    """
    events = topic_events(spark, tables_dir).where(F.col("meta.id").isNotNull())
    first = F.min(F.struct(
        "broker_ts", "partition", "offset", "id", "wiki", "type", F.col("timestamp").alias("event_ts")
    ))
    grouped = events.groupBy(F.col("meta.id").alias("meta_id")).agg(
        first.alias("f"), F.count(F.lit(1)).alias("copies")
    )
    return grouped.select(
        "meta_id", "f.partition", "f.offset", "f.broker_ts", "f.id", "f.wiki", "f.type", "f.event_ts", "copies"
    )


def replay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per broker day: records, exact repeats, replays of an earlier change, rows without a change id.

    Rows equal in (topic, partition, offset) are copies, so repeats are
    counted per record key (all but one row).  Among distinct rows, every row carrying a
    change id is a replay except the earliest of its id, so replays per day
    are rows with an id that day minus first copies that day.  Both sides are
    grouped aggregates; no row is joined back on its id, so a change resent
    millions of times never lands in one task.
    """
    records = topic_records(spark, tables_dir)
    # A record is named by (topic, partition, offset): rows equal there are
    # copies of each other, so repeats are found on those keys alone, with the
    # change id parsed before the shuffle instead of shipping whole payloads.
    with_id = records.select(
        "topic", "partition", "offset", "timestamp",
        parsed_event(F.col("value").cast("string")).getField("meta").getField("id").alias("meta_id"),
    )
    parsed = with_id.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("n"), F.first("timestamp").alias("timestamp"), F.first("meta_id").alias("meta_id")
    ).withColumn("day", F.to_date("timestamp"))
    checkpoint_root(spark)
    parsed = parsed.checkpoint(eager=True)
    per_day = parsed.groupBy("day").agg(
        F.sum("n").alias("records"),
        F.sum(F.col("n") - 1).alias("repeated_rows"),
        F.count("meta_id").alias("with_id"),
        F.count(F.when(F.col("meta_id").isNull(), 1)).alias("no_meta_id"),
    )
    firsts = (
        parsed.where(F.col("meta_id").isNotNull())
        .groupBy("meta_id").agg(F.min(F.struct("timestamp", "partition", "offset")).alias("first"))
        .groupBy(F.to_date("first.timestamp").alias("day")).agg(F.count(F.lit(1)).alias("firsts"))
    )
    return per_day.join(firsts, "day", "left").select(
        "day", "records", "repeated_rows",
        (F.col("with_id") - F.coalesce(F.col("firsts"), F.lit(0))).alias("replays"),
        "no_meta_id",
    )


def topic_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: offset range, missing offsets and repeated rows."""
    records = topic_records(spark, tables_dir)
    stats = records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("offset").alias("distinct_offsets"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )
    return stats.withColumn(
        "missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")
    ).withColumn("repeated", F.col("records") - F.col("distinct_offsets"))


def ingest_lag_by_hour(spark: SparkSession, tables_dir: str, watermark_seconds: int = 600) -> DataFrame:
    """Per event hour: how late records reach the topic and how many miss a watermark."""
    events = timed_events(spark, tables_dir).withColumn("lag", lag_seconds())
    return events.groupBy(F.date_trunc("hour", "event_timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("lag").alias("mean_lag_s"),
        F.max("lag").alias("max_lag_s"),
        F.count(F.when(F.col("lag") > watermark_seconds, 1)).alias("late_10m"),
        F.count(F.when(F.col("lag") < 0, 1)).alias("early"),
    )


def stream_late_event_drops(spark: SparkSession, tables_dir: str, delay_seconds: int = 600,
                            slide_seconds: int = 120, size_seconds: int = 300) -> DataFrame:
    """Per hourly micro-batch: records, watermark in force, and events dropped from every window.

    The watermark of a batch is the largest event time of all earlier batches
    minus the delay. An event is dropped when even its last window (the one
    starting at the latest slide boundary at or before it) ends at or before
    the watermark. Events are first counted per batch and last window; the
    rest works on those counts, and the ordered window has one row per batch.
    """
    last_end = F.floor(F.col("timestamp") / slide_seconds) * slide_seconds + size_seconds
    slots = (
        topic_events(spark, tables_dir, ["timestamp"])
        .withColumn("timestamp", valid_seconds(F.col("timestamp")))
        .groupBy(F.date_trunc("hour", "broker_ts").alias("batch_start"), last_end.alias("last_end"))
        .agg(F.count(F.lit(1)).alias("n"), F.max("timestamp").alias("max_time"))
    )
    batches = slots.groupBy("batch_start").agg(
        F.sum("n").alias("records"), F.max("max_time").alias("max_time"), F.collect_list(F.struct("last_end", "n")).alias("slots")
    )
    earlier = Window.orderBy("batch_start").rowsBetween(Window.unboundedPreceding, -1)
    marked = batches.withColumn("wm_seconds", F.max("max_time").over(earlier) - F.lit(delay_seconds))
    late = F.filter("slots", lambda slot: slot["last_end"] <= F.col("wm_seconds"))
    return marked.select(
        "batch_start",
        "records",
        F.timestamp_seconds("wm_seconds").alias("watermark"),
        F.aggregate(late, F.lit(0).cast("long"), lambda total, slot: total + slot["n"]).alias("dropped"),
    )


# DuckDB statements of what the jobs above return.
_W = "WITH " + PARSED_EVENTS_SQL

DEDUP_REPLAYED_EVENTS_SQL = _W + """,
m AS (SELECT struct_extract(meta, 'id') AS meta_id, "partition", "offset", broker_ts, id, wiki, "type",
             "timestamp" AS event_ts,
             count(*) OVER (PARTITION BY struct_extract(meta, 'id')) AS copies,
             row_number() OVER (PARTITION BY struct_extract(meta, 'id') ORDER BY broker_ts, "partition", "offset") AS rn
      FROM events WHERE struct_extract(meta, 'id') IS NOT NULL)
SELECT meta_id, "partition", "offset", broker_ts, id, wiki, "type", event_ts, copies::BIGINT AS copies
FROM m WHERE rn = 1"""

REPLAY_REPORT_SQL = _W + """,
d AS (SELECT "key", "value", topic, "partition", "offset", "timestamp", "timestampType", count(*) AS n
      FROM topic_records GROUP BY ALL),
p AS (SELECT d.*, e.meta_id FROM d
      LEFT JOIN (SELECT DISTINCT "partition", "offset", payload, struct_extract(meta, 'id') AS meta_id FROM events) e
        ON e."partition" = d."partition" AND e."offset" = d."offset"
       AND e.payload IS NOT DISTINCT FROM TRY(decode(d."value"))),
r AS (SELECT *, CASE WHEN meta_id IS NULL THEN NULL ELSE
                     row_number() OVER (PARTITION BY meta_id ORDER BY "timestamp", "partition", "offset") END AS rn
      FROM p)
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, sum(n)::BIGINT AS records,
       sum(n - 1)::BIGINT AS repeated_rows,
       count(*) FILTER (WHERE meta_id IS NOT NULL AND rn > 1)::BIGINT AS replays,
       count(*) FILTER (WHERE meta_id IS NULL)::BIGINT AS no_meta_id
FROM r GROUP BY 1"""

TOPIC_OFFSET_GAPS_SQL = """
SELECT topic, "partition", count(*)::BIGINT AS records, count(DISTINCT "offset")::BIGINT AS distinct_offsets,
       min("offset") AS min_offset, max("offset") AS max_offset,
       (max("offset") - min("offset") + 1 - count(DISTINCT "offset"))::BIGINT AS missing,
       (count(*) - count(DISTINCT "offset"))::BIGINT AS repeated
FROM topic_records GROUP BY ALL"""

INGEST_LAG_BY_HOUR_SQL = _W + """,
l AS (SELECT event_ts, (epoch_us(broker_ts) - "timestamp" * 1000000) / 1000000.0 AS lag FROM timed)
SELECT date_trunc('hour', event_ts) AS hour, count(*)::BIGINT AS records, avg(lag) AS mean_lag_s,
       max(lag)::DOUBLE AS max_lag_s, count(*) FILTER (WHERE lag > 600)::BIGINT AS late_10m,
       count(*) FILTER (WHERE lag < 0)::BIGINT AS early
FROM l GROUP BY 1"""

STREAM_LATE_EVENT_DROPS_SQL = _W + """,
b AS (SELECT date_trunc('hour', broker_ts) AS batch_start, count(*)::BIGINT AS records,
             max("timestamp") FILTER (WHERE event_ts IS NOT NULL) AS mx
      FROM events GROUP BY 1),
w AS (SELECT *, max(mx) OVER (ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600 AS wm
      FROM b),
d AS (SELECT date_trunc('hour', e.broker_ts) AS batch_start, count(*) AS dropped
      FROM timed e JOIN w ON w.batch_start = date_trunc('hour', e.broker_ts)
      WHERE w.wm IS NOT NULL AND ("timestamp" // 120) * 120 + 300 <= w.wm GROUP BY 1)
SELECT w.batch_start, w.records, make_timestamp(w.wm * 1000000) AS watermark,
       COALESCE(d.dropped, 0)::BIGINT AS dropped
FROM w LEFT JOIN d USING (batch_start)"""
