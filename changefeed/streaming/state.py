"""Stateful streams over the topic: deduplication, running totals and sessions.

State lives in the checkpoint, so each job resumes after a restart with what
it had seen.  Unbounded state (deduplication without expiry) should use the
RocksDB state store provider on a cluster
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changefeed.plans.common import parse_records, with_event_timestamp
from changefeed.streaming import partition_settings, with_settings

# Merges the sessions of each input partition before the shuffle, so a busy
# account sends a few partial sessions to its state partition, not its events.
LOCAL_SESSION_MERGE = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"

DEDUP_COLUMNS = ["meta_id", "id", "wiki", "type", "event_ts", "user"]


def _run(spark, writer, available_now: bool, shuffle_partitions: int | None, path: str | None = None,
         settings: dict[str, str] | None = None) -> StreamingQuery:
    """Start the stream; an available-now run is drained before returning, with its settings scoped to it."""
    settings = partition_settings(shuffle_partitions) | (settings or {})
    if not available_now:
        for key, value in settings.items():
            spark.conf.set(key, value)
        trigger = writer.trigger(processingTime="1 minute")
        return trigger.start(path) if path else trigger.start()

    def drain() -> StreamingQuery:
        trigger = writer.trigger(availableNow=True)
        query = trigger.start(path) if path else trigger.start()
        query.awaitTermination()
        return query

    return with_settings(spark, settings, drain)


def dedup_events(records: DataFrame) -> DataFrame:
    """Pass each change (meta id) on once, however late its copies arrive.

    No watermark: every id seen stays in state, which is what "no expiry"
    requires.  Records without a meta id are dropped.
    """
    events = parse_records(records, []).where(F.col("meta.id").isNotNull())
    return events.select(
        F.col("meta.id").alias("meta_id"), "id", "wiki", "type", F.col("timestamp").alias("event_ts"), "user"
    ).dropDuplicates(["meta_id"])


def run_dedup(records: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True,
              shuffle_partitions: int | None = None) -> StreamingQuery:
    """Append first copies to a Parquet sink (exactly-once with the checkpoint)."""
    writer = dedup_events(records).writeStream.outputMode("append").format("parquet").option(
        "checkpointLocation", checkpoint
    )
    return _run(records.sparkSession, writer, available_now, shuffle_partitions, sink_path)


def wiki_totals(records: DataFrame) -> DataFrame:
    """Running event totals per wiki (NULL wiki, unparseable records included)."""
    return parse_records(records, []).groupBy("wiki").agg(F.count(F.lit(1)).alias("events"))


def run_wiki_totals(records: DataFrame, table_path: str, checkpoint: str, available_now: bool = True,
                    shuffle_partitions: int | None = None) -> StreamingQuery:
    """Complete output mode: after every micro-batch the whole totals table is rewritten."""

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    writer = wiki_totals(records).writeStream.outputMode("complete").foreachBatch(replace).option(
        "checkpointLocation", checkpoint
    )
    return _run(records.sparkSession, writer, available_now, shuffle_partitions)


def user_sessions_stream(records: DataFrame, gap_seconds: int = 1800, delay: str = "10 minutes") -> DataFrame:
    """Sessions per account closed by more than ``gap_seconds`` of inactivity.

    Spark joins session windows that touch, so events exactly ``gap_seconds``
    apart share a session.
    """
    events = with_event_timestamp(parse_records(records, []).where(F.col("user").isNotNull()))
    timed = events.withWatermark("event_timestamp", delay)
    sessions = timed.groupBy("user", F.session_window("event_timestamp", f"{gap_seconds} seconds")).agg(
        F.min("event_timestamp").alias("session_start"),
        F.max("event_timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.collect_set("wiki").alias("wiki_set"),
    )
    return sessions.select("user", "session_start", "session_end", "events",
                           F.size("wiki_set").cast("long").alias("wikis"))


def run_user_sessions(records: DataFrame, sink_path: str, checkpoint: str, gap_seconds: int = 1800,
                      delay: str = "10 minutes", available_now: bool = True,
                      shuffle_partitions: int | None = None) -> StreamingQuery:
    """Append each session once it is closed by the watermark."""
    writer = user_sessions_stream(records, gap_seconds, delay).writeStream.outputMode("append").format(
        "parquet"
    ).option("checkpointLocation", checkpoint)
    return _run(records.sparkSession, writer, available_now, shuffle_partitions, sink_path, {LOCAL_SESSION_MERGE: "true"})
