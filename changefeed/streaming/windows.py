"""Sliding-window counts as a watermarked stream (incremental gold).

Lateness is judged per window: a late event still counts in every window of
its that ends after the watermark, and is dropped only from windows already
closed.  In append mode a window is emitted exactly once, when the watermark
passes its end; the window state is the only state kept.

The watermark in force for a micro-batch is the largest event time of all
earlier batches minus the delay, for dropping late events as well as for
closing windows.  Since Spark 3.5 a stateful operator judges late events
against the watermark of the batch before (so that chained stateful
operators agree); with a single stateful operator the single-watermark mode
(``spark.sql.streaming.statefulOperator.allowMultiple=false``) restores the
direct rule, and the job runs in that mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changefeed.operators.windows import GOLD_COLUMNS, GOLD_FIELDS, flatten_windows, window_counts, with_bot_flag, with_event_time
from changefeed.plans.common import parse_records
from changefeed.streaming import partition_settings, with_settings


def watermarked_counts(events: DataFrame, delay: str = "10 minutes", size: str = "5 minutes",
                       slide: str = "2 minutes") -> DataFrame:
    """Window counts per wiki, bot flag and type with a watermark on event time."""
    prepared = with_bot_flag(with_event_time(events)).select("event_timestamp", "wiki", "is_bot", "type")
    counts = window_counts(prepared.withWatermark("event_timestamp", delay), size, slide)
    return flatten_windows(counts).select(*GOLD_COLUMNS)


SINGLE_WATERMARK = "spark.sql.streaming.statefulOperator.allowMultiple"


def run_watermarked_counts(records: DataFrame, sink_path: str, checkpoint: str, delay: str = "10 minutes",
                           available_now: bool = True, shuffle_partitions: int | None = None, run: int | None = None) -> StreamingQuery:
    """Parse a stream of topic records and append closed windows to a Parquet sink.

    The file sink and the checkpoint together make output exactly-once: a
    restart continues from the saved state and never re-emits a window.  With
    ``available_now`` the backlog is drained before returning (the query is
    finished) and the session gets its previous settings back afterwards; a
    continuous run leaves the session in single-watermark mode.
    ``shuffle_partitions`` fixes the number of state partitions when the
    checkpoint is first created. With ``run``, emitted windows carry that number
    in a column ``run``, which tells apart what a restarted stream adds.
    """
    spark = records.sparkSession
    counts = watermarked_counts(parse_records(records, [], GOLD_FIELDS), delay)
    if run is not None:
        counts = counts.withColumn("run", F.lit(run))
    writer = counts.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    settings = {SINGLE_WATERMARK: "false", **partition_settings(shuffle_partitions)}
    if not available_now:
        for key, value in settings.items():
            spark.conf.set(key, value)
        return writer.trigger(processingTime="1 minute").start(sink_path)

    def drain() -> StreamingQuery:
        query = writer.trigger(availableNow=True).start(sink_path)
        query.awaitTermination()
        return query

    return with_settings(spark, settings, drain)
