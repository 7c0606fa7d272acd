"""Relay steps over SSE frames: keep message frames, bound the capture, key records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefeed.functions.events import record_key


def keep_messages(frames: DataFrame) -> DataFrame:
    """Keep frames of type ``message`` (or with no event line) that carry data."""
    event_ok = F.col("event").isNull() | (F.col("event") == "message")
    return frames.where(event_ok & F.col("data").isNotNull() & (F.col("data") != ""))


def capture_starts(lines: DataFrame) -> DataFrame:
    """Start of each capture: the earliest ``received_at`` among its lines."""
    return lines.groupBy("capture_id").agg(F.min("received_at").alias("capture_start"))


def bound_capture(frames: DataFrame, lines: DataFrame, duration: str = "10 minutes") -> DataFrame:
    """Keep frames that arrived at most ``duration`` after their capture's start (inclusive)."""
    starts = capture_starts(lines)
    limit = F.col("capture_start") + F.expr(f"INTERVAL {duration}")
    return (
        frames.join(starts, "capture_id")
        .where(F.col("arrived_at") <= limit)
        .drop("capture_start")
    )


def with_record_key(df: DataFrame, time_col: str) -> DataFrame:
    """Add ``key``: the time column as ISO-8601 text with six fraction digits."""
    return df.withColumn("key", record_key(F.col(time_col)))


def relay_records(frames: DataFrame) -> DataFrame:
    """Keyed topic records from kept frames: key is the arrival time as ISO text."""
    return frames.select(
        "capture_id",
        "frame_start_line",
        record_key(F.col("arrived_at")).alias("key"),
        F.col("data").alias("value"),
    )
