"""Time-window counts over change events (the gold table).

Windows are half-open ``[start, start + size)`` and start on multiples of
``slide`` since the epoch.  With the default 5-minute size and 2-minute slide
an event lands in two or three windows, so sums over windows count each event
more than once; pass ``slide=size`` for true totals.
"""

from __future__ import annotations

from math import gcd

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefeed.functions.events import bot_flag, event_time

GOLD_KEYS = ["wiki", "is_bot", "type"]
#: Event columns that the counts need.
GOLD_FIELDS = ["timestamp", "wiki", "bot", "type"]
GOLD_COLUMNS = [
    "window_start_timestamp",
    "window_end_timestamp",
    "wiki",
    "is_bot",
    "type",
    "event_count",
]
GOLD_DDL = (
    "window_start_timestamp TIMESTAMP, window_end_timestamp TIMESTAMP, wiki STRING, "
    "is_bot BOOLEAN, type STRING, event_count BIGINT"
)


def with_event_time(df: DataFrame, epoch_col: str = "timestamp") -> DataFrame:
    """Add ``event_timestamp`` from epoch seconds."""
    return df.withColumn("event_timestamp", event_time(F.col(epoch_col)))


def with_bot_flag(df: DataFrame) -> DataFrame:
    """Add ``is_bot``: ``bot`` with NULL counted as human."""
    return df.withColumn("is_bot", bot_flag(F.col("bot")))


def window_counts(
    df: DataFrame,
    size: str = "5 minutes",
    slide: str = "2 minutes",
    keys: list[str] | None = None,
    time_col: str = "event_timestamp",
) -> DataFrame:
    """Count events per window and key; rows with a NULL time count nowhere.

    Overlapping windows are added up from counts of short spans that fit into all
    of them (a minute, by default), so each event is counted once and only counts
    are copied into several windows. A stream counts its events in every window
    directly, which keeps it to one stateful step.
    """
    keys = GOLD_KEYS if keys is None else keys
    if size == slide or df.isStreaming:
        return df.groupBy(F.window(time_col, size, slide), *keys).count()
    span = gcd(*(pd.Timedelta(length) // pd.Timedelta(microseconds=1) for length in (size, slide)))
    spans = df.groupBy(F.window(time_col, f"{span} microseconds").alias("span"), *keys).count()
    return spans.groupBy(F.window("span.start", size, slide), *keys).agg(F.sum("count").alias("count"))


def flatten_windows(counts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Name the window bounds and the count as the gold table columns."""
    keys = GOLD_KEYS if keys is None else keys
    return counts.select(
        F.col("window.start").alias("window_start_timestamp"),
        F.col("window.end").alias("window_end_timestamp"),
        *keys,
        F.col("count").alias("event_count"),
    )


def gold_from_events(events: DataFrame, size: str = "5 minutes", slide: str = "2 minutes") -> DataFrame:
    """Gold rows from parsed events: event time, bot flag, window counts, flattened."""
    prepared = with_bot_flag(with_event_time(events)).select("event_timestamp", *GOLD_KEYS)
    return flatten_windows(window_counts(prepared, size, slide))
