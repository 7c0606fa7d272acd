"""Publish messages from captures that are still being written.

Lines arrive in any portions. For each capture, the stream's state holds what is
known of the frame that is still open, so a frame is published whole in the batch
that brings its closing empty line, and a restart continues where it stopped.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from changefeed.operators.capture import keep_messages, relay_records
from changefeed.settings import with_settings
from changefeed.sources.tables import overwrite_partitions
from changefeed.streaming import partition_settings

LINE_DDL = "capture_id BIGINT, line_no BIGINT, received_at TIMESTAMP, line STRING"
_FRAME_DDL = "capture_id BIGINT, frame_start_line BIGINT, event STRING, data STRING, arrived_at TIMESTAMP, capture_start TIMESTAMP"
#: When the capture began (microseconds), and of the open frame: its first line, whether it has more than comments, its event and its data.
_STATE_DDL = "started BIGINT, first_line BIGINT, content BOOLEAN, event STRING, data STRING"
_WHITE = " \t\n\x0b\f\r"
_NO_FRAME = (None, False, None, None)


def _close_frames(key: tuple[Any, ...], portions: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    lines = pd.concat(portions).sort_values("line_no")
    started, *frame = state.get if state.exists else (lines["received_at"].iloc[0].value // 1000, *_NO_FRAME)
    first, content, event, data = frame
    closed = []
    for number, received, line in zip(lines["line_no"].tolist(), lines["received_at"], lines["line"], strict=True):
        text = line.removesuffix("\r")
        if not text:
            if content:
                closed.append((key[0], first, event, data, received, pd.Timestamp(started, unit="us")))
            first, content, event, data = _NO_FRAME
            continue
        first = number if first is None else first
        content = content or not text.startswith(":")
        if text.startswith("event:") and event is None:
            event = text[6:].strip(_WHITE)
        elif text.startswith("data:"):
            payload = text[5:].strip(_WHITE)
            data = payload if data is None else f"{data}\n{payload}"
    state.update((started, first, content, event, data))
    yield pd.DataFrame(closed, columns=["capture_id", "frame_start_line", "event", "data", "arrived_at", "capture_start"])


def closed_frames(lines: DataFrame) -> DataFrame:
    """Frames of a stream of capture lines, each once its closing empty line has arrived."""
    return lines.groupBy("capture_id").applyInPandasWithState(_close_frames, _FRAME_DDL, _STATE_DDL, "append", GroupStateTimeout.NoTimeout)


def publish_growing_captures(lines: DataFrame, topic: str, checkpoint: str, duration: str = "10 minutes",
                             shuffle_partitions: int | None = None) -> StreamingQuery:
    """Write the kept messages of the lines that have arrived so far to the topic folder, then stop.

    Kept are message frames with data that arrived within ``duration`` of the
    capture's first line. Records (key and value as bytes) lie in one folder per
    batch, which a repeated batch replaces.
    """
    frames = keep_messages(closed_frames(lines)).where(F.col("arrived_at") <= F.col("capture_start") + F.expr(f"INTERVAL {duration}"))
    records = relay_records(frames).withColumns({name: F.col(name).cast("binary") for name in ("key", "value")})

    def publish(batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(batch.withColumn("batch", F.lit(batch_id).cast("long")), topic, ["batch"])

    def drain() -> StreamingQuery:
        query = records.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
        return query

    return with_settings(lines.sparkSession, partition_settings(shuffle_partitions), drain)
