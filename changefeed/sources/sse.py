"""Captured server-sent-event (SSE) text as frames.

A capture is a sequence of text lines; a blank line closes a frame.  Frames
carry an ``event:`` line, an ``id:`` line and ``data:`` lines holding the JSON
payload.  Lines starting with ``:`` are comments (heartbeats).

Frame assembly is distributed: each line finds its closing blank line with a
window bounded to a chunk of line numbers, and the rare lines whose frame
closes in a later chunk look it up in a small per-chunk table.  No capture is
ever sorted in a single task, however long it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_WS_EDGES = r"^\s+|\s+$"


def _trimmed(col):
    return F.regexp_replace(col, _WS_EDGES, "")


def _tag_lines(lines: DataFrame, chunk_lines: int) -> DataFrame:
    text = F.when(F.col("line").endswith("\r"), F.expr("substr(line, 1, length(line) - 1)")).otherwise(F.col("line"))
    return lines.select(
        "capture_id",
        "line_no",
        "received_at",
        text.alias("text"),
        F.floor(F.col("line_no") / F.lit(chunk_lines)).alias("chunk"),
    ).withColumn("blank", F.col("text") == "")


def frame_lines(lines: DataFrame, chunk_lines: int = 100_000) -> DataFrame:
    """Tag each line with ``frame_end``, the line number of its closing blank line.

    Input columns: ``capture_id, line_no, received_at, line``.  A blank line
    closes itself.  Lines of a frame that is never closed get a NULL
    ``frame_end``.
    """
    tagged = _tag_lines(lines, chunk_lines)
    # Running minimum in descending line order: the nearest blank line at or
    # after each line.  (A frame "to unbounded following" would be recomputed
    # for every row; a running frame is one pass.)
    in_chunk = (
        Window.partitionBy("capture_id", "chunk")
        .orderBy(F.col("line_no").desc())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # First blank line of every later chunk: one row per chunk, so the window
    # over chunks of a capture stays small even for a very long capture.
    later = Window.partitionBy("capture_id").orderBy(F.col("chunk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    chunks = (
        tagged.groupBy("capture_id", "chunk")
        .agg(F.min(F.when(F.col("blank"), F.col("line_no"))).alias("first_blank"))
        .withColumn("close_later", F.min("first_blank").over(later))
        .select("capture_id", "chunk", "close_later")
    )
    return (
        tagged.withColumn("close_in_chunk", F.min(F.when(F.col("blank"), F.col("line_no"))).over(in_chunk))
        .join(chunks, ["capture_id", "chunk"], "left")
        .withColumn("frame_end", F.coalesce("close_in_chunk", "close_later"))
        .drop("close_in_chunk", "close_later", "chunk")
    )


def read_sse_frames(lines: DataFrame, chunk_lines: int = 100_000) -> DataFrame:
    """One row per closed frame: ``capture_id, frame_start_line, frame_end_line, event, data, arrived_at``.

    ``event`` is the trimmed text after the first ``event:`` line's colon;
    ``data`` joins every ``data:`` line's trimmed payload with a newline, in
    line order; ``arrived_at`` is when the closing blank line was read.  Runs
    of comment lines only, and a last frame with no closing blank line,
    produce no row.
    """
    tagged = frame_lines(lines, chunk_lines).where(F.col("frame_end").isNotNull())
    content = ~F.col("blank")
    is_comment = F.col("text").startswith(":")
    frames = tagged.groupBy("capture_id", "frame_end").agg(
        F.min(F.when(content, F.col("line_no"))).alias("frame_start_line"),
        F.min(F.when(content & ~is_comment, F.col("line_no"))).alias("first_content"),
        F.min_by(
            _trimmed(F.expr("substr(text, 7)")),
            F.when(F.col("text").startswith("event:"), F.col("line_no")),
        ).alias("event"),
        F.sort_array(
            F.collect_list(
                F.when(
                    F.col("text").startswith("data:"),
                    F.struct(F.col("line_no"), _trimmed(F.expr("substr(text, 6)")).alias("payload")),
                )
            )
        ).alias("data_lines"),
        F.max_by("received_at", "line_no").alias("arrived_at"),
    )
    return frames.where(F.col("first_content").isNotNull()).select(
        "capture_id",
        "frame_start_line",
        F.col("frame_end").alias("frame_end_line"),
        "event",
        F.when(F.size("data_lines") > 0, F.array_join(F.col("data_lines.payload"), "\n")).alias("data"),
        "arrived_at",
    )
