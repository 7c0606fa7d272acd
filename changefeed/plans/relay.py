"""Bring what several relay captures of one feed hold into silver, each change once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.functions.events import parsed_event
from changefeed.operators.capture import bound_capture, keep_messages, relay_records
from changefeed.plans.capture import KEPT_FRAMES_SQL
from changefeed.plans.common import EVENT_FIELDS_SQL, utc_session
from changefeed.plans.silver import SILVER_COLUMNS, label_dimension
from changefeed.sources.sse import read_sse_frames
from changefeed.sources.tables import publish_records, read_table, shared_dir
from changefeed.sources.topic import read_event_stream
from changefeed.streaming.ingest import ingest_stream, read_silver, snapshot_resolver

_FRAME = ["capture_id", "frame_start_line"]


def first_copies(frames: DataFrame) -> DataFrame:
    """Of frames that carry the same change (``meta.id``), the one that arrived first; frames without one all stay.

    Ties go to the lower capture, then line. The first copy is found on narrow rows,
    so a change that was captured very often does not gather its payloads in one task.
    """
    change = parsed_event(F.col("data")).getField("meta").getField("id")
    named = frames.select("arrived_at", *_FRAME, change.alias("change"))
    firsts = named.where("change is not null").groupBy("change").agg(F.min(F.struct("arrived_at", *_FRAME)).alias("first"))
    keep = firsts.select(*(F.col(f"first.{name}").alias(name) for name in _FRAME)).union(named.where("change is null").select(*_FRAME))
    return frames.join(keep, _FRAME, "left_semi")


def relay_captures_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish each captured change once, stream the topic into silver and read silver back."""
    utc_session(spark)
    lines = read_table(spark, tables_dir, "relay_lines")
    frames = first_copies(bound_capture(keep_messages(read_sse_frames(lines)), lines))
    topic, silver = shared_dir(spark, "relayed-topic"), shared_dir(spark, "relayed-silver")
    publish_records(relay_records(frames), "parquet", path=topic)
    stream = read_event_stream(spark, "parquet", path=topic)
    ingest_stream(stream, snapshot_resolver(label_dimension(spark, tables_dir)), silver, shared_dir(spark, "relayed-checkpoint"), stream_id="relay")
    return read_silver(spark, silver)


_COLUMNS = ", ".join(f'e."{name}"' for name in SILVER_COLUMNS[:-2])

# DuckDB statement of the relayed silver table.
RELAY_CAPTURES_TO_SILVER_SQL = "WITH " + KEPT_FRAMES_SQL.replace("sse_lines", "relay_lines") + f""",
docs AS (
  SELECT *, CASE WHEN COALESCE(CASE WHEN json_valid(data) THEN json_type(data) = 'OBJECT' END, false) THEN data::JSON END AS j FROM kept
),
parsed AS (
  SELECT capture_id, frame_start_line, arrived_at, strftime(arrived_at, '%Y-%m-%dT%H:%M:%S.%f') AS message_key,
    {EVENT_FIELDS_SQL}
  FROM docs
),
e AS (
  SELECT *, CASE WHEN title_url IS NOT NULL THEN regexp_extract(title_url, 'Q[0-9]+', 0) END AS qid FROM parsed
  QUALIFY meta.id IS NULL OR row_number() OVER (PARTITION BY meta.id ORDER BY arrived_at, capture_id, frame_start_line) = 1
),
dim AS (
  SELECT qid, COALESCE(max(label) FILTER (WHERE lang = 'en'), '') AS label,
         COALESCE(max(COALESCE(description, '')) FILTER (WHERE lang = 'en'), '') AS "desc"
  FROM entity_labels GROUP BY qid
)
SELECT {_COLUMNS}, d.label, d."desc" FROM e LEFT JOIN dim d ON d.qid = NULLIF(e.qid, '')"""
