"""Jobs over captured SSE text: frames, relay records and capture statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changefeed.functions.events import is_json_object, strip_escaped_newlines as strip_pairs
from changefeed.operators.capture import bound_capture as bound_frames
from changefeed.operators.capture import keep_messages, relay_records
from changefeed.operators.windows import gold_from_events
from changefeed.plans.common import utc_session
from changefeed.plans.gold import top_wikis
from changefeed.sources.sse import read_sse_frames as frames_of
from changefeed.sources.tables import publish_records, read_table, shared_dir
from changefeed.functions.events import parse_events


def sse_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    utc_session(spark)
    return read_table(spark, tables_dir, "sse_lines")


def read_sse_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every closed frame of every capture, with event name and joined data."""
    return frames_of(sse_lines(spark, tables_dir))


def keep_message_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames of type message that carry a payload."""
    return keep_messages(read_sse_frames(spark, tables_dir))


def bound_capture(spark: SparkSession, tables_dir: str, duration: str = "10 minutes") -> DataFrame:
    """Frames that arrived within ``duration`` of their capture's first line."""
    lines = sse_lines(spark, tables_dir)
    return bound_frames(frames_of(lines), lines, duration)


def relay_frames(lines: DataFrame, duration: str = "10 minutes") -> DataFrame:
    """Relay output as a DataFrame: kept message frames within the bound, keyed."""
    return relay_records(bound_frames(keep_messages(frames_of(lines)), lines, duration))


def relay_capture_to_topic(spark: SparkSession, tables_dir: str, target: str | None = None,
                           fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Turn captured SSE text into keyed topic records and publish them.

    Records go to ``target`` (a folder, or a topic when ``fmt="kafka"`` with
    its options); by default to a fresh folder under the checkpoint directory.
    The result lists the records with key and value as text.
    """
    records = relay_frames(sse_lines(spark, tables_dir))
    if fmt == "kafka":
        publish_records(records, "kafka", options)
        return records
    target = target or shared_dir(spark, "relay")
    (records.select("capture_id", "frame_start_line", F.col("key").cast("binary").alias("key"),
                    F.col("value").cast("binary").alias("value"))
     .write.mode("append").format(fmt).options(**(options or {})).save(target))
    stored = spark.read.format(fmt).load(target)
    return stored.select("capture_id", "frame_start_line", F.col("key").cast("string").alias("key"),
                         F.col("value").cast("string").alias("value"))


def capture_to_top_wikis(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Relay, parse and count windows over captured text, then rank wikis."""
    records = relay_frames(sse_lines(spark, tables_dir))
    events = parse_events(records, "value")
    return top_wikis(gold_from_events(events), k)


def strip_escaped_newlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message payloads with backslash-n pairs deleted, and whether each still parses."""
    frames = keep_message_frames(spark, tables_dir)
    return frames.select(
        "capture_id",
        "frame_start_line",
        strip_pairs(F.col("data")).alias("payload"),
        is_json_object(F.col("data")).alias("was_json"),
        is_json_object(strip_pairs(F.col("data"))).alias("is_json"),
    )


def sse_capture_stats(spark: SparkSession, tables_dir: str, duration: str = "10 minutes") -> DataFrame:
    """Per capture: lines, time span, frames, message frames, kept frames, bad payloads."""
    lines = sse_lines(spark, tables_dir)
    frames = frames_of(lines)
    starts = lines.groupBy("capture_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    limit = F.col("first_received") + F.expr(f"INTERVAL {duration}")
    is_message = (F.col("event").isNull() | (F.col("event") == "message")) & F.col("data").isNotNull() & (F.col("data") != "")
    per_frame = frames.join(starts.select("capture_id", "first_received"), "capture_id").select(
        "capture_id",
        is_message.alias("message"),
        (is_message & (F.col("arrived_at") <= limit)).alias("kept"),
        "data",
    )
    counts = per_frame.groupBy("capture_id").agg(
        F.count(F.lit(1)).alias("frames"),
        F.count(F.when(F.col("message"), 1)).alias("message_frames"),
        F.count(F.when(F.col("kept"), 1)).alias("kept_frames"),
        F.count(F.when(F.col("kept") & ~is_json_object(F.col("data")), 1)).alias("bad_payloads"),
    )
    return starts.join(counts, "capture_id", "left").select(
        "capture_id", "lines", "first_received", "last_received",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["frames", "message_frames", "kept_frames", "bad_payloads"]],
    )

def offset_gaps(covered: DataFrame, stretch: int = 100_000) -> DataFrame:
    """Runs of missing offsets between the smallest and largest offset of each feed partition.

    ``covered`` holds ``feed_topic``, ``feed_partition``, ``feed_offset`` and
    ``arrived_at``.  Neighbours are found within stretches of offsets and then
    between the ends of stretches, so a busy partition is spread over many tasks.
    """
    feed = ["feed_topic", "feed_partition"]
    seen = covered.groupBy(*feed, "feed_offset").agg(F.min("arrived_at").alias("arrived_at"))
    at = F.struct("feed_offset", "arrived_at")
    seen = seen.select(*feed, F.floor(F.col("feed_offset") / stretch).alias("stretch"), at.alias("last"))
    within = seen.withColumn("next", F.lead("last").over(Window.partitionBy(*feed, "stretch").orderBy("last")))
    ends = seen.groupBy(*feed, "stretch").agg(F.min("last").alias("first"), F.max("last").alias("last"))
    between = ends.withColumn("next", F.lead("first").over(Window.partitionBy(*feed).orderBy("stretch"))).drop("first")
    missing = F.col("next.feed_offset") - F.col("last.feed_offset") - 1
    return within.unionByName(between).where(missing > 0).select(
        *feed,
        (F.col("last.feed_offset") + 1).alias("first_missing"),
        (F.col("next.feed_offset") - 1).alias("last_missing"),
        missing.alias("missing"),
        F.col("last.arrived_at").alias("lost_at"),
        F.col("next.arrived_at").alias("resumed_at"),
    )


def relay_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of the feed that no relay capture holds, to be fetched again."""
    utc_session(spark)
    lines = read_table(spark, tables_dir, "relay_lines")
    events = parse_events(bound_frames(keep_messages(frames_of(lines)), lines), "data", ["arrived_at"])
    position = {"feed_topic": "meta.topic", "feed_partition": "meta.partition", "feed_offset": "meta.offset"}
    return offset_gaps(events.select("arrived_at", *(F.col(path).alias(name) for name, path in position.items())).dropna())


KEPT_FRAMES_SQL = r"""
l AS (
  SELECT capture_id, line_no, timezone('UTC', received_at) AS received_at,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM sse_lines
),
t AS (
  SELECT *, text = '' AS blank,
         min(CASE WHEN text = '' THEN line_no END) OVER (
           PARTITION BY capture_id ORDER BY line_no ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS frame_end
  FROM l
),
f AS (
  SELECT capture_id, frame_end, min(line_no) AS frame_start_line,
         min(line_no) FILTER (WHERE NOT starts_with(text, ':')) AS first_content,
         arg_min(regexp_replace(substr(text, 7), '^\s+|\s+$', '', 'g'), line_no)
           FILTER (WHERE starts_with(text, 'event:')) AS event,
         string_agg(regexp_replace(substr(text, 6), '^\s+|\s+$', '', 'g'), chr(10) ORDER BY line_no)
           FILTER (WHERE starts_with(text, 'data:')) AS data
  FROM t WHERE NOT blank AND frame_end IS NOT NULL GROUP BY capture_id, frame_end
),
frames AS (
  SELECT f.capture_id, f.frame_start_line, f.frame_end AS frame_end_line, f.event, f.data, c.received_at AS arrived_at
  FROM f JOIN t c ON c.capture_id = f.capture_id AND c.line_no = f.frame_end
  WHERE f.first_content IS NOT NULL
),
starts AS (SELECT capture_id, min(received_at) AS start_at, max(received_at) AS last_at, count(*) AS lines
           FROM l GROUP BY capture_id),
messages AS (SELECT * FROM frames WHERE (event IS NULL OR event = 'message') AND data IS NOT NULL AND data <> ''),
bounded AS (SELECT f.* FROM frames f JOIN starts s USING (capture_id)
            WHERE f.arrived_at <= s.start_at + INTERVAL 600 SECOND),
kept AS (SELECT f.* FROM messages f JOIN starts s USING (capture_id)
         WHERE f.arrived_at <= s.start_at + INTERVAL 600 SECOND)"""

_IS_OBJECT = "COALESCE(CASE WHEN json_valid({0}) THEN json_type({0}) = 'OBJECT' ELSE false END, false)"

# DuckDB statements of what the capture jobs return.
READ_SSE_FRAMES_SQL = "WITH " + KEPT_FRAMES_SQL + "\nSELECT * FROM frames"
KEEP_MESSAGE_FRAMES_SQL = "WITH " + KEPT_FRAMES_SQL + "\nSELECT * FROM messages"
BOUND_CAPTURE_SQL = "WITH " + KEPT_FRAMES_SQL + "\nSELECT * FROM bounded"
RELAY_CAPTURE_TO_TOPIC_SQL = "WITH " + KEPT_FRAMES_SQL + """
SELECT capture_id, frame_start_line, strftime(arrived_at, '%Y-%m-%dT%H:%M:%S.%f') AS "key", data AS "value" FROM kept"""
STRIP_ESCAPED_NEWLINES_SQL = "WITH " + KEPT_FRAMES_SQL + f"""
SELECT capture_id, frame_start_line, replace(data, '\\n', '') AS payload,
       {_IS_OBJECT.format('data')} AS was_json, {_IS_OBJECT.format("replace(data, '\\n', '')")} AS is_json
FROM messages"""
SSE_CAPTURE_STATS_SQL = "WITH " + KEPT_FRAMES_SQL + f"""
SELECT s.capture_id, s.lines::BIGINT AS lines, s.start_at AS first_received, s.last_at AS last_received,
       (SELECT count(*) FROM frames x WHERE x.capture_id = s.capture_id)::BIGINT AS frames,
       (SELECT count(*) FROM messages x WHERE x.capture_id = s.capture_id)::BIGINT AS message_frames,
       (SELECT count(*) FROM kept x WHERE x.capture_id = s.capture_id)::BIGINT AS kept_frames,
       (SELECT count(*) FROM kept x WHERE x.capture_id = s.capture_id AND NOT {_IS_OBJECT.format('x.data')})::BIGINT
         AS bad_payloads
FROM starts s"""

RELAY_COVERAGE_GAPS_SQL = "WITH " + KEPT_FRAMES_SQL.replace("sse_lines", "relay_lines") + f""",
docs AS (SELECT arrived_at, CASE WHEN {_IS_OBJECT.format('data')} THEN data::JSON END AS j FROM kept),
positions AS (
  SELECT json_extract_string(j, '$.meta.topic') AS feed_topic, arrived_at,
         CASE WHEN json_type(j, '$.meta.partition') IN ('BIGINT', 'UBIGINT') THEN (j->>'$.meta.partition')::BIGINT END AS feed_partition,
         CASE WHEN json_type(j, '$.meta.offset') IN ('BIGINT', 'UBIGINT') THEN (j->>'$.meta.offset')::BIGINT END AS feed_offset
  FROM docs
),
covered AS (
  SELECT feed_topic, feed_partition, feed_offset, min(arrived_at) AS arrived_at FROM positions
  WHERE feed_topic IS NOT NULL AND feed_partition IS NOT NULL AND feed_offset IS NOT NULL GROUP BY ALL
),
neighbours AS (
  SELECT *, lead(feed_offset) OVER o AS next_offset, lead(arrived_at) OVER o AS resumed_at
  FROM covered WINDOW o AS (PARTITION BY feed_topic, feed_partition ORDER BY feed_offset)
)
SELECT feed_topic, feed_partition, feed_offset + 1 AS first_missing, next_offset - 1 AS last_missing,
       next_offset - feed_offset - 1 AS missing, arrived_at AS lost_at, resumed_at
FROM neighbours WHERE next_offset > feed_offset + 1"""


def _capture_top_wikis_sql() -> str:
    from pyspark.sql import types as T
    from changefeed.plans.common import _duck_field

    fields = {"timestamp": T.LongType(), "wiki": T.StringType(), "bot": T.BooleanType(), "type": T.StringType()}
    cols = ", ".join(f'{_duck_field(n, k)} AS "{n}"' for n, k in fields.items())
    return "WITH " + KEPT_FRAMES_SQL + f""",
docs AS (SELECT CASE WHEN {_IS_OBJECT.format('data')} THEN data::JSON END AS j FROM kept),
ev AS (SELECT {cols} FROM docs),
win AS (SELECT ("timestamp" // 120 - i) * 120 AS s, wiki FROM ev, (VALUES (0), (1), (2)) AS t(i)
        WHERE "timestamp" IS NOT NULL AND "timestamp" < ("timestamp" // 120 - i) * 120 + 300)
SELECT wiki, count(*)::BIGINT AS total_edits FROM win GROUP BY wiki ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 10"""


CAPTURE_TO_TOP_WIKIS_SQL = _capture_top_wikis_sql()
