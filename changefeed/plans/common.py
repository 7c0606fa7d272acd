"""Shared loading steps: the input tables as parsed change events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from changefeed.functions.events import EVENT_COLUMNS, EVENT_SCHEMA, decode_records, event_time, is_valid_time, parse_events
from changefeed.sources.compaction import is_compacted, read_compacted
from changefeed.sources.tables import read_table, scan_table

RECORD_COLUMNS = ["partition", "offset"]

# Stored silver: the record key, the event's fields, its entity id and that entity's texts.
SILVER_SCHEMA = StructType([
    StructField("message_key", StringType()),
    *(StructField(name, field.dataType) for name, field in zip(EVENT_COLUMNS, EVENT_SCHEMA.fields, strict=True)),
    *(StructField(name, StringType()) for name in ("qid", "label", "desc")),
])


def utc_session(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: days and hours in every report are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The captured topic as a batch DataFrame."""
    utc_session(spark)
    return read_table(spark, tables_dir, "topic_records")


def parse_records(records: DataFrame, keep: list[str] | None = None, fields: list[str] | None = None) -> DataFrame:
    """Decode and parse topic records, carrying ``keep`` columns and ``message_key``.

    One output row per input row; nothing is dropped. Only the event columns in
    ``fields`` are read, by default all.
    """
    keep = list(keep if keep is not None else RECORD_COLUMNS)
    decoded = decode_records(records)
    return parse_events(decoded, "json_payload", keep + ["message_key"], fields=fields)


def topic_events(spark: SparkSession, tables_dir: str, keep: list[str] | None = None, fields: list[str] | None = None) -> DataFrame:
    """Every topic record parsed into event columns, or those in ``fields`` (repeats and replays included)."""
    keep = keep if keep is not None else ["partition", "offset", "timestamp"]
    records = topic_records(spark, tables_dir)
    parsed = parse_records(records.withColumnRenamed("timestamp", "broker_ts"),
                           [("broker_ts" if c == "timestamp" else c) for c in keep], fields)
    return parsed


def with_event_timestamp(events: DataFrame) -> DataFrame:
    """Keep events that have a valid event time and add ``event_timestamp``."""
    return events.where(is_valid_time(F.col("timestamp"))).withColumn("event_timestamp", event_time(F.col("timestamp")))


def with_event_day(events: DataFrame) -> DataFrame:
    """Add ``event_day``, the UTC date of event time (NULL without a valid one)."""
    return events.withColumn("event_day", F.to_date(event_time(F.col("timestamp"))))


def timed_events(spark: SparkSession, tables_dir: str, keep: list[str] | None = None, fields: list[str] | None = None) -> DataFrame:
    """Parsed events that have an event time, with ``event_timestamp`` added."""
    return with_event_timestamp(topic_events(spark, tables_dir, keep, fields))


def silver_events(spark: SparkSession, silver_path: str) -> DataFrame:
    """Stored silver, a folder or a table name, as parsed events (same event columns as a topic parse)."""
    utc_session(spark)
    if "/" in silver_path and is_compacted(spark, silver_path):
        return read_compacted(spark, silver_path, SILVER_SCHEMA)
    return scan_table(spark, silver_path, SILVER_SCHEMA)


def _duck_field(path: str, kind, json_col: str = "j") -> str:
    """DuckDB expression for one field with the typed-parse rules (mistyped gives NULL)."""
    from pyspark.sql import types as T

    jpath = "$" + "".join(f'."{p}"' for p in path.split("."))
    jt = f"json_type({json_col}, '{jpath}')"
    if isinstance(kind, T.StructType):
        inner = ", ".join(f'"{f.name}" := {_duck_field(path + "." + f.name, f.dataType, json_col)}' for f in kind.fields)
        return f"CASE WHEN {jt} = 'OBJECT' THEN struct_pack({inner}) END"
    if isinstance(kind, T.LongType):
        return f"CASE WHEN {jt} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string({json_col}, '{jpath}') AS BIGINT) END"
    if isinstance(kind, T.BooleanType):
        return f"CASE WHEN {jt} = 'BOOLEAN' THEN json_extract_string({json_col}, '{jpath}') = 'true' END"
    return f"CASE WHEN {jt} IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string({json_col}, '{jpath}') END"


def _event_fields_sql(json_col: str = "j") -> str:
    from changefeed.functions.events import EVENT_COLUMNS, EVENT_SCHEMA

    return ",\n    ".join(
        f'{_duck_field(f.name, f.dataType, json_col)} AS "{name}"' for f, name in zip(EVENT_SCHEMA.fields, EVENT_COLUMNS)
    )


def _parsed_events_sql() -> str:
    fields = _event_fields_sql()
    return f"""
recs AS (
  SELECT "partition", "offset", topic, timezone('UTC', "timestamp") AS broker_ts,
         TRY(decode("key")) AS message_key, TRY(decode("value")) AS payload
  FROM topic_records
),
docs AS (
  SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS j
  FROM recs
),
parsed_events AS (
  SELECT "partition", "offset", broker_ts, message_key, payload,
    {fields},
    regexp_extract(
      CASE WHEN json_type(j, '$."title_url"') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
           THEN json_extract_string(j, '$."title_url"') END, 'Q[0-9]+', 0) AS qid_raw
  FROM docs
),
events AS (
  SELECT * EXCLUDE (qid_raw), CASE WHEN title_url IS NULL THEN NULL ELSE qid_raw END AS qid,
         CASE WHEN "timestamp" BETWEEN -62135596800 AND 253402300799 THEN make_timestamp("timestamp" * 1000000) END AS event_ts
  FROM parsed_events
),
timed AS (SELECT * FROM events WHERE event_ts IS NOT NULL)"""


# DuckDB text that parses topic_records with the same rules as the Spark jobs:
# CTEs ``events`` (every record) and ``timed`` (records with an event time).
# Oracle queries start with ``WITH`` + this text.
PARSED_EVENTS_SQL = _parsed_events_sql()

# DuckDB text for the event fields of a JSON column ``j`` (NULL unless an object).
EVENT_FIELDS_SQL = _event_fields_sql()
