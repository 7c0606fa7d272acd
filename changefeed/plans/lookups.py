"""Jobs over recorded entity-lookup responses, and the live lookup job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changefeed.operators.enrich import enrich_events, with_entity_id
from changefeed.operators.lookup import (
    batch_lookup_requests,
    has_entities_object,
    http_transport,
    lookup_entities,
    parse_entity_responses as parse_bodies,
    recorded_transport,
)
from changefeed.plans.common import PARSED_EVENTS_SQL, parse_records, topic_records, utc_session
from changefeed.plans.silver import SILVER_COLUMNS, parsed_with_ids
from changefeed.sources.tables import read_table


def lookup_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    utc_session(spark)
    return read_table(spark, tables_dir, "lookup_responses")


def lookup_request_batches(spark: SparkSession, tables_dir: str, size: int = 50) -> DataFrame:
    """Distinct mentioned ids packed into requests of at most ``size`` ids."""
    ids = with_entity_id(parse_records(topic_records(spark, tables_dir), []))
    return batch_lookup_requests(ids, size)


def parse_entity_responses(spark: SparkSession, tables_dir: str, language: str = "en") -> DataFrame:
    """``qid, label, desc`` per entity of every usable recorded response."""
    responses = lookup_responses(spark, tables_dir)
    return parse_bodies(responses, language, ["request_id", "requested_at"])


def latest_resolution(responses: DataFrame, language: str = "en") -> DataFrame:
    """Every requested id with label and description from its latest usable response.

    Latest is by ``requested_at``, ties by the larger ``request_id``.  Ids
    that no usable response holds keep NULLs.
    """
    answers = parse_bodies(responses, language, ["request_id", "requested_at"])
    order = F.struct("requested_at", "request_id")
    latest = answers.groupBy("qid").agg(
        F.max_by(F.struct("label", "desc", "request_id", "requested_at"), order).alias("_pick")
    )
    requested = responses.select(F.explode(F.split("ids", r"\|")).alias("qid")).distinct()
    return requested.join(latest, "qid", "left").select(
        "qid",
        F.col("_pick.label").alias("label"),
        F.col("_pick.desc").alias("desc"),
        F.col("_pick.request_id").alias("request_id"),
        F.col("_pick.requested_at").alias("requested_at"),
    )


def _merge_runs(runs: DataFrame, groups: list[str]) -> DataFrame:
    """Join neighbouring runs with equal texts within each group, in order of their first answer."""
    order = Window.partitionBy(*groups).orderBy("first")
    text = F.struct("label", "desc")
    starts = ~F.lag(text).over(order).eqNullSafe(text)
    return (
        runs.withColumn("_starts", starts.cast("int"))
        .withColumn("_run", F.sum("_starts").over(order))
        .groupBy(*groups, "_run", "label", "desc")
        .agg(F.min("first").alias("first"), F.sum("answers").alias("answers"))
        .drop("_run")
    )


def label_versions(answers: DataFrame) -> DataFrame:
    """Dated versions of each entity's label and description from parsed answers.

    A version is a longest run of consecutive answers with the same texts, so a
    text that returns later starts a new one.  Runs are cut within each hour
    first: an entity that is looked up all the time reaches its own task with
    one row per run and hour, not with every answer.
    """
    runs = answers.select("qid", "label", "desc", F.struct("requested_at", "request_id").alias("first"), F.lit(1).alias("answers"))
    hourly = _merge_runs(runs.withColumn("hour", F.date_trunc("hour", "first.requested_at")), ["qid", "hour"])
    order = Window.partitionBy("qid").orderBy("first")
    return _merge_runs(hourly, ["qid"]).select(
        "qid",
        F.row_number().over(order).alias("version"),
        "label",
        "desc",
        F.col("first.requested_at").alias("valid_from"),
        F.lead("first.requested_at").over(order).alias("valid_to"),
        "answers",
    )


def entity_label_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each entity's English label and description changed over all recorded lookups."""
    utc_session(spark)
    return label_versions(parse_bodies(read_table(spark, tables_dir, "lookup_log"), "en", ["request_id", "requested_at"]))


def resolve_entities_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each requested id resolved from its most recent usable recorded response."""
    return latest_resolution(lookup_responses(spark, tables_dir)).drop("requested_at")


def label_mismatches(spark: SparkSession, tables_dir: str, language: str = "en") -> DataFrame:
    """Entities whose latest recorded label differs from the snapshot (or that it lacks)."""
    recorded = latest_resolution(lookup_responses(spark, tables_dir), language).where(F.col("label").isNotNull())
    snapshot = (
        read_table(spark, tables_dir, "entity_labels")
        .where(F.col("lang") == language)
        .select("qid", F.col("label").alias("snapshot_label"))
    )
    return (
        recorded.join(snapshot, "qid", "left")
        .where(F.col("snapshot_label").isNull() | (F.col("snapshot_label") != F.col("label")))
        .select("qid", F.col("label").alias("recorded_label"), "snapshot_label", "requested_at")
    )


def lookup_health_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly request outcomes and latency of the entity service."""
    responses = lookup_responses(spark, tables_dir)
    status = F.col("status")
    return responses.groupBy(F.date_trunc("hour", "requested_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(status == 200, 1)).alias("ok"),
        F.count(F.when(status == 429, 1)).alias("rate_limited"),
        F.count(F.when(status.between(500, 599), 1)).alias("server_errors"),
        F.count(F.when(status.isNull(), 1)).alias("timeouts"),
        F.sum(F.size(F.split("ids", r"\|"))).cast("long").alias("ids_requested"),
        F.count(F.when((status == 200) & ~has_entities_object(F.col("body")), 1)).alias("bad_bodies"),
        F.avg("elapsed_ms").alias("mean_elapsed_ms"),
    )


def enrich_events_from_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver whose labels come from the latest recorded lookups, not the snapshot."""
    entities = latest_resolution(lookup_responses(spark, tables_dir)).select("qid", "label", "desc")
    events = parsed_with_ids(topic_records(spark, tables_dir))
    return enrich_events(events, entities).select(*SILVER_COLUMNS)


def lookup_entities_remote(spark: SparkSession, tables_dir: str, endpoint: str | None = None,
                           user_agent: str | None = None) -> DataFrame:
    """Resolve the topic's distinct ids against the live entity service.

    The endpoint comes from the argument or the session setting
    ``changefeed.lookup.endpoint``; the User-Agent from ``user_agent`` or
    ``changefeed.lookup.userAgent``.  Requests carry fifty ids, time out after
    ten seconds and are not retried; unreachable services give NULL labels.
    """
    endpoint = endpoint or spark.conf.get("changefeed.lookup.endpoint", None)
    user_agent = user_agent or spark.conf.get("changefeed.lookup.userAgent", "changefeed-lookup/1.0")
    ids = with_entity_id(parse_records(topic_records(spark, tables_dir), []))
    if not endpoint:
        raise ValueError("pass an endpoint or set changefeed.lookup.endpoint")
    resolved = lookup_entities(ids, http_transport(endpoint, user_agent))
    return resolved.select("qid", "label", "desc")


def lookup_replay_transport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve the topic's distinct ids by the live job's lookup, with recorded responses in place of the service.

    Ids without a usable recording, or whose request fails, have NULL texts.
    """
    events = with_entity_id(parse_records(topic_records(spark, tables_dir), []))
    recordings = latest_resolution(lookup_responses(spark, tables_dir))
    return lookup_entities(events, recorded_transport, recordings=recordings).select("qid", "label", "desc")


# DuckDB text that reads recorded lookups: CTEs ``answers`` and ``resolved`` (each id by its latest answer).
PARSED_RESPONSES_SQL = """
parsed AS (
  SELECT request_id, timezone('UTC', requested_at) AS requested_at, body, unnest(json_keys(body, '$.entities')) AS qid
  FROM lookup_responses
  WHERE status = 200 AND COALESCE(CASE WHEN json_valid(body) THEN
        json_type(body) = 'OBJECT' AND json_type(body, '$.entities') = 'OBJECT' END, false)
),
answers AS (
  SELECT request_id, requested_at, qid,
         COALESCE(json_extract_string(body, '$.entities."' || qid || '".labels.en.value'), '') AS label,
         COALESCE(json_extract_string(body, '$.entities."' || qid || '".descriptions.en.value'), '') AS "desc"
  FROM parsed
),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY qid ORDER BY requested_at DESC, request_id DESC) AS rn
                 FROM answers) WHERE rn = 1
),
requested AS (SELECT DISTINCT unnest(string_split(ids, '|')) AS qid FROM lookup_responses),
resolved AS (
  SELECT r.qid, l.label, l."desc", l.request_id, l.requested_at FROM requested r LEFT JOIN latest l USING (qid)
)"""

# DuckDB statements of what the jobs above return.
LOOKUP_REPLAY_TRANSPORT_SQL = "WITH " + PARSED_EVENTS_SQL + "," + PARSED_RESPONSES_SQL + """,
mentioned AS (SELECT DISTINCT qid FROM events WHERE qid <> '')
SELECT qid, label, "desc" FROM mentioned LEFT JOIN resolved USING (qid)"""

PARSE_ENTITY_RESPONSES_SQL = "WITH " + PARSED_RESPONSES_SQL + """
SELECT request_id, requested_at, qid, label, "desc" FROM answers"""

ENTITY_LABEL_HISTORY_SQL = "WITH " + PARSED_RESPONSES_SQL.replace("lookup_responses", "lookup_log") + """,
marked AS (
  SELECT *, lag(label) OVER o IS DISTINCT FROM label OR lag("desc") OVER o IS DISTINCT FROM "desc" AS starts
  FROM answers WINDOW o AS (PARTITION BY qid ORDER BY requested_at, request_id)
),
numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY qid ORDER BY requested_at, request_id) AS version FROM marked
)
SELECT qid, version::INT AS version, any_value(label) AS label, any_value("desc") AS "desc", min(requested_at) AS valid_from,
       lead(min(requested_at)) OVER (PARTITION BY qid ORDER BY version) AS valid_to, count(*)::BIGINT AS answers
FROM numbered GROUP BY qid, version"""

RESOLVE_ENTITIES_LATEST_SQL = "WITH " + PARSED_RESPONSES_SQL + """
SELECT qid, label, "desc", request_id FROM resolved"""

LABEL_MISMATCHES_SQL = "WITH " + PARSED_RESPONSES_SQL + """
SELECT r.qid, r.label AS recorded_label, s.label AS snapshot_label, r.requested_at
FROM resolved r LEFT JOIN (SELECT qid, label FROM entity_labels WHERE lang = 'en') s USING (qid)
WHERE r.label IS NOT NULL AND (s.label IS NULL OR s.label <> r.label)"""

LOOKUP_HEALTH_BY_HOUR_SQL = """
SELECT date_trunc('hour', timezone('UTC', requested_at)) AS hour, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE status = 200)::BIGINT AS ok,
       count(*) FILTER (WHERE status = 429)::BIGINT AS rate_limited,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599)::BIGINT AS server_errors,
       count(*) FILTER (WHERE status IS NULL)::BIGINT AS timeouts,
       sum(len(string_split(ids, '|')))::BIGINT AS ids_requested,
       count(*) FILTER (WHERE status = 200 AND NOT COALESCE(CASE WHEN json_valid(body) THEN
                        json_type(body) = 'OBJECT' AND json_type(body, '$.entities') = 'OBJECT' END, false))::BIGINT
         AS bad_bodies,
       avg(elapsed_ms) AS mean_elapsed_ms
FROM lookup_responses GROUP BY 1"""


def _enrich_from_lookups_sql() -> str:
    from changefeed.plans.common import PARSED_EVENTS_SQL

    cols = ", ".join(f'e."{c}"' for c in SILVER_COLUMNS[:-2])
    return "WITH " + PARSED_EVENTS_SQL + "," + PARSED_RESPONSES_SQL + f"""
SELECT {cols}, d.label, d."desc" FROM events e LEFT JOIN resolved d ON d.qid = NULLIF(e.qid, '')"""


ENRICH_EVENTS_FROM_LOOKUPS_SQL = _enrich_from_lookups_sql()
