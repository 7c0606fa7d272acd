"""Silver: one row per topic record, parsed, with its entity id and English label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changefeed.functions.events import EVENT_COLUMNS
from changefeed.operators.enrich import enrich_events, snapshot_entities, with_entity_id
from changefeed.plans.common import SILVER_SCHEMA, parse_records, utc_session
from changefeed.sources.tables import read_table

SILVER_COLUMNS = SILVER_SCHEMA.names


def parsed_with_ids(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode, parse and extract the entity id: silver without labels."""
    keep = keep or []
    return with_entity_id(parse_records(records, keep)).select(*keep, "message_key", *EVENT_COLUMNS, "qid")


def build_silver(records: DataFrame, entities: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Silver rows in their fixed column order (``keep`` columns first)."""
    keep = keep or []
    return enrich_events(parsed_with_ids(records, keep), entities).select(*keep, *SILVER_COLUMNS)


def label_dimension(spark: SparkSession, tables_dir: str, language: str = "en") -> DataFrame:
    """Entity dimension from the label snapshot table."""
    utc_session(spark)
    return snapshot_entities(read_table(spark, tables_dir, "entity_labels"), language)


def _silver_sql() -> str:
    from changefeed.plans.common import PARSED_EVENTS_SQL

    cols = ", ".join(f'e."{c}"' for c in SILVER_COLUMNS[:-2])
    return "WITH " + PARSED_EVENTS_SQL + f""",
dim AS (
  SELECT qid, COALESCE(max(label) FILTER (WHERE lang = 'en'), '') AS label,
         COALESCE(max(COALESCE(description, '')) FILTER (WHERE lang = 'en'), '') AS "desc"
  FROM entity_labels GROUP BY qid
)
SELECT {cols}, d.label, d."desc"
FROM events e LEFT JOIN dim d ON d.qid = NULLIF(e.qid, '')"""


# DuckDB statement of silver: every record, its entity id and snapshot label.
SILVER_SQL = _silver_sql()
