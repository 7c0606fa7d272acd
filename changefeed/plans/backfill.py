"""Fill the labels of stored silver from the log of entity lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, IntegerType, LongType, StructField, StructType, TimestampType

from changefeed.operators.backfill import fill_labels
from changefeed.operators.enrich import pad_metadata
from changefeed.operators.lookup import parse_entity_responses
from changefeed.plans.common import PARSED_EVENTS_SQL, SILVER_SCHEMA, topic_records
from changefeed.plans.lookups import PARSED_RESPONSES_SQL
from changefeed.plans.silver import parsed_with_ids
from changefeed.sources.tables import overwrite_partitions, read_table, scan_table, shared_dir

ARRIVAL_DAY = "arrival_day"
#: Silver with each record's place in the topic and arrival time, stored by day of arrival.
ARRIVALS_SCHEMA = StructType([
    StructField("partition", IntegerType()), StructField("offset", LongType()), StructField("broker_ts", TimestampType()), *SILVER_SCHEMA.fields,
    StructField("answered_at", TimestampType()), StructField("backfilled", BooleanType()), StructField(ARRIVAL_DAY, DateType()),
])


def write_arrivals(records: DataFrame, path: str) -> None:
    """Store topic records as silver that waits for its labels, replacing the days of arrival that they touch."""
    silver = parsed_with_ids(records.withColumnRenamed("timestamp", "broker_ts"), ["partition", "offset", "broker_ts"])
    overwrite_partitions(pad_metadata(silver).withColumn(ARRIVAL_DAY, F.to_date("broker_ts")), path, [ARRIVAL_DAY])


def backfill_silver(spark: SparkSession, path: str, answers: DataFrame) -> DataFrame:
    """Fill the stored rows' labels from ``answers`` and return the table.

    Each day of arrival is replaced as a whole when its new files are complete, so
    a crash leaves days as they were or filled, and a repeated run mends the rest.
    """
    silver = scan_table(spark, path, ARRIVALS_SCHEMA)
    overwrite_partitions(fill_labels(silver, answers).hint("rebalance", ARRIVAL_DAY), path, [ARRIVAL_DAY])
    return scan_table(spark, path, ARRIVALS_SCHEMA)


def silver_label_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored record with the label known when it arrived, or else the first one looked up later."""
    path = shared_dir(spark, "silver-arrivals")
    write_arrivals(topic_records(spark, tables_dir), path)
    answers = parse_entity_responses(read_table(spark, tables_dir, "lookup_log"), "en", ["request_id", "requested_at"])
    return backfill_silver(spark, path, answers).select("partition", "offset", "qid", "label", "desc", "answered_at", "backfilled")


# DuckDB statement of the filled labels.
SILVER_LABEL_BACKFILL_SQL = "WITH " + PARSED_EVENTS_SQL + "," + PARSED_RESPONSES_SQL.replace("lookup_responses", "lookup_log") + """,
known AS (SELECT * FROM answers QUALIFY row_number() OVER (PARTITION BY qid, requested_at ORDER BY request_id DESC) = 1),
first AS (SELECT * FROM answers QUALIFY row_number() OVER (PARTITION BY qid ORDER BY requested_at, request_id) = 1)
SELECT e."partition", e."offset", e.qid, CASE WHEN k.qid IS NULL THEN f.label ELSE k.label END AS label,
       CASE WHEN k.qid IS NULL THEN f."desc" ELSE k."desc" END AS "desc", COALESCE(k.requested_at, f.requested_at) AS answered_at,
       k.qid IS NULL AND f.qid IS NOT NULL AS backfilled
FROM events e ASOF LEFT JOIN known k ON k.qid = NULLIF(e.qid, '') AND k.requested_at <= e.broker_ts
LEFT JOIN first f ON f.qid = NULLIF(e.qid, '')"""
