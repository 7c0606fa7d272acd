"""A stored table of entity labels, so that an entity is looked up only when it has to be.

An id is looked up when it is new, when its label has expired, or when its last
lookup failed long enough ago. Everything else is answered from the table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.operators.enrich import with_entity_id
from changefeed.operators.lookup import lookup_entities, parse_entity_responses, recorded_transport
from changefeed.plans.common import parse_records, topic_records
from changefeed.sources.tables import checkpoint_root, overwrite_partitions, path_exists, read_table, shared_dir

COLUMNS = ["qid", "label", "desc", "labelled_at", "tried_at", "lookups"]
_DDL = "qid STRING, label STRING, desc STRING, labelled_at TIMESTAMP, tried_at TIMESTAMP, lookups BIGINT, part INT"
#: The table is rewritten in this many parts.
PARTS = 32


def read_entity_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored table, empty before the first refresh."""
    return spark.read.schema(_DDL).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], _DDL)


def due_ids(asked: DataFrame, table: DataFrame, now: Column, expires_hours: int = 72, retry_hours: int = 48) -> DataFrame:
    """The distinct ids of ``asked`` that the table cannot answer at the time ``now``.

    A successful lookup lasts ``expires_hours``; a failed one is repeated after ``retry_hours``.
    """
    hours = F.when(F.col("labelled_at").eqNullSafe(F.col("tried_at")), expires_hours).otherwise(retry_hours)
    settled = table.where(F.col("tried_at") + F.make_dt_interval(F.lit(0), hours) > now)
    return asked.where("qid != ''").select("qid").distinct().join(settled.select("qid"), "qid", "left_anti")


def refresh_entity_table(spark: SparkSession, path: str, asked: DataFrame, now: Column, look_up: Callable[[DataFrame], DataFrame],
                         expires_hours: int = 72, retry_hours: int = 48) -> int:
    """Look up the due ids of ``asked`` and fold the answers into the table at ``path``; returns how many were due.

    ``look_up`` takes ids and gives one ``qid, label, desc`` row for each, with NULLs
    where the lookup failed; a failure keeps the label that the table has. Parts of
    the table are replaced one by one, so after a crash the next run looks up only
    the ids of parts that were not replaced yet.
    """
    checkpoint_root(spark)
    due = due_ids(asked, read_entity_table(spark, path), now, expires_hours, retry_hours).checkpoint(eager=True)
    count = due.count()
    if not count:
        return 0
    found = look_up(due).select("qid", F.col("label").alias("new_label"), F.col("desc").alias("new_desc"), F.lit(True).alias("tried"))
    ok = F.col("new_label").isNotNull()
    merged = read_entity_table(spark, path).drop("part").join(found, "qid", "full").select(
        "qid",
        F.when(ok, F.col("new_label")).otherwise(F.col("label")).alias("label"),
        F.when(ok, F.col("new_desc")).otherwise(F.col("desc")).alias("desc"),
        F.when(ok, now).otherwise(F.col("labelled_at")).alias("labelled_at"),
        F.when(F.col("tried"), now).otherwise(F.col("tried_at")).alias("tried_at"),
        (F.coalesce("lookups", F.lit(0)) + F.coalesce(F.col("tried").cast("int"), F.lit(0))).cast("long").alias("lookups"),
        F.pmod(F.xxhash64("qid"), F.lit(PARTS)).cast("int").alias("part"),
    )
    overwrite_partitions(merged.repartition("part"), path, ["part"])
    return count


def logged_answers(log: DataFrame) -> DataFrame:
    """Every id of every logged request, with the texts that it brought (NULL where it failed)."""
    asked = log.select("request_id", "requested_at", F.explode(F.split("ids", r"\|")).alias("qid"))
    return asked.join(parse_entity_responses(log, keep=["request_id"]), ["request_id", "qid"], "left")


def entity_table_refresh(spark: SparkSession, tables_dir: str, expires_hours: int = 72, retry_hours: int = 48) -> DataFrame:
    """Refresh the table at the end of each day of the topic, with logged lookups in place of the service."""
    path = shared_dir(spark, "entity-table")
    records = parse_records(topic_records(spark, tables_dir).withColumn("day", F.to_date("timestamp")), ["day"])
    mentions = with_entity_id(records).where("qid != ''").select("day", "qid").distinct().checkpoint(eager=True)
    log = logged_answers(read_table(spark, tables_dir, "lookup_log")).checkpoint(eager=True)
    latest = F.max(F.struct("requested_at", "request_id", "label", "desc")).alias("latest")
    for (day,) in mentions.select("day").distinct().orderBy("day").collect():
        now = F.lit(f"{day + dt.timedelta(days=1)} 00:00:00").cast("timestamp")
        known = log.where(F.col("requested_at") <= now).groupBy("qid").agg(latest).select("qid", "latest.label", "latest.desc")
        look_up = lambda ids, known=known: lookup_entities(ids, recorded_transport, recordings=known)
        refresh_entity_table(spark, path, mentions.where(F.col("day") == F.lit(day)), now, look_up, expires_hours, retry_hours)
    return read_entity_table(spark, path).select(*COLUMNS)
