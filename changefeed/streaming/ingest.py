"""Stream the change topic into the silver table, one idempotent write per micro-batch.

Each micro-batch is parsed, profiled with a single aggregate (rows and
distinct ids), enriched and written into its own ``event_day/stream_id/batch_id``
partitions with dynamic partition overwrite, so a filter on event days skips the
other days' folders.  A micro-batch that Spark replays
after a failure (same stream identity, same batch id) therefore replaces its
own rows instead of appending them twice, and offsets in the checkpoint make
a restarted stream resume where the last run stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changefeed.operators.enrich import batch_profile, enrich_events, pad_metadata
from changefeed.plans.common import silver_events, with_event_day
from changefeed.plans.silver import SILVER_COLUMNS, parsed_with_ids
from changefeed.sources.tables import checkpoint_root, ensure_namespace, overwrite_partitions, path_exists
from changefeed.streaming import partition_settings, with_settings

BATCH_KEYS = ["event_day", "stream_id", "batch_id"]

# Resolves the distinct ids of one micro-batch (a ``qid`` DataFrame) into a
# ``qid, label, desc`` dimension.  A snapshot table ignores its input; a live
# lookup calls the entity service for exactly those ids.
Resolver = Callable[[DataFrame], DataFrame]


def snapshot_resolver(entities: DataFrame) -> Resolver:
    """Resolve ids from a stored dimension (no external calls).

    The dimension is worked out once and stored, since every micro-batch needs
    it, and then cut down to the batch's distinct ids with a semi-join.
    """
    checkpoint_root(entities.sparkSession)
    stored = entities.checkpoint(eager=True)

    def resolve(ids: DataFrame) -> DataFrame:
        return stored.join(ids.select("qid").distinct(), "qid", "left_semi")

    return resolve


def enrich_batch(batch: DataFrame, resolver: Resolver, looked_up: bool = False) -> DataFrame | None:
    """Enrich one parsed (and persisted) micro-batch; None when the batch is empty.

    One aggregate gives the row count and the number of distinct ids; a batch
    without ids gets NULL metadata and makes no lookup.  When ``looked_up`` is
    set the resolved dimension is materialized once, so retried tasks of the
    write never repeat the external calls.  Only events with an id are joined
    to it; the others, most of a usual batch, are neither shuffled nor sorted.
    """
    profile = batch_profile(batch).first()
    if profile["records"] == 0:
        return None
    if profile["distinct_ids"] == 0:
        return pad_metadata(batch)
    ids = batch.select("qid").where(F.col("qid") != "").distinct()
    dim = resolver(ids)
    if looked_up:
        dim = dim.checkpoint(eager=True)
    has_id = F.coalesce(F.col("qid") != "", F.lit(False))
    return enrich_events(batch.where(has_id), dim).unionByName(pad_metadata(batch.where(~has_id)))


def silver_batch_writer(silver: str, resolver: Resolver, stream_id: str,
                        looked_up: bool = False, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function: enrich and write one batch under its id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            enriched = enrich_batch(batch, resolver, looked_up)
            if enriched is None:
                return
            write_batches(enriched.withColumn("batch_id", F.lit(batch_id).cast("long")), silver, stream_id, fmt)
        finally:
            batch.unpersist()

    return write


def ingest_stream(records: DataFrame, resolver: Resolver, silver_path: str, checkpoint: str,
                  stream_id: str = "changes", available_now: bool = True, looked_up: bool = False,
                  namespace: str | None = None, table: str | None = None,
                  shuffle_partitions: int | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Run the topic-to-silver stream into a folder or catalog table; with ``available_now`` it drains the backlog and returns when done.

    ``records`` is a streaming DataFrame of topic records (``key, value`` and
    broker metadata).  When ``namespace`` is given it is created if absent.
    Inside a stream adaptive execution is off, so ``shuffle_partitions`` sets
    the partitions of each micro-batch's joins (scoped to an available-now
    run).
    """
    spark = records.sparkSession
    if namespace and table:
        ensure_namespace(spark, namespace, select=False)
    parsed = parsed_with_ids(records)
    writer = (
        parsed.writeStream.foreachBatch(silver_batch_writer(silver_path, resolver, stream_id, looked_up, fmt))
        .option("checkpointLocation", checkpoint)
        .queryName(f"silver_{stream_id}")
    )
    if not available_now:
        for key, value in partition_settings(shuffle_partitions).items():
            spark.conf.set(key, value)
        return writer.trigger(processingTime="1 minute").start()

    def drain() -> StreamingQuery:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query

    return with_settings(spark, partition_settings(shuffle_partitions), drain)


def register_silver(spark: SparkSession, namespace: str, table: str, silver_path: str) -> None:
    """Register the silver folder as ``namespace.table`` once it holds data."""
    if not path_exists(spark, silver_path):
        return
    ensure_namespace(spark, namespace, select=False)
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{namespace}`.`{table}` USING parquet LOCATION '{silver_path}'")
    spark.catalog.refreshTable(f"`{namespace}`.`{table}`")


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """Silver rows in their fixed column order (batch keys dropped)."""
    return silver_events(spark, silver_path).select(*SILVER_COLUMNS)


def write_batches(silver: DataFrame, target: str, stream_id: str, fmt: str = "parquet") -> None:
    """Write rows that already carry ``batch_id``; each batch id replaces only its own rows."""
    keyed = with_event_day(silver.withColumn("stream_id", F.lit(stream_id))).select(*SILVER_COLUMNS, *BATCH_KEYS)
    overwrite_partitions(keyed, target, BATCH_KEYS, fmt)


def event_log_stream(spark: SparkSession, path: str) -> DataFrame:
    """Captured event logs (one JSON event per line) as a stream of keyless topic records.

    The text source has a fixed schema, and lines are parsed with the fixed
    event schema downstream, exactly like topic values; nothing is inferred.
    """
    lines = spark.readStream.format("text").load(path)
    return lines.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
