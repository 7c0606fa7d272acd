"""Keep gold current by folding each new batch into the days it touches.

Every batch's window counts are stored by day, stream id and batch id, where a
repeated delivery replaces the earlier copy, and a merge opens only the files of the
days that it touches. The days that the batch touches are
then summed anew from all stored counts and replace the same days of gold. So
batches may arrive in any order, again, or from a new stream whose ids start at
0, and a crash at any point is mended by delivering the batch again. Usable as a
``foreachBatch`` function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.operators.windows import GOLD_COLUMNS, GOLD_DDL, gold_from_events
from changefeed.sources.tables import overwrite_partitions, path_exists

PARTITION = "window_day"
GROUP = ["window_start_timestamp", "window_end_timestamp", "wiki", "is_bot", "type"]
_GOLD_DDL = f"{GOLD_DDL}, {PARTITION} DATE"
_COUNTS_DDL = f"{_GOLD_DDL}, stream_id STRING, batch_id BIGINT"


def _batch_counts(gold_path: str) -> str:
    return f"{gold_path.rstrip('/')}/_batch_counts"


def _ledger(gold_path: str) -> str:
    return f"{gold_path.rstrip('/')}/_merged_batches"


def is_merged(spark: SparkSession, gold_path: str, batch_id: int, stream_id: str = "default") -> bool:
    """Whether this batch of this stream is recorded as part of gold."""
    if not path_exists(spark, _ledger(gold_path)):
        return False
    merged = spark.read.schema("stream_id STRING, batch_id BIGINT").parquet(_ledger(gold_path))
    return not merged.where((F.col("stream_id") == stream_id) & (F.col("batch_id") == batch_id)).isEmpty()


def merge_batch(spark: SparkSession, gold_path: str, events: DataFrame, batch_id: int, size: str = "5 minutes",
                slide: str = "2 minutes", stream_id: str = "default") -> bool:
    """Fold parsed ``events`` of one batch into gold; False when this batch was merged before."""
    if is_merged(spark, gold_path, batch_id, stream_id):
        return False
    counts = gold_from_events(events, size, slide).withColumns(
        {PARTITION: F.to_date("window_start_timestamp"), "stream_id": F.lit(stream_id), "batch_id": F.lit(batch_id).cast("long")}
    )
    overwrite_partitions(counts, _batch_counts(gold_path), [PARTITION, "stream_id", "batch_id"])
    stored = spark.read.schema(_COUNTS_DDL).parquet(_batch_counts(gold_path))
    own = (F.col("stream_id") == stream_id) & (F.col("batch_id") == batch_id)
    days = [row[PARTITION] for row in stored.where(own).select(PARTITION).distinct().collect()]
    if days:
        current = stored.where(F.col(PARTITION).isin(days)).groupBy(*GROUP, PARTITION).agg(F.sum("event_count").alias("event_count"))
        overwrite_partitions(current, gold_path, [PARTITION])
    spark.createDataFrame([(stream_id, batch_id)], "stream_id string, batch_id long").write.mode("append").parquet(_ledger(gold_path))
    return True


def read_gold(spark: SparkSession, gold_path: str) -> DataFrame:
    """Gold rows in the gold column order."""
    return spark.read.schema(_GOLD_DDL).parquet(gold_path).select(*GOLD_COLUMNS)
