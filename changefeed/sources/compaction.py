"""Merge the small files that many micro-batches leave in a silver folder.

Batches lie in ``event_day/stream_id/batch_id`` folders. Compaction copies all but
each stream's latest batch into a segment, with few files a day, and then adds one
small file to the folder's list of segments. That file is the switch: readers take
the listed segments, and batches only from behind those that the segments hold. So
they see all old files or all new ones, a crash before the switch leaves an unused
segment and changes nothing, and ingestion can go on meanwhile. The latest batch is
left alone because it may still be written, or be delivered again. Batch folders
behind the switch are no longer read and may be removed by whoever owns the storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from changefeed.sources.tables import path_exists

_DAY = StructField("event_day", DateType())
_LIST_DDL = "segment STRING, stream_id STRING, batch_id BIGINT"


def _segments(folder: str) -> str:
    return f"{folder.rstrip('/')}/_segments"


def _list(folder: str) -> str:
    return f"{folder.rstrip('/')}/_segment_list"


def _merged(spark: SparkSession, folder: str) -> tuple[list[str], dict[str, int]]:
    """Listed segments, and per stream the last batch that they hold."""
    if not path_exists(spark, _list(folder)):
        return [], {}
    rows = spark.read.schema(_LIST_DDL).parquet(_list(folder)).collect()  # one row per compaction and stream
    last: dict[str, int] = {}
    for row in rows:
        last[row["stream_id"]] = max(row["batch_id"], last.get(row["stream_id"], row["batch_id"]))
    return sorted({row["segment"] for row in rows}), last


def _up_to(last: dict[str, int]) -> Column:
    """Whether a batch is among the given streams' batches up to the given ones."""
    found = F.lit(False)
    for stream, batch in last.items():
        found |= (F.col("stream_id") == stream) & (F.col("batch_id") <= batch)
    return found


def _batches(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    keys = [_DAY, StructField("stream_id", StringType()), StructField("batch_id", LongType())]
    return spark.read.schema(StructType([*schema.fields, *keys])).parquet(folder)


def is_compacted(spark: SparkSession, folder: str) -> bool:
    """Whether the folder has segments, so that its batch folders alone are not the table."""
    return path_exists(spark, _list(folder))


def read_compacted(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """All rows of a silver folder, with ``event_day``: listed segments and the batches behind them."""
    segments, last = _merged(spark, folder)
    columns = [*schema.names, _DAY.name]
    rows = _batches(spark, folder, schema).where(~_up_to(last)).select(*columns)
    if segments:
        stored = spark.read.schema(StructType([*schema.fields, StructField("segment", StringType()), _DAY])).parquet(_segments(folder))
        rows = rows.union(stored.where(F.col("segment").isin(segments)).select(*columns))
    return rows


def compact(spark: SparkSession, folder: str, schema: StructType) -> int:
    """Merge the batches that no segment holds yet, each stream's latest excepted; returns how many batches there were.

    One compaction may run at a time on a folder.
    """
    _, last = _merged(spark, folder)
    waiting = _batches(spark, folder, schema).where(~_up_to(last))
    ids = waiting.select("stream_id", "batch_id").distinct()
    latest = ids.groupBy("stream_id").agg(F.max("batch_id").alias("latest"))
    done = ids.join(latest, "stream_id").where("batch_id < latest").groupBy("stream_id").agg(F.max("batch_id").alias("batch_id"), F.count("*").alias("n")).collect()
    if not done:
        return 0
    segment = uuid.uuid4().hex
    rows = waiting.where(_up_to({row["stream_id"]: row["batch_id"] for row in done})).select(*schema.names, _DAY.name)
    rows.hint("rebalance", _DAY.name).write.partitionBy(_DAY.name).parquet(f"{_segments(folder)}/segment={segment}")
    listed = spark.createDataFrame([(segment, row["stream_id"], row["batch_id"]) for row in done], _LIST_DDL)
    listed.coalesce(1).write.mode("append").parquet(_list(folder))
    return sum(row["n"] for row in done)
