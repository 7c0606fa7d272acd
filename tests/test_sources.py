"""Sources and sinks: file-backed topic stream, record publishing, schema-evolving appends."""

from __future__ import annotations

import json
import uuid

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from changefeed.sources.tables import append_silver, ensure_namespace, overwrite_partitions, publish_records, scan_table
from changefeed.sources.topic import TOPIC_RECORD_DDL, read_event_stream


def test_file_backed_topic_stream(spark, scratch):
    rows = [(b"k", json.dumps({"id": i, "wiki": "w"}).encode(), "t", 0, i, None, 0) for i in range(5)]
    spark.createDataFrame(rows, TOPIC_RECORD_DDL).write.parquet(f"{scratch}/topic")
    stream = read_event_stream(spark, "parquet", path=f"{scratch}/topic")
    assert stream.isStreaming and stream.schema.simpleString() == spark.createDataFrame([], TOPIC_RECORD_DDL).schema.simpleString()
    query = stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/ck").trigger(
        availableNow=True
    ).start(f"{scratch}/out")
    query.awaitTermination()
    assert sorted(r.offset for r in spark.read.parquet(f"{scratch}/out").collect()) == [0, 1, 2, 3, 4]


def test_publish_records_round_trip(spark, scratch):
    df = spark.createDataFrame([("2026-03-05T00:00:00.000000", '{"id": 1}'), ("2026-03-05T00:00:01.000000", "é")],
                               "key string, value string")
    publish_records(df, "parquet", path=f"{scratch}/records")
    back = spark.read.parquet(f"{scratch}/records")
    assert dict(back.dtypes) == {"key": "binary", "value": "binary"}
    got = sorted((r.key.decode(), r.value.decode()) for r in back.collect())
    assert got == sorted(tuple(r) for r in df.collect())


def test_append_gains_columns_by_name(spark, scratch):
    ensure_namespace(spark, "changefeed_tests", select=False)
    table = f"changefeed_tests.t_{uuid.uuid4().hex[:8]}"
    first = spark.createDataFrame([(1, "a")], "id long, wiki string")
    second = spark.createDataFrame([("b", 2, "x")], "wiki string, id long, label string")
    append_silver(spark, first, table, f"{scratch}/table")
    append_silver(spark, second, table, f"{scratch}/table")
    rows = sorted(tuple(r) for r in scan_table(spark, table).select("id", "wiki", "label").collect())
    assert rows == [(1, "a", None), (2, "b", "x")]
    assert scan_table(spark, table).columns == ["id", "wiki", "label"]


@pytest.mark.parametrize("named", [False, True])
def test_partitions_are_written_without_sorting_a_task(spark, scratch, named):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    open_files = F.udf(lambda _: TaskContext.get().getLocalProperty(setting))
    rows = spark.range(100).select("id", open_files("id").alias("open_files"), (F.col("id") % 40).alias("part"))
    target = f"parts_{uuid.uuid4().hex[:8]}" if named else f"{scratch}/parts"
    overwrite_partitions(rows, target, ["part"])
    written = scan_table(spark, target).collect()
    assert sorted((row["id"], row["part"]) for row in written) == [(i, i % 40) for i in range(100)]
    assert all(int(row["open_files"] or 0) > 1 for row in written)
    assert spark.conf.get(setting, "0") == "0"
