"""Gapless numbers within keys of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one key are counted and numbered in this many hash buckets.
KEY_BUCKETS = 1024


def numbered_within(rows: DataFrame, key: str, identity: list[str]) -> DataFrame:
    """Add `number`, which counts the rows of each key from 0 without gaps.

    A key may hold most of the table: its rows are spread over hash buckets of
    the `identity` columns, numbered there, and shifted by the sizes of the
    buckets before. `rows` is read twice, so store it first if it is costly.
    """
    rows = rows.withColumn("number_bucket", F.pmod(F.xxhash64(*identity), F.lit(KEY_BUCKETS)))
    before = Window.partitionBy(key).orderBy("number_bucket")
    starts = rows.groupBy(key, "number_bucket").agg(F.count("*").alias("n")).select(key, "number_bucket", (F.sum("n").over(before) - F.col("n")).alias("number_start"))
    within = Window.partitionBy(key, "number_bucket").orderBy(*identity)
    return rows.join(starts, [key, "number_bucket"]).withColumn("number", F.col("number_start") + F.row_number().over(within) - 1).drop("number_bucket", "number_start")
