"""Gap-based sessions that stay balanced when one account holds most events.

Events of one account and second are counted together before anything is
sorted, so at most one row per second and wiki is left of a busy account.
Phase one then splits these counts into hour buckets and cuts sessions inside
every (account, bucket) with an ordered window.  Phase two orders the partial sessions of each
account (one row per partial session, not per event) and joins neighbours
whose gap is within the limit.  The result is exactly the sessions a single
ordered pass over all events would give.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(events: DataFrame, key: str = "user", time_col: str = "timestamp", gap_seconds: int = 1800,
               bucket_seconds: int = 3600, distinct_col: str | None = "wiki") -> DataFrame:
    """Sessions per ``key``: a new session starts after more than ``gap_seconds`` of inactivity.

    ``time_col`` holds whole epoch seconds; events at equal times share a
    session.  Output: ``key, session_start, session_end`` (epoch seconds),
    ``events`` and, with ``distinct_col``, ``distinct`` (its distinct non-NULL
    values in the session).
    """
    t = F.col(time_col)
    cols = [key, time_col] + ([distinct_col] if distinct_col else [])
    seconds = events.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    base = seconds.withColumn("_bucket", F.floor(t / bucket_seconds))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(time_col)
    cut = F.when(t - F.lag(t).over(in_bucket) > gap_seconds, 1).otherwise(0)
    running = in_bucket.rowsBetween(Window.unboundedPreceding, 0)
    parts = (
        base.withColumn("_cut", cut)
        .withColumn("_part", F.sum("_cut").over(running))
        .groupBy(key, "_bucket", "_part")
        .agg(
            F.min(time_col).alias("_start"),
            F.max(time_col).alias("_end"),
            F.sum("_n").alias("_events"),
            *([F.collect_set(distinct_col).alias("_values")] if distinct_col else []),
        )
    )
    by_start = Window.partitionBy(key).orderBy("_start", "_bucket")
    joined = parts.withColumn(
        "_cut", F.when(F.col("_start") - F.lag("_end").over(by_start) > gap_seconds, 1).otherwise(0)
    ).withColumn("_session", F.sum("_cut").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    aggs = [
        F.min("_start").alias("session_start"),
        F.max("_end").alias("session_end"),
        F.sum("_events").alias("events"),
    ]
    if distinct_col:
        aggs.append(F.size(F.array_distinct(F.flatten(F.collect_list("_values")))).cast("long").alias("distinct"))
    return joined.groupBy(key, "_session").agg(*aggs).drop("_session")
