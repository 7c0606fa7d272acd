"""Approximate answers from mergeable sketches.

HLL (distinct counts), KLL (quantiles) and frequent-items sketches are built
per task and merged in the shuffle, so memory per group is fixed however many
events a group holds.  Sketches can also be stored and merged later (for
example daily sketches into a weekly answer).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.plans.common import timed_events
from changefeed.plans.quality import lag_seconds

# Sketch sizes: HLL with 2^14 buckets (about 0.8% relative error), KLL with
# k = 2000 (rank error well under 1%), frequent items tracking 10,000 keys
# (count error under 0.04% of the total).
HLL_LG_K = 14
KLL_K = 2000
TOP_ITEMS_TRACKED = 10_000


def distinct_users_per_wiki_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct accounts per day and wiki from HLL sketches."""
    events = timed_events(spark, tables_dir, fields=["timestamp", "user", "wiki"])
    sketches = events.groupBy(F.to_date("event_timestamp").alias("day"), "wiki").agg(
        F.hll_sketch_agg("user", HLL_LG_K).alias("sketch"), F.count("user").alias("with_user")
    )
    estimate = F.when(F.col("with_user") > 0, F.hll_sketch_estimate("sketch")).otherwise(F.lit(0))
    return sketches.select("day", "wiki", estimate.cast("long").alias("users_est"))


def _kll_quantiles(df: DataFrame, group: str, value, qs: list[float], names: list[str]) -> DataFrame:
    agg = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double(value.cast("double"), KLL_K).alias("sketch")
    )
    qcol = F.kll_sketch_get_quantile_double("sketch", F.array(*[F.lit(q) for q in qs]))
    return agg.select(group, "n", *[qcol.getItem(i).alias(name) for i, name in enumerate(names)])


def ingest_lag_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of ingest lag per wiki."""
    events = timed_events(spark, tables_dir, ["timestamp"], ["timestamp", "wiki"])
    return _kll_quantiles(events, "wiki", lag_seconds(), [0.5, 0.95, 0.99], ["p50", "p95", "p99"])


def edit_size_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of edit size change per event type."""
    events = timed_events(spark, tables_dir).where(F.col("length.new").isNotNull())
    change = F.col("length.new") - F.coalesce(F.col("length.old"), F.lit(0))
    return _kll_quantiles(
        events, "type", change, [0.01, 0.25, 0.5, 0.75, 0.99], ["p01", "p25", "p50", "p75", "p99"]
    )


def top_users_approx(spark: SparkSession, tables_dir: str, k: int = 20, min_share: float = 0.005) -> DataFrame:
    """Heaviest accounts from a one-pass frequent-items sketch.

    Reported accounts have an estimated count of at least ``min_share`` of all
    events plus the sketch's error bound, so every reported account truly
    holds at least ``min_share``; accounts above 5% always make the list.
    """
    events = timed_events(spark, tables_dir).where(F.col("user").isNotNull())
    agg = events.agg(
        F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k(user, {k}, {TOP_ITEMS_TRACKED})").alias("top"),
    )
    items = agg.select("total", F.inline("top"))
    slack = 4.0 / TOP_ITEMS_TRACKED
    return items.where(F.col("count") >= F.col("total") * (min_share + slack)).select(
        F.col("item").alias("user"), F.col("count").cast("long").alias("events_est")
    )
