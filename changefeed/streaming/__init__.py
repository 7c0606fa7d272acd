"""Structured Streaming jobs: ingest to silver, watermarked windows, dedup, totals, sessions."""

from __future__ import annotations

from changefeed.settings import with_settings

__all__ = ["SHUFFLE_PARTITIONS", "partition_settings", "with_settings"]

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def partition_settings(shuffle_partitions: int | None) -> dict[str, str]:
    """Settings that fix the shuffle and state partitions of a new stream (none when not given)."""
    return {SHUFFLE_PARTITIONS: str(shuffle_partitions)} if shuffle_partitions else {}
