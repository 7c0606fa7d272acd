"""Session settings that hold for one piece of work."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")


def with_settings(spark: SparkSession, settings: dict[str, str], run: Callable[[], T]) -> T:
    """Run ``run`` with session settings in force, then put the previous values back.

    A stream copies the session's settings when it starts and keeps them;
    callers that block until the stream ends use this to scope settings such
    as the number of state partitions to that one run.
    """
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        return run()
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
