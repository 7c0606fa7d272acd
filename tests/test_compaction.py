"""Compaction of silver: fewer files, the same rows, and no harm from crashes or repeated batches."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from changefeed.plans.common import SILVER_SCHEMA
from changefeed.plans.silver import build_silver
from changefeed.sources import compaction
from changefeed.streaming.ingest import read_silver, write_batches

DAY = 1_772_668_800


def _write(spark, folder, batches, stream="s"):
    """Made-up edits, ten per batch on two days, each titled by its batch."""
    rows = [(json.dumps({"timestamp": DAY + 86_400 * (i % 2), "title": f"{stream}{batch}-{i}"}), batch) for batch in batches for i in range(10)]
    records = spark.createDataFrame(rows, "text string, batch_id long").selectExpr("cast(null as binary) as key", "cast(text as binary) as value", "batch_id")
    write_batches(build_silver(records, spark.createDataFrame([], "qid string, label string, desc string"), ["batch_id"]), folder, stream)


def _titles(spark, folder):
    return sorted(row["title"] for row in read_silver(spark, folder).collect())


def _files(spark, folder):
    """How many files hold the rows."""
    return read_silver(spark, folder).select(F.input_file_name()).distinct().count()


def _expected(batches, stream="s"):
    return [f"{stream}{batch}-{i}" for batch in batches for i in range(10)]


def test_rows_stay_and_files_get_fewer(spark, scratch):
    folder = f"{scratch}/silver"
    _write(spark, folder, range(6))
    _write(spark, folder, range(2), "t")
    before = _files(spark, folder)
    assert compaction.compact(spark, folder, SILVER_SCHEMA) == 6
    assert _files(spark, folder) < before
    assert _titles(spark, folder) == sorted(_expected(range(6)) + _expected(range(2), "t"))

    _write(spark, folder, [5])  # the latest batch again, as after a crash
    _write(spark, folder, [2])  # even one that a segment holds
    assert _titles(spark, folder) == sorted(_expected(range(6)) + _expected(range(2), "t"))
    _write(spark, folder, range(6, 9))
    grown = _files(spark, folder)
    assert compaction.compact(spark, folder, SILVER_SCHEMA) == 3
    assert _files(spark, folder) < grown
    assert compaction.compact(spark, folder, SILVER_SCHEMA) == 0
    assert _titles(spark, folder) == sorted(_expected(range(9)) + _expected(range(2), "t"))


def test_a_crash_before_the_switch_changes_nothing(spark, scratch, monkeypatch):
    folder = f"{scratch}/silver"
    _write(spark, folder, range(3))
    with monkeypatch.context() as broken:
        broken.setattr(compaction, "_LIST_DDL", "made-up crash")
        with pytest.raises(Exception):
            compaction.compact(spark, folder, SILVER_SCHEMA)
    assert _titles(spark, folder) == sorted(_expected(range(3)))
    assert compaction.compact(spark, folder, SILVER_SCHEMA) == 2
    assert _titles(spark, folder) == sorted(_expected(range(3)))
