"""Labels as of a record's arrival, on hand-written questions and answers."""

from __future__ import annotations

from changefeed.operators.backfill import answers_as_of, fill_labels
from changefeed.plans.backfill import SILVER_LABEL_BACKFILL_SQL, silver_label_backfill
from oracle import assert_same

ANSWERS = [
    (1, "Q1", "10:00:00", "first"),
    (2, "Q1", "10:30:00", "second"),
    (3, "Q1", "10:30:00", "tie"),
    (4, "Q1", "14:00:00", ""),
    (9, "Q2", "12:00:00", "later tie"),
    (8, "Q2", "12:00:00", "later"),
]


def _answers(spark):
    rows = spark.createDataFrame(ANSWERS, "request_id long, qid string, t string, label string")
    return rows.selectExpr("request_id", "qid", "label", "'d' as desc", "cast('2026-03-05 ' || t as timestamp) as requested_at")


def _silver(spark, asked):
    rows = spark.createDataFrame(asked, "id long, qid string, t string")
    return rows.selectExpr("id", "qid", "cast('2026-03-05 ' || t as timestamp) as broker_ts", "'old' as label", "'old' as desc")


def test_latest_answer_before_or_first_after(spark):
    asked = [
        (1, "Q1", "09:59:59"), (2, "Q1", "10:00:00"), (3, "Q1", "10:29:59"), (4, "Q1", "10:30:00"), (5, "Q1", "13:59:00"),
        (6, "Q1", "23:00:00"), (7, "Q2", "01:00:00"), (8, "Q3", "12:00:00"), (9, None, "12:00:00"), (10, "", "12:00:00"), (2, "Q1", "10:00:00"),
    ]
    rows = fill_labels(_silver(spark, asked), _answers(spark)).collect()
    assert len(rows) == len(asked)
    assert {row["id"]: (row["label"], row["backfilled"]) for row in rows} == {
        1: ("first", True), 2: ("first", False), 3: ("first", False), 4: ("tie", False), 5: ("tie", False),
        6: ("", False), 7: ("later", True), 8: (None, False), 9: (None, False), 10: (None, False),
    }


def test_later_answers_change_only_rows_without_one(spark):
    asked = [(i, "Q1", f"{i:02d}:15:00") for i in range(14)] + [(99, "Q2", "01:00:00")]
    early = fill_labels(_silver(spark, asked), _answers(spark).where("request_id <= 3"))
    late = fill_labels(early, _answers(spark))
    before, after = ({row["id"]: row for row in rows.collect()} for rows in (early, late))
    assert before[99]["label"] is None and after[99]["label"] == "later"
    assert {i: row for i, row in before.items() if i != 99} == {i: row for i, row in after.items() if i != 99}


def test_no_range_join(spark):
    plan = answers_as_of(_silver(spark, [(1, "Q1", "01:00:00")]).withColumnRenamed("broker_ts", "at"), _answers(spark))._jdf.queryExecution().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_backfilled_silver_matches_duckdb(spark, sf_mid, odd_dir):
    for tables in (sf_mid, odd_dir):
        assert_same(silver_label_backfill(spark, tables), tables, SILVER_LABEL_BACKFILL_SQL)
