"""Labels as they were known at a given time, from the log of all lookups.

An as-of join without a range join: questions and answers of an entity are cut by
hour. Within an hour a running maximum finds the latest answer; what was known
before the hour, and the entity's very first answer, come from a table of one row
per entity and hour. So an entity that is mentioned or looked up all the time never
meets in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changefeed.operators.enrich import join_key

_FOUND = ["label", "desc", "answered_at", "backfilled"]


def answers_as_of(asked: DataFrame, answers: DataFrame) -> DataFrame:
    """For each distinct ``qid`` and time ``at``, the label known then, or else the first one known later.

    ``answers`` has ``qid, label, desc, requested_at, request_id``. Of answers at
    the same time, the larger ``request_id`` counts as later. Returns ``qid, at,
    label, desc, answered_at`` and ``backfilled`` (the answer came later than
    ``at``); questions about ids without any answer give no row.
    """
    answer = F.struct("requested_at", "request_id", "label", "desc").alias("answer")
    known = answers.where("qid is not null and requested_at is not null").select("qid", F.col("requested_at").alias("at"), answer)
    questions = asked.where("qid is not null and at is not null").select("qid", "at").distinct()
    both = known.unionByName(questions.withColumn("answer", F.lit(None).cast(known.schema["answer"].dataType)))
    both = both.withColumn("hour", F.date_trunc("hour", "at"))

    earlier = Window.partitionBy("qid").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (
        both.groupBy("qid", "hour").agg(F.min("answer").alias("first"), F.max("answer").alias("last"))
        .select("qid", "hour", F.max("last").over(earlier).alias("before"), F.min("first").over(Window.partitionBy("qid")).alias("first"))
    )
    # The frame takes in rows at the same time, so an answer counts from its own instant on.
    so_far = Window.partitionBy("qid", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    told = both.withColumn("in_hour", F.max("answer").over(so_far)).where("answer is null").join(hours, ["qid", "hour"])
    found = told.withColumn("on_arrival", F.coalesce("in_hour", "before")).withColumn("taken", F.coalesce("on_arrival", "first"))
    return found.where("taken is not null").select(
        "qid", "at", "taken.label", "taken.desc", F.col("taken.requested_at").alias("answered_at"), F.col("on_arrival").isNull().alias("backfilled")
    )


def fill_labels(silver: DataFrame, answers: DataFrame, arrived: str = "broker_ts") -> DataFrame:
    """Silver rows with the label known at their arrival, or else the first one known later.

    Replaces ``label`` and ``desc`` and adds ``answered_at`` and ``backfilled``;
    nothing else changes. Rows without an id, or whose id was never answered, get
    NULL labels. Running it again with more answers changes only rows that had no
    label on arrival.
    """
    rest = [name for name in silver.columns if name not in _FOUND]
    found = answers_as_of(silver.select("qid", F.col(arrived).alias("at")).where("qid != ''"), answers)
    found = found.select(F.col("qid").alias("_known_qid"), F.col("at").alias("_known_at"), *_FOUND)
    keyed = silver.select(*rest).withColumn("_join_key", join_key(silver.select(*rest)))
    joined = keyed.join(found, (F.col("_join_key") == F.col("_known_qid")) & (F.col(arrived) == F.col("_known_at")), "left")
    return joined.select(*rest, "label", "desc", "answered_at", F.coalesce("backfilled", F.lit(False)).alias("backfilled"))
