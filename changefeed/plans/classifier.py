"""Learn which accounts are bots from how they behave.

Features describe an account's activity only (volume, spread over wikis and
hours, event types, edit sizes, comments, namespaces); the bot flag, the
account name and anything derived from them are never features.  The flag
serves as the label: an account is a bot when most of its flagged events say
so.  Accounts whose name hashes (CRC-32 of the UTF-8 bytes) to a multiple of
five are held out of training so the score can be judged on unseen accounts.

The model is a random forest (200 trees, depth 6): on held-out accounts it
ranked bots better than boosted trees or a logistic regression on the same
features.  Training is distributed by Spark ML; features are one row per
account, stored before training, so that its steps do not parse the topic again.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.plans.common import timed_events
from changefeed.sources.tables import checkpoint_root

FEATURES = [
    "log_events", "wikis", "wiki_share_top", "share_edit", "share_new", "share_log", "share_categorize",
    "minor_share", "patrolled_share", "main_namespace_share", "mean_comment_len", "empty_comment_share",
    "mean_abs_change", "active_hours", "events_per_hour", "hours_of_day", "title_repeat",
]


def held_out(user) -> F.Column:
    """Accounts kept out of training: CRC-32 of the name's UTF-8 bytes divisible by 5."""
    return F.crc32(F.encode(user, "UTF-8")) % 5 == 0


def account_features(events: DataFrame) -> DataFrame:
    """One row per account with behaviour features and the majority bot label."""
    typ = F.col("type")
    change = F.abs(F.col("length.new") - F.coalesce(F.col("length.old"), F.lit(0)))
    per_user = events.where(F.col("user").isNotNull()).groupBy("user").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("wiki").alias("wikis"),
        F.avg((typ == "edit").cast("double")).alias("share_edit"),
        F.avg((typ == "new").cast("double")).alias("share_new"),
        F.avg((typ == "log").cast("double")).alias("share_log"),
        F.avg((typ == "categorize").cast("double")).alias("share_categorize"),
        F.avg(F.col("minor").cast("double")).alias("minor_share"),
        F.avg(F.col("patrolled").cast("double")).alias("patrolled_share"),
        F.avg((F.col("namespace") == 0).cast("double")).alias("main_namespace_share"),
        F.avg(F.length("comment").cast("double")).alias("mean_comment_len"),
        F.avg((F.coalesce(F.col("comment"), F.lit("")) == "").cast("double")).alias("empty_comment_share"),
        F.avg(change.cast("double")).alias("mean_abs_change"),
        F.count_distinct(F.date_trunc("hour", "event_timestamp")).alias("active_hours"),
        F.count_distinct(F.hour("event_timestamp")).alias("hours_of_day"),
        F.count_distinct("title").alias("titles"),
        F.count(F.when(F.col("bot").isNotNull(), 1)).alias("flagged"),
        F.count(F.when(F.col("bot"), 1)).alias("flagged_bot"),
    )
    top_wiki = (
        events.where(F.col("user").isNotNull()).groupBy("user", "wiki").agg(F.count(F.lit(1)).alias("c"))
        .groupBy("user").agg(F.max("c").alias("top_wiki_events"))
    )
    return (
        per_user.join(top_wiki, "user")
        .withColumn("log_events", F.log1p("events"))
        .withColumn("wiki_share_top", F.col("top_wiki_events") / F.col("events"))
        .withColumn("events_per_hour", F.col("events") / F.col("active_hours"))
        .withColumn("title_repeat", F.col("events") / F.greatest(F.col("titles"), F.lit(1)))
        .withColumn("label", F.col("flagged_bot") * 2 > F.col("flagged"))
        .fillna(-1.0, [c for c in FEATURES])
    )


def bot_account_classifier(spark: SparkSession, tables_dir: str, seed: int = 7) -> DataFrame:
    """Score every account with a flagged event: ``user, label, p_bot``."""
    accounts = account_features(timed_events(spark, tables_dir)).where(F.col("flagged") > 0)
    checkpoint_root(spark)
    accounts = accounts.withColumn("label_num", F.col("label").cast("double")).checkpoint(eager=True)
    training = accounts.where(~held_out(F.col("user")))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep"),
        RandomForestClassifier(labelCol="label_num", featuresCol="features", numTrees=200, maxDepth=6, seed=seed),
    ]).fit(training)
    scored = model.transform(accounts)
    return scored.select("user", "label", vector_to_array("probability").getItem(1).alias("p_bot"))
