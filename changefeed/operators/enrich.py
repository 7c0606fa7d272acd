"""Entity ids and labels: extract, deduplicate, profile and join.

Most events carry no entity id (``""`` or NULL).  Joined on the raw id, all
of them would hash to one reducer; instead each such row gets a salted key
that no entity id can equal (it starts with a NUL character), spreading them
evenly while they still find no match.  Hot entity ids on the event side are
left to AQE's skew-join splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefeed.functions.events import ENTITY_ID_PATTERN, extract_entity_id


def with_entity_id(df: DataFrame, url_col: str = "title_url", pattern: str = ENTITY_ID_PATTERN) -> DataFrame:
    """Add ``qid``: the first id-pattern match in the URL ("" if none, NULL for NULL)."""
    return df.withColumn("qid", extract_entity_id(F.col(url_col), pattern))


def valid_entity_ids(df: DataFrame) -> DataFrame:
    """Project ``qid`` and drop NULL and empty ids."""
    return df.select("qid").where(F.col("qid").isNotNull() & (F.col("qid") != ""))


def distinct_entity_ids(df: DataFrame) -> DataFrame:
    """One row per id with the number of events carrying it (partial counts before the shuffle)."""
    return valid_entity_ids(df).groupBy("qid").agg(F.count(F.lit(1)).alias("events"))


def batch_profile(df: DataFrame) -> DataFrame:
    """Rows and distinct non-empty ids of a batch, as one single-row aggregate."""
    return df.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(F.nullif(F.col("qid"), F.lit(""))).alias("distinct_ids"),
    ).withColumn("has_ids", F.col("distinct_ids") > 0)


def pad_metadata(df: DataFrame) -> DataFrame:
    """Add NULL ``label`` and ``desc`` for a batch that has no ids to look up."""
    return df.withColumn("label", F.lit(None).cast("string")).withColumn("desc", F.lit(None).cast("string"))


def snapshot_entities(labels: DataFrame, language: str = "en") -> DataFrame:
    """Entity dimension ``qid, label, desc`` from a label snapshot.

    One row per entity that has rows in any language: its ``language`` label
    and description verbatim, or "" when it has no row in that language (or a
    NULL description).  Entities absent from the snapshot get no row.
    """
    lang_row = F.col("lang") == F.lit(language)
    return labels.groupBy("qid").agg(
        F.coalesce(F.max(F.when(lang_row, F.col("label"))), F.lit("")).alias("label"),
        F.coalesce(F.max(F.when(lang_row, F.coalesce(F.col("description"), F.lit("")))), F.lit("")).alias("desc"),
    )


SALT_BUCKETS = 1024
_SALT_COLUMNS = ["message_key", "timestamp", "title", "user", "id"]


def join_key(events: DataFrame, qid: str = "qid", buckets: int = SALT_BUCKETS):
    """Join key for the entity dimension: the id, or a salted never-matching key when there is none."""
    spread_cols = [c for c in _SALT_COLUMNS if c in events.columns] or events.columns
    salt = F.pmod(F.xxhash64(*spread_cols), F.lit(buckets)).cast("string")
    return F.coalesce(F.nullif(F.col(qid), F.lit("")), F.concat(F.lit("\u0000"), salt))


def enrich_events(events: DataFrame, entities: DataFrame) -> DataFrame:
    """Left-join events to a unique-per-qid dimension; unmatched rows get NULLs.

    The row count is preserved.  The dimension is never forced into a
    broadcast: AQE chooses broadcast only when the runtime size allows it.
    """
    dim = entities.select(F.col("qid").alias("_dim_qid"), "label", "desc")
    keyed = events.withColumn("_join_key", join_key(events))
    joined = keyed.join(dim, keyed["_join_key"] == dim["_dim_qid"], "left")
    return joined.drop("_dim_qid", "_join_key")
