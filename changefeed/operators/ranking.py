"""Top-k per group that stays balanced when one group holds most rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, groups: list[str], order: list[Column], k: int,
                    spread_by: str | None = None, spreads: int = 64, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order``, numbered from 1.

    With ``spread_by`` the ranking runs in two phases: first within
    ``(groups, hash(spread_by) % spreads)``, keeping ``k`` rows of each part,
    then over the at most ``k * spreads`` survivors of each group.  A hot group
    is thus ranked by many tasks instead of one.  ``order`` must be total
    (end with a unique tie-break) for ranks to be deterministic.
    """
    if spread_by is not None:
        part = F.pmod(F.xxhash64(spread_by), F.lit(spreads))
        first = Window.partitionBy(*groups, part).orderBy(*order)
        df = df.withColumn("_pre", F.row_number().over(first)).where(F.col("_pre") <= k).drop("_pre")
    final = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(final).cast("int")).where(F.col(rank_col) <= k)
