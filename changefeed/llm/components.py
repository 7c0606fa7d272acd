"""Connected components of a link table, computed with joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefeed.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node that it can reach.

    `links` has two columns of one orderable type, each row linking two nodes;
    direction, repeats and self-links do not matter, and rows with a null are
    ignored. Returns `node` and `component`, one row per node of a link between
    two different nodes.

    Each round hangs every node's larger neighbours below its smallest one, then
    does the same with its smaller neighbours, until every node hangs directly
    below the smallest of its component. Hubs are pre-aggregated, and every
    round is stored, so that plans stay short.
    """
    a, b = (F.col(name) for name in links.columns)
    tree = stored(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")).distinct(), "links")
    state = _state(tree)
    while True:
        tree = stored(_hang_smaller(_hang_larger(tree)), "links")
        before, state = state, _state(tree)
        if state == before:
            break
    roots = tree.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return tree.select("node", F.col("parent").alias("component")).union(roots)


def _state(tree: DataFrame) -> tuple:
    return tuple(tree.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "parent"))).first())


def _hang_larger(tree: DataFrame) -> DataFrame:
    neighbours = tree.union(tree.select("parent", "node"))
    lowest = neighbours.groupBy(F.col("node").alias("parent")).agg(F.min("parent").alias("lowest"))
    return tree.join(lowest, "parent").select("node", F.least("lowest", "parent").alias("parent"))


def _hang_smaller(tree: DataFrame) -> DataFrame:
    lowest = tree.groupBy("node").agg(F.min("parent").alias("lowest"))
    moved = tree.join(lowest, "node").where("parent != lowest").select(F.col("parent").alias("node"), F.col("lowest").alias("parent"))
    return moved.union(lowest).distinct()
