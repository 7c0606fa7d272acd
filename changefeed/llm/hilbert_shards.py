"""Shards cut from documents in Hilbert-curve order.

Several metadata columns are quantised to a grid, and the grid cells are
ordered along a Hilbert curve, which keeps neighbouring cells together. Runs of
that order become shards, so each shard spans a narrow range of every column and
a reader can skip whole files on any of them.
"""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from changefeed.llm.numbering import numbered_within
from changefeed.llm.tables import stored
from changefeed.sources.tables import read_table


def hilbert_shards(documents: DataFrame, shards: int = 24, dimensions: tuple[str, ...] = ("lang", "source", "size"), bits: int = 5) -> DataFrame:
    """Assign every document to one of `shards` runs of the curve, equal in rows.

    `dimensions` names columns to quantise into 2**`bits` levels each; `size` is
    the text's UTF-8 bytes plus 8 unless the documents have such a column.
    Returns `doc_id`, `size`, `text_crc32`, `law` ("rows": shard sizes differ by
    one row at most), `shard`, `slot` (position in the shard, from 0),
    `grown_shard` (null: cuts move when shards are added) and `curve_index`.

    A null text counts as empty; a null in a dimension gets the lowest level.
    Repeated rows each get a slot of their own.
    """
    if len(dimensions) * bits > 31:
        raise ValueError(f"{len(dimensions)} dimensions of {bits} bits do not fit a cell number of 31 bits")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    size = (F.octet_length(text) + 8).cast("long")
    points = [F.col(f"`{name}`") if name in documents.columns else size for name in dimensions]
    kinds = [documents.schema[name].dataType if name in documents.columns else None for name in dimensions]
    values = [_in_byte_order(documents, p) if isinstance(kind, StringType) else p.cast("double") for p, kind in zip(points, kinds, strict=True)]
    rows = documents.select("doc_id", size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), *(v.alias(f"value_{i}") for i, v in enumerate(values)))
    rows = stored(rows, "shard-rows")

    steps = [i / 2**bits for i in range(1, 2**bits)]
    cuts = rows.agg(*(F.percentile_approx(f"value_{i}", steps, 1000) for i in range(len(values)))).first()
    levels = [_level(F.col(f"value_{i}"), cut or []) for i, cut in enumerate(cuts)]
    cell = sum((F.shiftleft(level, i * bits) for i, level in enumerate(levels[1:], 1)), levels[0])
    rows = rows.select("doc_id", "size", "text_crc32", cell.alias("cell"))

    mask = 2**bits - 1
    at = hilbert_index([F.shiftright("cell", i * bits).bitwiseAND(mask) for i in range(len(levels))], bits)
    cells = rows.groupBy("cell").agg(F.count("*").alias("n")).withColumn("curve_index", at)
    along = Window.orderBy("curve_index")
    cells = cells.select("cell", "curve_index", (F.sum("n").over(along) - F.col("n")).alias("cell_start"), F.sum("n").over(Window.partitionBy()).alias("total"))
    ranked = numbered_within(rows, "cell", ["doc_id", "text_crc32", "size"]).join(cells, "cell").withColumn("rank", F.col("cell_start") + F.col("number"))
    return ranked.withColumn("shard", F.expr(f"rank * {shards} div total").cast("int")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        F.expr(f"rank - (shard * total + {shards - 1}) div {shards}").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "curve_index",
    )


def _in_byte_order(documents: DataFrame, column: Column) -> Column:
    """A number that sorts like the text: the six bytes behind what all values begin with."""
    ends = documents.agg(F.min(column).cast("binary").alias("low"), F.max(column).cast("binary").alias("high")).first()
    shared = len(os.path.commonprefix([bytes(ends.low or b""), bytes(ends.high or b"")]))
    head = F.rpad(F.hex(F.substring(column.cast("binary"), shared + 1, 6)), 12, "0")
    return F.conv(head, 16, 10).cast("double")


def _level(value: Column, cuts: list[float]) -> Column:
    """How many of the cuts lie below the value.

    A value that many rows share takes up several cuts, so the next value lies that
    many levels higher, and a column with few values still spreads over the grid.
    """
    return sum((F.when(value > cut, times).otherwise(0) for cut, times in sorted(Counter(cuts).items())), F.lit(0))


def hilbert_index(levels: list[Column], bits: int) -> Column:
    """Position along the Hilbert curve of the grid cell with these levels."""
    n = len(levels)
    table = F.array(*map(F.lit, _curve_steps(n)))
    step, index = F.lit(0), F.lit(0).cast("long")
    for bit in reversed(range(bits)):
        corner = sum((F.shiftleft(F.shiftright(level, bit).bitwiseAND(1), i) for i, level in enumerate(levels)), F.lit(0))
        step = F.element_at(table, (F.shiftright(step, n) * 2**n + corner + 1).cast("int"))
        index = F.shiftleft(index, n).bitwiseOR(step.bitwiseAND(2**n - 1).cast("long"))
    return index


def _curve_steps(n: int) -> list[int]:
    """For each orientation of the curve and corner of an n-cube: the next orientation and the corner's place.

    An orientation is an entry corner and an axis. Corners are passed in Gray-code
    order, turned and mirrored by the orientation; both results share one number.
    """
    size = 2**n

    def turn(corner: int, by: int) -> int:
        by %= n
        return (corner << by | corner >> (n - by)) % size

    places = {place ^ place >> 1: place for place in range(size)}
    steps = []
    for orientation in range(size * n):
        entry, axis = divmod(orientation, n)
        for corner in range(size):
            place = places[turn(corner ^ entry, -(axis + 1))]
            even = max(0, (place - 1) // 2 * 2)
            ones = place if place % 2 else max(0, place - 1)
            next_entry = entry ^ turn(even ^ even >> 1, axis + 1)
            next_axis = (axis + (~ones & ones + 1).bit_length() - 1 + 1) % n
            steps.append((next_entry * n + next_axis) * size + place)
    return steps


def hilbert_sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards along language, source and size."""
    return hilbert_shards(read_table(spark, tables_dir, "documents"))
