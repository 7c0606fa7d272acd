"""Exact duplicates found with two passes over a Bloom filter.

The first pass hashes every text and marks the filter's slots; a slot remembers
whether it was hit once or more often. Only a hash whose slots were all hit more
than once can occur twice, so the second pass sends just those rows through a
shuffle. All other rows are known to be unique and pass straight through.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from changefeed.llm.tables import stored
from changefeed.llm.words import blocks
from changefeed.sources.tables import read_table

SLOTS_PER_ROW = 16
#: The broadcast filter has one bit per slot: 64 MB at most. Beyond this many
#: slots more rows go through the shuffle, and results stay exact.
MAX_SLOTS = 1 << 29
SEGMENT_SLOTS = 1 << 16
_MERGE_WAYS = 64


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents whose texts are equal after lower-casing A to Z.

    Returns `doc_id`, `keep_id` (the largest doc_id of the group), `group_size`,
    `kept` (true for the row with that doc_id) and `text_sha256` (lower-case hex
    digest of the lower-cased text), one row per input row.

    A null text counts as empty. Rows without a doc_id lose to any row that has
    one; in a group without any, `keep_id` is null and every row is kept. Rows
    that repeat both doc_id and text share their verdict. Other columns are
    ignored.
    """
    hashes = stored(documents.select("doc_id", text_hash(documents["text"]).alias("hash")), "text-hashes")
    tagged = hashes.withColumn("repeated", repeated_hash(hashes["hash"], repeated_slots(hashes)).isNotNull())
    digest = F.lower(F.hex("hash")).alias("text_sha256")
    alone = tagged.where("not repeated").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), digest)
    suspects = tagged.where("repeated").select("doc_id", "hash")
    groups = suspects.groupBy("hash").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return alone.union(suspects.join(groups, "hash").select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), digest))


def keep_last_of_equal_texts(documents: DataFrame) -> DataFrame:
    """The documents without exact copies: of equal texts, the row with the largest doc_id stays.

    Texts are compared as in `exact_duplicates`. All columns are returned as they
    came. Exactly one row of every group stays, also where doc_ids are null or
    repeated.

    The rows to keep are chosen from ids and hashes alone. Whole rows are then
    matched by hash and doc_id together, so that the copies of a frequent text
    spread over all tasks.
    """
    hashes = stored(documents.select("doc_id", text_hash(documents["text"]).alias("hash")), "text-hashes")
    slots = repeated_slots(hashes)
    suspects = hashes.select("doc_id", repeated_hash(hashes["hash"], slots).alias("hash")).where("hash is not null")
    last = suspects.groupBy("hash", "doc_id").agg(F.count("*").alias("rows")).groupBy("hash").agg(F.max(F.struct("doc_id", "rows")).alias("last"))
    last = stored(last.select(F.col("hash").alias("last_hash"), F.col("last.doc_id").alias("last_id"), (F.col("last.rows") > 1).alias("tied")), "last-of-equal-texts")

    row = F.struct(*(documents[name] for name in documents.columns)).alias("row")
    tagged = documents.select(row, repeated_hash(documents["text"], slots, of_text=True).alias("hash"))
    alone = tagged.where("hash is null")
    winners = tagged.where("hash is not null").join(last, (F.col("hash") == F.col("last_hash")) & F.col("row.doc_id").eqNullSafe(F.col("last_id")))
    if last.where("tied").head():  # some rows repeat both doc_id and text
        winners = winners.where("not tied").union(winners.where("tied").dropDuplicates(["hash"]))
    return alone.select("row.*").union(winners.select("row.*"))


def repeated_slots(hashes: DataFrame) -> np.ndarray:
    """First pass: the filter's bits, set for each slot that rows hit more than once."""
    rows = max(1, hashes.count())
    slots = min(MAX_SLOTS, max(SEGMENT_SLOTS, 1 << (SLOTS_PER_ROW * rows - 1).bit_length()))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = {}, {}
        for batch in batches:
            hit, times = np.unique(_slots(batch.column(0), slots), return_counts=True)
            for segment, first, last in _runs(hit // SEGMENT_SLOTS):
                bits, more = np.zeros((2, SEGMENT_SLOTS), dtype=bool)
                bits[hit[first:last] % SEGMENT_SLOTS] = True
                more[hit[first:last] % SEGMENT_SLOTS] = times[first:last] > 1
                bits, more = np.packbits(bits), np.packbits(more)
                if segment in once:
                    bits, more = _joined((once[segment], twice[segment]), (bits, more))
                once[segment], twice[segment] = bits, more
        if once:
            yield _segments(once, twice)

    marks = hashes.select("hash").mapInArrow(mark, "segment long, once binary, twice binary")
    parts = marks.groupBy("segment", F.pmod(F.spark_partition_id(), F.lit(_MERGE_WAYS)).alias("way")).applyInArrow(_merged, marks.schema)
    merged = parts.groupBy("segment").applyInArrow(_merged, marks.schema)
    bits = np.zeros(slots // 8, dtype=np.uint8)
    for row in merged.select("segment", "twice").toLocalIterator():
        bits[row.segment * SEGMENT_SLOTS // 8 :][: SEGMENT_SLOTS // 8] = np.frombuffer(row.twice, np.uint8)
    return bits


def _segments(once: dict, twice: dict) -> pa.RecordBatch:
    columns = [pa.array(list(once), pa.int64()), *(pa.array([x.tobytes() for x in bits.values()], pa.binary()) for bits in (once, twice))]
    return pa.RecordBatch.from_arrays(columns, ["segment", "once", "twice"])


def _joined(a: tuple, b: tuple) -> tuple:
    return a[0] | b[0], a[1] | b[1] | (a[0] & b[0])


def _merged(table: pa.Table) -> pa.Table:
    """Merge one segment as marked by several tasks."""
    pairs = zip(*(map(lambda x: np.frombuffer(x, np.uint8), table.column(name).to_pylist()) for name in ("once", "twice")), strict=True)
    once, twice = reduce(_joined, pairs)
    segment = table.column("segment")[0].as_py()
    return pa.Table.from_batches([_segments({segment: once}, {segment: twice})])


def _runs(sorted_values: np.ndarray) -> Iterator[tuple[int, int, int]]:
    cuts = [0, *(np.flatnonzero(np.diff(sorted_values)) + 1).tolist(), len(sorted_values)]
    for first, last in zip(cuts[:-1], cuts[1:], strict=True):
        if first < last:
            yield int(sorted_values[first]), first, last


def _slots(hashes: pa.Array, slots: int) -> np.ndarray:
    """Two slots for each hash, from its first and second eight bytes."""
    words = np.frombuffer(b"".join(hashes.to_pylist()), dtype=np.uint64).reshape(-1, 4)
    return (words[:, :2] % np.uint64(slots)).astype(np.int64)


def _digests(texts: pa.Array) -> pa.Array:
    found = []
    for block in blocks(texts, fold_case=True):
        data, bounds = memoryview(block.data), block.bounds.tolist()
        found += [hashlib.sha256(data[a:b]).digest() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return pa.array(found, pa.binary())


def text_hash(text: Column) -> Column:
    """The SHA-256 digest of each lower-cased text; a null text counts as empty."""

    def digest(texts: pa.Array) -> pa.Array:
        return _digests(texts)

    return F.arrow_udf(digest, BinaryType())(text.cast("string"))


def repeated_hash(values: Column, bits: np.ndarray, of_text: bool = False) -> Column:
    """Second pass: each hash that can occur more than once, null for all others.

    With `of_text` the values are texts, which are hashed first. Spark copies a
    deterministic function into every filter on its result and would hash twice.
    """
    shared = SparkSession.active().sparkContext.broadcast(bits)

    def repeated(values: pa.Array) -> pa.Array:
        hashes, bits = _digests(values) if of_text else values, shared.value
        slots = _slots(hashes, 8 * len(bits))
        hit = (bits[slots // 8] >> (7 - slots % 8).astype(np.uint8)) & 1
        return pc.if_else(pa.array(hit.all(axis=1)), hashes, None)

    return F.arrow_udf(repeated, BinaryType()).asNondeterministic()(values.cast("string") if of_text else values)


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact-copy groups over all documents."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
