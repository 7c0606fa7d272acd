"""Near-duplicate documents by SimHash fingerprints and covering masks.

A fingerprint bit is set when most word shingles of the text have it set in their
hash, so similar texts get fingerprints that differ in few bits. To find all
pairs within a radius r, every bit is given a non-zero vector of r + 1 bits, and
each of the 2^(r+1) - 1 non-zero vectors v yields one mask: the bits whose vector
has an odd product with v. Any r differing bits leave some v orthogonal to all of
them, so its mask hides every difference, and the pair has equal keys in that
table. No pair within the radius is missed, and each table still compares about
half of the bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from changefeed.llm.components import connected_components
from changefeed.llm.tables import stored
from changefeed.sources.tables import read_table

BITS = 64
#: Seed of the shingle hash.
SEED = 42
#: A bucket with more fingerprints is dealt into a second set of tables.
CROWDED = 2048
_SLICE = 1 << 16


def near_fingerprints(documents: DataFrame, radius: int = 4, width: int = 4) -> DataFrame:
    """Group documents whose fingerprints differ in at most `radius` bits.

    Shingles are runs of `width` words (A to Z in lower case), repeats included; a
    shorter text counts as one run. Returns `doc_id`, `fingerprint` (16 hexadecimal
    digits) and `component_id` (the smallest doc_id reachable over links, itself
    included), one row per input row.

    Null and empty texts have the fingerprint zero, which links like any other.
    Rows without a doc_id link too, but give no component its id. Equal
    fingerprints are compared once, however many rows share them.
    """
    prints = stored(fingerprints(documents, width), "text-prints")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-prints")
    groups = connected_components(links_within(distinct, radius)).withColumnRenamed("node", "print")
    members = distinct.join(groups, "print").select("print", "first_id", "component")
    lowest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    grouped = members.join(lowest, "component").select("print", "component_id")
    alone = distinct.join(groups, "print", "left_anti").select("print", F.col("first_id").alias("component_id"))
    return prints.join(grouped.union(alone), "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def fingerprints(documents: DataFrame, width: int) -> DataFrame:
    """`doc_id` and the fingerprint `print` (as a signed number) of each document."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(text.as_py() or b"", width) for text in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "print"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")).mapInArrow(prints, "doc_id long, print long")


def fingerprint(text: bytes, width: int) -> int:
    """The SimHash of a text: the bits set in over half of its shingle hashes."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    starts = [0, *ends[:-width]]
    ends = ends[width - 1 :] or ends[-1:]
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(ends), _SLICE):
        spans = zip(starts[at : at + _SLICE], ends[at : at + _SLICE])
        hashes = np.array([xxh64_intdigest(line[start : end - 1], SEED) for start, end in spans], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(ends), bitorder="little").view("<u8")[0])


def covering_masks(radius: int, bits: list[int]) -> list[int]:
    """Masks over the given bit positions; any `radius` of these lie outside at least one mask."""
    vectors = 2 ** (radius + 1) - 1
    return [sum(1 << bit for i, bit in enumerate(bits) if ((1 + i % vectors) & v).bit_count() % 2) for v in range(1, vectors + 1)]


def _signed(mask: int):
    return F.lit(mask - 2**BITS if mask >> (BITS - 1) else mask)


def links_within(prints: DataFrame, radius: int) -> DataFrame:
    """Links `a`, `b` that connect all distinct values of `print` within the radius.

    Fingerprints that can reach each other over pairs within the radius can do so
    over these links, which are at most one per bucket member rather than one per
    pair. A crowded bucket is dealt into the tables of a second covering, over the
    bits that its mask leaves out. About a quarter of the bits then stay free,
    so no bucket can hold more than some 65,000 fingerprints, whatever the data.
    """
    masks = covering_masks(radius, list(range(BITS)))
    keys = F.array(*(F.col("print").bitwiseAND(_signed(mask)) for mask in masks))
    keyed = prints.select("print", F.posexplode(keys).alias("mask", "key"))
    sizes = keyed.groupBy("mask", "key").agg(F.count("*").alias("n"), F.min("print").alias("a"), F.max("print").alias("b"))
    buckets = stored(sizes.where("n > 1"), "print-buckets")
    pairs = buckets.where((F.col("n") == 2) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)).select("a", "b")

    shared = keyed.join(buckets.where("n > 2").select("mask", "key", "n"), ["mask", "key"])
    small = shared.where(F.col("n") <= CROWDED).groupBy("mask", "key").agg(F.collect_list("print").alias("prints"))
    finer = F.array(*(F.array(*map(_signed, covering_masks(radius, [bit for bit in range(BITS) if not mask >> bit & 1]))) for mask in masks))
    dealt = (
        shared.where(F.col("n") > CROWDED)
        .select("print", "mask", "key", F.posexplode(finer[F.col("mask")]).alias("finer", "finer_mask"))
        .withColumn("finer_key", F.col("print").bitwiseAND(F.col("finer_mask")))
        .groupBy("mask", "key", "finer", "finer_key")
        .agg(F.collect_list("print").alias("prints"))
        .where(F.size("prints") > 1)
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [spanning_links(group.values.to_numpy(), radius) for group in batch.column(0)]
            if found:
                a, b = np.concatenate(found, axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return pairs.union(small.select("prints").union(dealt.select("prints")).mapInArrow(link, "a long, b long")).distinct()


def spanning_links(prints: np.ndarray, radius: int) -> np.ndarray:
    """Two rows of linked fingerprints that connect what lies within the radius, without cycles."""
    links = [np.zeros((2, 0), dtype=np.int64)]
    waiting = prints
    while len(waiting):
        reached, waiting = [waiting[:1]], waiting[1:]
        while reached and len(waiting):
            near = reached.pop()
            at, near = near[0], near[1:]
            if len(near):
                reached.append(near)
            close = np.bitwise_count((waiting ^ at).view(np.uint64)) <= radius
            if close.any():
                links.append(np.stack([np.full(close.sum(), at), waiting[close]]))
                reached.append(waiting[close])
                waiting = waiting[~close]
    return np.concatenate(links, axis=1)


def near_fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with close fingerprints."""
    return near_fingerprints(read_table(spark, tables_dir, "documents"))
