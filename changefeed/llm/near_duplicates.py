"""Near-duplicate documents by min-max hashing of word shingles.

Every random permutation of the shingle space gives two signature values: the
smallest and the largest shingle hash of a document. Both agree between two
documents with a probability equal to their Jaccard similarity, so half as many
permutations have to be evaluated as with minima alone. Signatures are cut into
bands; documents that agree in a whole band become candidates, and candidates
are compared on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.llm.components import connected_components
from changefeed.llm.tables import stored
from changefeed.llm.words import Block, blocks, find_words, mix, prefix_hashes, span_hashes, window_hashes
from changefeed.sources.tables import read_table

#: Groups of candidates are compared in blocks of about this many shingles.
BLOCK_SHINGLES = 2_000_000
#: Sets of up to this many shingles also get exact keys.
FEW_SHINGLES = 12
_SLICE = 512


def near_duplicates(documents: DataFrame, percent: int = 75, width: int = 5, bands: int = 64, band_values: int = 6) -> DataFrame:
    """Group documents whose word shingles have a Jaccard similarity of `percent` / 100 or more.

    A document's set holds its distinct runs of `width` words (A to Z in lower
    case); a shorter text counts as one run. Returns `doc_id`, `n_shingles`,
    `component_id` (the smallest doc_id reachable over links, itself included)
    and `kept` (true for that smallest document), one row per input row.

    With the default bands, a pair at exactly the limit is missed with a
    probability of 4 in a million, and closer pairs far less often. Bands would miss
    more of the sets of few shingles, whose minimum and maximum depend on each other,
    so these also meet under exact keys: a set, and each set with one shingle left
    out. No group is capped:
    large groups of candidates are compared block by block.

    Null or empty texts have no shingles and stay. A row without a doc_id is
    linked with nothing, has a null component and stays. Rows that repeat a
    doc_id share its links. Other columns are ignored.
    """
    if band_values % 2:
        raise ValueError("band_values must be even: a permutation gives a minimum and a maximum")
    prints = stored(fingerprints(documents, width, bands, band_values), "shingle-prints")
    sets = ["set_low", "set_high"]
    classes = (
        prints.where("doc_id is not null and n_shingles > 0")
        .groupBy(*sets)
        .agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("first"))
        .select(*sets, F.col("first.doc_id").alias("class_id"), "first.n_shingles", "first.bands")
    )
    classes = stored(classes, "shingle-classes")
    candidates = connected_components(_band_links(classes))
    links = _confirmed_links(documents, classes, candidates, percent, width)
    groups = connected_components(links).withColumnRenamed("node", "class_id")
    named = classes.select(*sets, "class_id").join(groups, "class_id", "left").select(*sets, F.coalesce("component", "class_id").alias("component_id"))
    return (
        prints.select("doc_id", "n_shingles", *(F.when(F.expr("doc_id is not null and n_shingles > 0"), F.col(c)).alias(c) for c in sets))
        .join(named, sets, "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def fingerprints(documents: DataFrame, width: int, bands: int, band_values: int) -> DataFrame:
    """Per document: the size of its shingle set, a 128-bit hash of the set and its band keys."""
    schema = "doc_id long, n_shingles long, set_low long, set_high long, bands array<long>"

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maker = _BandKeys(bands, band_values)
        for batch in batches:
            ids = batch.column(0)
            for block in blocks(batch.column(1), fold_case=True):
                sizes, sums, keys = [], [], []
                for shingles in shingle_sets(block, width):
                    sizes.append(len(shingles))
                    sums.append((mix(shingles).sum(), mix(shingles ^ np.uint64(0x5BF03635)).sum()))
                    keys.append(np.concatenate([maker.keys(shingles), short_text_keys(shingles)]))
                low, high = np.array(sums, dtype=np.uint64).T.view(np.int64)
                ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
                rows = [ids.slice(block.first, len(block)), pa.array(sizes, pa.int64()), pa.array(low), pa.array(high)]
                rows.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys).view(np.int64))))
                yield pa.RecordBatch.from_arrays(rows, ["doc_id", "n_shingles", "set_low", "set_high", "bands"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(prints, schema)


def shingle_sets(block: Block, width: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each document of a block, sorted."""
    words = find_words(block)
    hashes = span_hashes(prefix_hashes(block.data), words.start, words.end)
    shingles, at = window_hashes(hashes, words.counts, width)
    ends = np.cumsum(np.bincount(words.doc[at], minlength=len(block)))
    first = np.cumsum(words.counts) - words.counts
    for doc, count in enumerate(words.counts.tolist()):
        if 0 < count < width:
            yield window_hashes(hashes[first[doc] : first[doc] + count], np.array([count]), count)[0] + np.uint64(count)
        else:
            yield np.unique(shingles[ends[doc - 1] if doc else 0 : ends[doc]])


def short_text_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys that two sets of few shingles share if one has a single shingle more; empty for larger sets."""
    if not 3 <= len(shingles) <= FEW_SHINGLES:
        return np.zeros(0, dtype=np.uint64)
    parts = mix(shingles ^ np.uint64(0x2545F491))
    return mix(np.append(parts.sum() - parts, parts.sum()))


class _BandKeys:
    """Band keys of shingle sets, from minima and maxima under seeded permutations."""

    def __init__(self, bands: int, band_values: int):
        random = np.random.default_rng(7)
        self.factors = random.integers(0, 2**32, (bands * band_values // 2, 1), dtype=np.uint32) | np.uint32(1)
        self.weights = random.integers(0, 2**63, (bands, band_values), dtype=np.uint64) | np.uint64(1)

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        if not len(shingles):
            return np.zeros(0, dtype=np.uint64)
        low, high = shingles.astype(np.uint32), (shingles >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.factors), 2**32 - 1, dtype=np.uint32)
        most = np.zeros(len(self.factors), dtype=np.uint32)
        for at in range(0, len(low), _SLICE):
            permuted = low[at : at + _SLICE] * self.factors
            permuted += high[at : at + _SLICE]
            np.minimum(least, permuted.min(axis=1), out=least)
            np.maximum(most, permuted.max(axis=1), out=most)
        values = np.stack([least, most], axis=1).reshape(self.weights.shape).astype(np.uint64)
        return mix((mix(values) * self.weights).sum(axis=1))


def _band_links(classes: DataFrame) -> DataFrame:
    """Link every document with the smallest one that shares a band key."""
    keys = classes.select("class_id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("class_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    return keys.join(shared, "key").where("class_id != first_id").select("class_id", "first_id").distinct()


def _confirmed_links(documents: DataFrame, classes: DataFrame, candidates: DataFrame, percent: int, width: int) -> DataFrame:
    """Compare the whole shingle sets within each group of candidates.

    A group beyond BLOCK_SHINGLES is cut into blocks, and every pair of blocks
    is compared in a task of its own.
    """
    members = candidates.withColumnRenamed("node", "class_id").join(classes.select("class_id", "n_shingles"), "class_id")
    sizes = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("n_blocks"))
    texts = documents.select(F.col("doc_id").cast("long").alias("class_id"), F.col("text").cast("string").alias("text"))
    own = F.pmod(F.xxhash64("class_id"), F.col("n_blocks")).cast("int")
    other = F.explode(F.expr("if(n_blocks = 1, array(0), filter(sequence(0, n_blocks - 1), x -> x != own))"))
    pairs = (
        members.join(sizes, "component")
        .select("class_id", "component", "n_blocks", own.alias("own"))
        .select("class_id", "component", "own", other.alias("other"))
        .join(texts, "class_id")
        .select("component", F.least("own", "other").alias("block_a"), F.greatest("own", "other").alias("block_b"), "class_id", "text")
    )

    def link(table: pa.Table) -> pa.Table:
        ids = table.column("class_id").to_numpy()
        texts = pa.concat_arrays(table.column("text").chunks)
        sets = [shingles for block in blocks(texts, fold_case=True) for shingles in shingle_sets(block, width)]
        return pa.table({"class_id": ids, "linked_id": ids[linked_groups(sets, ids, percent)]})

    return pairs.groupBy("component", "block_a", "block_b").applyInArrow(link, "class_id long, linked_id long")


def linked_groups(sets: list[np.ndarray], ids: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the position of the smallest id that it reaches over links.

    Walks from document to document: one pass over the shingles of those not yet
    reached counts what each shares with the current one, and reached documents
    leave the table, so dense groups shrink fast.
    """
    lengths = np.array([len(x) for x in sets])
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(lengths)
    group = np.arange(len(sets))
    waiting = np.ones(len(sets), dtype=bool)
    owner, rest, in_rest = np.repeat(np.arange(len(sets)), lengths), shingle, len(sets)
    marked = np.zeros(shingle.max(initial=0) + 1, dtype=bool)
    for start in np.argsort(ids, kind="stable"):
        if not waiting[start]:
            continue
        waiting[start] = False
        reached = [start]
        while reached and waiting.any():
            at = reached.pop()
            own = shingle[ends[at] - lengths[at] : ends[at]]
            marked[own] = True
            shared = np.bincount(owner[marked[rest]], minlength=len(sets))
            marked[own] = False
            linked = np.flatnonzero(waiting & (shared > 0) & (100 * shared >= percent * (lengths + lengths[at] - shared)))
            waiting[linked] = False
            group[linked] = start
            reached += linked.tolist()
            if 2 * waiting.sum() < in_rest:
                stays = waiting[owner]
                owner, rest, in_rest = owner[stays], rest[stays], int(waiting.sum())
    return group


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents without near copies: of each group, the one with the smallest doc_id stays.

    All columns are returned as they came. Rows without a doc_id stay.
    """
    verdicts = near_duplicates(documents)
    dropped = verdicts.where("not kept").select(F.col("doc_id").alias("dropped_id")).distinct()
    return documents.join(dropped, documents["doc_id"] == dropped["dropped_id"], "left_anti")
