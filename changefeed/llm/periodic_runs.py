"""Stretches of text in which the same words come round again and again.

Each word is compared with its earlier occurrences. A distance at which a word
matches is a diagonal; it stays active, and its match grows, while the following
words match at the same distance, and when it ends with enough repeats, a run is
emitted. Common words would keep a great many diagonals active, so distances
between g / 2 and g are followed on windows of g words (g = 1, 2, 4 and so on).
Within a run, the nearest earlier copy of such a window lies exactly one period
back, so one diagonal per word and window size is enough, and only windows that
occur twice are widened further.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefeed.llm.words import blocks, find_words, mix, prefix_hashes, span_hashes

_STEP = np.uint64(0x9E3779B97F4A7C15)


def periodic_runs(documents: DataFrame, repeats: int = 4, least_words: int = 6) -> DataFrame:
    """Find every run of each document and the text without its repetitions.

    A run is a stretch of words with smallest period q, `repeats` times q and
    `least_words` words long at least, that no neighbouring word extends. Words
    are runs of characters other than white space, numbered from 0. Returns
    `doc_id`, `n_words`, `runs` (start, length and period of each, by start, then
    period) and `collapsed`: the words without those that some run contains after
    its first q words, joined by one space.

    Null and empty texts have no runs and an empty `collapsed`. Repeated rows and
    rows without a doc_id are treated like any other; other columns are ignored.
    """
    if repeats < 3:
        raise ValueError("repeats must be at least 3: shorter runs need not show on the diagonals that are followed")
    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                words = find_words(block)
                doc, *runs = runs_of(span_hashes(prefix_hashes(block.data), words.start, words.end), words.counts, repeats, least_words)
                ends = np.searchsorted(doc, np.arange(len(block) + 1)).astype(np.int32)
                fields = pa.StructArray.from_arrays([pa.array(x) for x in runs], ["start", "length", "period"])
                collapsed = _collapsed(block, words.counts, doc, *runs)
                columns = [batch.column(0).slice(block.first, len(block)), pa.array(words.counts), pa.ListArray.from_arrays(pa.array(ends), fields), collapsed]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(find, schema)


def runs_of(words: np.ndarray, counts: np.ndarray, repeats: int, least_words: int) -> tuple[np.ndarray, ...]:
    """Runs in the word hashes of several documents: document, start, length and period of each.

    `counts` has the number of words of each document. The runs are sorted by
    document, start and period.
    """
    owner = np.repeat(np.arange(len(counts)), counts)
    at, windows, width = np.arange(len(words)), words, 1
    found = [np.zeros((3, 0), dtype=np.int64)]
    while len(at) and (width // 2 + 1) * repeats <= counts.max():
        order = np.argsort(windows, kind="stable")
        earlier, later = order[:-1], order[1:]
        again = (windows[earlier] == windows[later]) & (owner[at[earlier]] == owner[at[later]])
        earlier, later = earlier[again], later[again]
        lag = np.zeros(len(at), dtype=np.int64)
        lag[later] = at[later] - at[earlier]
        found.append(_ended_diagonals(at, lag, width, repeats, least_words))

        repeated = np.zeros(len(at), dtype=bool)
        repeated[earlier] = repeated[later] = True
        at, windows = at[repeated], windows[repeated]
        next_at = np.minimum(np.searchsorted(at, at + width), len(at) - 1)
        wide = (at[next_at] == at + width) & (owner[at[next_at]] == owner[at]) if len(at) else repeated[:0]
        at, windows, width = at[wide], mix(windows[wide] * _STEP + windows[next_at[wide]]), 2 * width
    start, length, period = np.concatenate(found, axis=1)
    doc = owner[start]
    order = np.lexsort([period, start])
    return doc[order], (start - (np.cumsum(counts) - counts)[doc])[order], length[order], period[order]


def _ended_diagonals(at: np.ndarray, lag: np.ndarray, width: int, repeats: int, least_words: int) -> np.ndarray:
    """Start, length and period of the diagonals that ended with enough repeats."""
    active = (lag > width // 2) & (lag <= width)
    at, lag = at[active], lag[active]
    if not len(at):
        return np.zeros((3, 0), dtype=np.int64)
    ends = np.flatnonzero((np.diff(at) != 1) | (np.diff(lag) != 0))
    first, last = np.append(0, ends + 1), np.append(ends, len(at) - 1)
    period = lag[first]
    start = at[first] - period
    length = at[last] + width - start
    return np.stack([start, length, period])[:, length >= np.maximum(least_words, repeats * period)]


def _collapsed(block, counts: np.ndarray, doc: np.ndarray, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> pa.Array:
    """The words of each document, without those inside a run behind its first period."""
    base = (np.cumsum(counts) - counts)[doc] + start
    depth = np.zeros(counts.sum() + 1, dtype=np.int64)
    np.add.at(depth, base + period, 1)
    np.add.at(depth, base + length, -1)
    stays = np.cumsum(depth[:-1]) == 0
    data, bounds, ends = block.data.tobytes(), block.bounds.tolist(), np.cumsum(counts).tolist()
    with_runs = set(doc.tolist())
    texts = []
    for i, end in enumerate(ends):
        words = data[bounds[i] : bounds[i + 1]].split()
        texts.append(b" ".join(compress(words, stays[end - len(words) : end].tolist()) if i in with_runs else words))
    return pa.array(texts, pa.binary()).cast(pa.string())


def run_digests(runs: DataFrame) -> DataFrame:
    """One line per document of `periodic_runs`: its most repetitive run, and digests of all runs and of the collapsed text.

    The most repetitive run has the greatest length per period; ties go to the
    smallest start, then period. Documents without a run have nulls there.
    """
    strength = F.transform("runs", lambda run: F.struct(run["length"] / run["period"], -run["start"], -run["period"], run["length"].alias("length")))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    top = F.col("top")
    return runs.withColumn("top", F.array_max(strength)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-top["col2"]).alias("start"),
        top["length"].alias("length"),
        (-top["col3"]).alias("period"),
        F.expr("1000 * top.length div -top.col3").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
