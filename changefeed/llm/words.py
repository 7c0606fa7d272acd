"""Words of whole texts, found and hashed for many documents at a time.

A word is a run of bytes other than space and the controls 0x09 to 0x0D. The
functions work on Arrow string columns inside a task: one pass over the bytes
finds every word of a block of documents and gives it a 64-bit hash, without a
Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are taken in blocks of about this many bytes, which bounds a task's memory.
BLOCK_BYTES = 1 << 20

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[0x41:0x5B] += 0x20

_RANDOM = np.random.default_rng(20)
_BYTE_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_UNSTEP = np.uint64(pow(int(_STEP), -1, 2**64))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


_CACHED_POWERS = {}


def _power_tables(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, for up to `count` positions."""
    if count > BLOCK_BYTES + 1:
        return _powers(_STEP, count), _powers(_UNSTEP, count)
    if not _CACHED_POWERS:
        _CACHED_POWERS["block"] = _powers(_STEP, BLOCK_BYTES + 1), _powers(_UNSTEP, BLOCK_BYTES + 1)
    up, down = _CACHED_POWERS["block"]
    return up[:count], down[:count]


@dataclass
class Block:
    """Consecutive documents of a column: `data` holds their bytes, document i
    lies at bounds[i]:bounds[i + 1], and `first` is its row in the column."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """Words of a block in text order: byte range and owning document of each;
    `counts` is the number of words per document."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    counts: np.ndarray


def blocks(texts: pa.Array, fold_case: bool = False) -> Iterator[Block]:
    """Cut a string column into blocks of whole documents; null counts as empty.

    With `fold_case`, A to Z become lower case.
    """
    texts = texts.fill_null("")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        piece = data[offsets[first] : offsets[last]]
        yield Block(first, _FOLD[piece] if fold_case else piece, offsets[first : last + 1] - offsets[first])
        first = last


def find_words(block: Block) -> Words:
    """Every word of every document of the block."""
    size = len(block.data)
    inside = np.zeros(size + 2, dtype=bool)
    inside[1:-1] = ~_SEPARATOR[block.data]
    edges = np.diff(inside.view(np.int8))
    starts, ends = edges[:-1] == 1, edges[1:] == -1
    filled = block.bounds[:-1][np.diff(block.bounds) > 0]
    starts[filled] = inside[1:-1][filled]
    before = filled[filled > 0] - 1
    ends[before] = inside[1:-1][before]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    at = np.searchsorted(start, block.bounds)
    counts = np.diff(at)
    return Words(start, end, np.repeat(np.arange(len(counts)), counts), counts)


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running hash of the bytes; `span_hashes` cuts any range out of it."""
    up, _ = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[:-1], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, equal for equal bytes wherever they stand."""
    _, down = _power_tables(len(sums))
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def window_hashes(hashes: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of `width` neighbouring words that lies in one document.

    Returns the hashes and, for each, the position of its first word.
    """
    first = np.cumsum(counts) - counts
    left = np.arange(len(hashes)) - np.repeat(first, counts)
    at = np.flatnonzero(left <= np.repeat(counts, counts) - width)
    total = np.zeros(len(at), dtype=np.uint64)
    for step in range(width):
        total = total * _STEP + hashes[at + step]
    return mix(total), at
