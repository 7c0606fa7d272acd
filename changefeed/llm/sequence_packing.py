"""Packing of tokenised documents into full training sequences.

Only lengths matter for packing, and there are no more lengths than a sequence
has tokens. So the search runs on counts per length, which stay small however
many documents there are, and decides how often each filling is used. Spark then
numbers the pieces of each length and looks up their places.

The search is bin completion: around the longest piece left it lists fillings
that no other filling dominates, tries the one with the least waste first, and
gives up a branch once the tokens left cannot beat the best solution known. A
best-fit packing is the first such solution.

If sequences still have more room than they need, a linear program finds the best
mix of fillings for the whole corpus, with fractions of sequences allowed. Its
whole sequences are taken and the few pieces left over are searched again, so
what rounding costs does not grow with the corpus.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.llm.numbering import numbered_within
from changefeed.llm.tables import stored
from changefeed.llm.vocabularies import byte_encoder, byte_vocabulary
from changefeed.llm.words import blocks
from changefeed.sources.tables import read_table

CAPACITY = 2048
#: Fillings that the search may look at before it returns the best packing found.
MAX_STEPS = 20_000
#: Exchanges of one filling for another after which the linear program's mix is taken as it is.
MAX_EXCHANGES = 3000
_EXCHANGES_PER_PRICING = 100
_SMALL = 1e-7


@dataclass
class Filling:
    """A sequence's content: piece lengths, longest first, and how many sequences have it."""

    lengths: tuple[int, ...]
    times: int


def token_pieces(documents: DataFrame, capacity: int = CAPACITY, end_id: int = 0, folder: str | None = None) -> DataFrame:
    """Tokenise whole texts, end each document with `end_id` and cut those longer than `capacity`.

    Only the first piece of a cut document may be shorter. Returns `doc_id`,
    `piece`, `start`, `length` and `ids_crc32` (of the ids as little-endian
    unsigned 32-bit integers), one row per piece. A null text counts as empty and
    gives one piece with the end id alone.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(byte_vocabulary(folder))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(vocabulary.value)
        for batch in batches:
            doc, piece, start, length, crc = [], [], [], [], []
            for at, text in enumerate(batch.column(1)):
                ids = np.array([*encoder.encode(text.as_py() or ""), end_id], dtype="<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)] if len(ids) > capacity else [0, len(ids)]
                for n, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                    doc.append(at), piece.append(n), start.append(a), length.append(b - a), crc.append(zlib.crc32(ids[a:b]))
            columns = [batch.column(0).take(pa.array(doc, pa.int64())), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Place pieces into as few sequences of `capacity` tokens as the search finds.

    `pieces` needs `doc_id`, `piece` and `length` (1 to `capacity`) and is read
    three times. Adds `sequence_id` and `offset`; the pieces of a sequence follow
    each other from 0 without gaps.
    """
    counts = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = _Places(pack_lengths(counts, capacity))
    numbered = numbered_within(pieces, "length", ["doc_id", "piece"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = places.find(batch.column("length").to_numpy(), batch.column("number").to_numpy())
            names = [name for name in batch.schema.names if name != "number"]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in names), pa.array(sequence), pa.array(offset)], [*names, "sequence_id", "offset"])

    schema = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    ordered = numbered.select(*pieces.columns, "number")
    return ordered.mapInArrow(place, schema)


class _Places:
    """Where the n-th piece of each length goes."""

    def __init__(self, fillings: list[Filling]):
        used, rows, sequence = {}, [], 0
        for filling in fillings:
            offset = 0
            for length in sorted(set(filling.lengths), reverse=True):
                copies = filling.lengths.count(length)
                rows.append((length, used.get(length, 0), copies, sequence, offset))
                used[length] = used.get(length, 0) + copies * filling.times
                offset += copies * length
            sequence += filling.times
        self.length, self.first, self.copies, self.sequence, self.offset = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5).T
        self.keys = self._key(self.length, self.first)

    @staticmethod
    def _key(length: np.ndarray, number: np.ndarray) -> np.ndarray:
        return (length << 48) + number

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.keys, self._key(length, number), side="right") - 1
        turn, copy = np.divmod(number - self.first[at], self.copies[at])
        return self.sequence[at] + turn, self.offset[at] + copy * length


def pack_lengths(counts: dict[int, int], capacity: int, max_steps: int = MAX_STEPS) -> list[Filling]:
    """Pack pieces, given as a count per length, into few sequences of `capacity` tokens."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    best = _search(left, capacity, max_steps)
    if _sequences(best) > -(-int((left * np.arange(capacity + 1)).sum()) // capacity):
        mixed = _best_mix(left, capacity)
        for filling in mixed:
            np.subtract.at(left, list(filling.lengths), filling.times)
        mixed += _search(left, capacity, max_steps)
        best = min(best, mixed, key=_sequences)
    return best


def _sequences(packing: list[Filling]) -> int:
    return sum(filling.times for filling in packing)


def _search(left: np.ndarray, capacity: int, max_steps: int) -> list[Filling]:
    """Bin completion of the pieces left, given as a count at each length."""
    tokens = int((left * np.arange(capacity + 1)).sum())
    best = _best_fit(left.copy(), capacity)
    fewest = _sequences(best)
    stack, steps = [(left, tokens, 0, None, _uses(left, capacity))], 0
    while stack and fewest > -(-tokens // capacity) and steps < max_steps:
        left, rest, used, path, uses = stack[-1]
        filling = next(uses, None)
        if filling is None or used + 1 - (-(rest - sum(filling.lengths)) // capacity) >= fewest:
            stack.pop()
            continue
        steps += 1
        rest, used = rest - filling.times * sum(filling.lengths), used + filling.times
        if used - (-rest // capacity) >= fewest:
            continue
        path = (filling, path)
        if rest:
            after = left.copy()
            np.subtract.at(after, list(filling.lengths), filling.times)
            stack.append((after, rest, used, path, _uses(after, capacity)))
            continue
        fewest, best = used, []
        while path:
            filling, path = path
            best.append(filling)
    return best


def _uses(left: np.ndarray, capacity: int) -> Iterator[Filling]:
    """Each filling as often as the pieces allow, and once, so that others can follow it."""
    for lengths in fillings(left, capacity):
        for times in sorted({_times(left, lengths), 1}, reverse=True):
            yield Filling(lengths, times)


def _times(left: np.ndarray, lengths: tuple[int, ...]) -> int:
    """How many sequences can have this content."""
    return int(min(left[x] // lengths.count(x) for x in set(lengths)))


def _best_fit(left: np.ndarray, capacity: int) -> list[Filling]:
    """Fill around the longest piece with the longest piece that still fits, again and again."""
    found = []
    while left.any():
        lengths, room = [], capacity
        while room and (fits := np.flatnonzero(left[: room + 1])).size:
            longest = next((int(x) for x in fits[::-1] if left[x] > lengths.count(x)), None)
            if longest is None:
                break
            lengths.append(longest)
            room -= longest
        times = _times(left, tuple(lengths))
        np.subtract.at(left, lengths, times)
        found.append(Filling(tuple(lengths), times))
    return found


def fillings(left: np.ndarray, capacity: int) -> Iterator[tuple[int, ...]]:
    """Undominated contents of a sequence with the longest piece left, least waste first.

    A filling is dominated if a single piece that is left fits in place of one or
    more of its own and is at least as long as they are together. Of fillings with
    equal waste, the one whose shortest piece is longest comes first: short pieces
    are the easiest to place later. Sets of lengths and of sums are kept as the
    bits of an integer.
    """
    longest = int(np.flatnonzero(left)[-1])
    room = capacity - longest
    free = {length: int(left[length]) - (length == longest) for length in np.flatnonzero(left[: room + 1]).tolist()}
    lengths = [length for length, n in free.items() if n]
    if free.get(room):
        lengths = [room]
    sums = [1]
    for length in reversed(lengths):
        reached, copies, step = sums[-1], min(free[length], room // length), 1
        while copies:
            step = min(step, copies)
            reached |= reached << step * length & (2 << room) - 1
            copies, step = copies - step, 2 * step
        sums.append(reached)
    sums.reverse()
    plenty = sum(1 << length for length in lengths if free[length] > room // length)

    def fill(first: int, total: int, waste: int, chosen: tuple[int, ...], single: int, joint: int) -> Iterator[tuple[int, ...]]:
        """Complete `chosen` with pieces from lengths[first:] that have `total` tokens."""
        if not total:
            spare = sum(1 << length for length in lengths if free[length] > chosen.count(length))
            if not _replaceable(single, joint, waste) & spare:
                yield chosen[::-1]
            return
        for at in range(bisect_right(lengths, total) - 1, first - 1, -1):
            length, more, one, several = lengths[at], chosen, single, joint
            for copies in range(1, min(free[length], total // length) + 1):
                more, one, several = (*more, length), one | 1 << length, several | (several | one) << length
                if sums[at + 1] >> total - copies * length & 1 and not _replaceable(one, several, waste) & plenty:
                    yield from fill(at + 1, total - copies * length, waste, more, one, several)

    for total in range(room, -1, -1):
        if sums[0] >> total & 1:
            for rest in fill(0, total, room - total, (), 0, 0):
                yield (longest, *rest)


def _replaceable(single: int, joint: int, waste: int) -> int:
    """Lengths that can replace a piece (`single`) or several (`joint` sums) if `waste` tokens are free."""
    found, longer, width = joint, (single | joint) << 1, 1
    while width < waste:
        step = min(width, waste - width)
        longer, width = longer | longer << step, width + step
    return found | longer if waste else found


def _best_mix(left: np.ndarray, capacity: int) -> list[Filling]:
    """The whole sequences of the best fractional mix of fillings.

    The simplex method keeps one filling per length. Each length has a price, its
    share of a sequence in the present mix; a filling whose prices add up to more
    than 1 saves sequences and replaces another. The search ends when there is none
    or when the mix needs no more sequences than any packing must have.
    """
    lengths = np.flatnonzero(left)
    mix, times = _first_mix(left[lengths].astype(float), lengths, capacity)
    inverse = np.linalg.inv(mix)
    prices, exchanges, fewest = inverse.sum(axis=0), 0, left[lengths] @ lengths / capacity
    while exchanges < MAX_EXCHANGES:
        worth, last = _most_worth(prices, lengths, capacity)
        fewest = max(fewest, left[lengths] @ prices / max(1, worth[capacity]))
        if worth[capacity] <= 1 + _SMALL or np.ceil(fewest - _SMALL) >= times.sum() - _SMALL:
            break
        around = prices + worth[capacity - lengths]
        before = exchanges
        for first in np.argsort(-around)[: np.count_nonzero(around > 1 + _SMALL)]:
            filling, room = np.zeros(len(lengths)), capacity - lengths[first]
            filling[first] = 1
            while last[room] >= 0:
                filling[last[room]] += 1
                room -= lengths[last[room]]
            if prices @ filling <= 1 + _SMALL:
                continue
            change = inverse @ filling
            falling = np.flatnonzero(change > _SMALL)
            out = falling[(times[falling] / change[falling]).argmin()]
            share = times[out] / change[out]
            times = np.maximum(times - share * change, 0)
            times[out], mix[:, out] = share, filling
            row = inverse[out] / change[out]
            prices = prices + (1 - prices @ filling) * row
            inverse -= np.outer(change, row)
            inverse[out] = row
            exchanges += 1
            if exchanges == before + _EXCHANGES_PER_PRICING:
                break
        if exchanges == before:
            break
    whole = np.floor(times + _SMALL).astype(int)
    return _within(left, [Filling(tuple(np.repeat(lengths, mix[:, at].astype(int))[::-1].tolist()), int(whole[at])) for at in np.flatnonzero(whole)])


def _first_mix(left: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """A filling around each longest piece left, as a column of copies per length, used until one length runs out."""
    mix, times = np.zeros((len(lengths), len(lengths))), np.zeros(len(lengths))
    plenty = np.zeros(capacity + 1, dtype=np.int64)
    plenty[lengths] = capacity + 1
    for at in range(len(lengths)):
        np.add.at(mix[:, at], np.searchsorted(lengths, next(fillings(plenty, capacity))), 1)
        used = np.flatnonzero(mix[:, at])
        out = used[(left[used] / mix[used, at]).argmin()]
        times[at] = left[out] / mix[out, at]
        left = np.maximum(left - times[at] * mix[:, at], 0)
        plenty[lengths[out]] = 0
    return mix, times


def _most_worth(prices: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each room: the highest sum of prices that fits, and the position of a length that is part of it (or -1)."""
    worth, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(lengths[0]), capacity + 1):
        fitting = np.searchsorted(lengths, room, side="right")
        sums = worth[room - lengths[:fitting]] + prices[:fitting]
        best = int(sums.argmax())
        if sums[best] > 0:
            worth[room], last[room] = sums[best], best
    return worth, last


def _within(left: np.ndarray, packing: list[Filling]) -> list[Filling]:
    """The packing, with fillings used less often where rounding asks for more pieces than there are."""
    left, found = left.copy(), []
    for filling in packing:
        times = min(filling.times, _times(left, filling.lengths))
        if times:
            np.subtract.at(left, list(filling.lengths), times)
            found.append(Filling(filling.lengths, times))
    return found


def pack_documents(documents: DataFrame) -> DataFrame:
    """Tokenise documents and pack them into sequences of 2048 tokens."""
    return pack_pieces(stored(token_pieces(documents), "token-pieces"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in the packed sequences."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
