"""Learned vectors of words and of the letters in them, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_TABLE_LOG2 = 14


@dataclass
class Spelling:
    """Words as table rows: one row for each whole word, and one for every letter with
    its two neighbours, word after word; `lengths` counts the latter per word."""

    word: np.ndarray
    letters: np.ndarray
    lengths: np.ndarray


def spell(data: np.ndarray, start: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> Spelling:
    """Find the table rows of the words at start:end in `data`, whose 64-bit hashes are given."""
    lengths = end - start
    last = np.cumsum(lengths)
    at = np.arange(last[-1] if len(last) else 0) + np.repeat(start - last + lengths, lengths)
    before, after = data[at - 1].astype(np.uint32), data[np.minimum(at + 1, len(data) - 1)].astype(np.uint32)
    before[last - lengths] = after[last - 1] = 0
    letters = (before << np.uint32(16) | data[at].astype(np.uint32) << np.uint32(8) | after) * np.uint32(0x9E3779B1)
    return Spelling((hashes >> np.uint64(64 - _TABLE_LOG2)).astype(np.int64), (letters >> np.uint32(32 - _TABLE_LOG2)).astype(np.int64), lengths)


class WordVectors:
    """Gives each word a vector of its own beside one made from its letters.

    All vectors start at zero, so a word or spelling that training never met says
    nothing. Rare words may share a vector.
    """

    def __init__(self, size: int = 6):
        self.size = size
        self.weights = {name: np.zeros((1 << _TABLE_LOG2, size), dtype=np.float32) for name in ("word", "letters")}

    def read(self, words: Spelling) -> np.ndarray:
        """The word's vector, then that of its letters, for each word."""
        found = np.zeros((len(words.word), 2 * self.size), dtype=np.float32)
        if len(found):
            found[:, : self.size] = self.weights["word"][words.word]
            sums = np.add.reduceat(self.weights["letters"][words.letters], np.cumsum(words.lengths) - words.lengths)
            found[:, self.size :] = sums / np.sqrt(words.lengths, dtype=np.float32)[:, None]
        return found

    def gradients(self, words: Spelling, slopes: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of both tables, from those of what `read` returned."""
        per_letter = np.repeat(slopes[:, self.size :] / np.sqrt(words.lengths)[:, None], words.lengths, axis=0)
        given = {"word": (words.word, slopes[:, : self.size]), "letters": (words.letters, per_letter)}
        return {name: np.stack([np.bincount(rows, weights=column, minlength=1 << _TABLE_LOG2) for column in values.T], axis=1) for name, (rows, values) in given.items()}
