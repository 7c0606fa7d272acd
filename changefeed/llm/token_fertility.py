"""Quality rules from how well public vocabularies fit a text.

Ordinary prose in a language needs about the same number of tokens per
character, hardly any byte fallback, and spreads over many different tokens.
Text that falls far outside what its language shows in the corpus is rejected.
Simple counts of words, symbols and repetitions are measured alongside.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.llm.tables import stored
from changefeed.llm.vocabularies import PIECE_VOCABULARY, byte_encoder, byte_vocabulary, piece_processor, vocabulary_file
from changefeed.llm.words import Block, Words, blocks, find_words, mix, prefix_hashes, span_hashes, window_hashes
from changefeed.sources.tables import read_table

#: A document is rejected if a measure lies more than this many quartile distances from its language's median.
BAND_WIDTH = 8.0
#: Smaller distances from the median never count against a document.
LEAST_WIDTH = {"chars_per_token": 0.1, "byte_share": 0.02, "token_entropy": 0.15}
#: Shorter texts scatter more; from this many tokens on, they are held to the same band.
STEADY_TOKENS = 2000
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MEASURES = list(LEAST_WIDTH)


def measure_documents(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """Counts and vocabulary measures of every whole text.

    Returns `doc_id`, `lang`, `text_hash` (equal for equal texts), the counts `n_words`, `word_chars` (code points in
    words), `n_symbols`, `n_dup_lines` (lines with a word that repeat an earlier
    line) and `n_repeat_words` (words in 8-word windows that occur twice or
    more), and the measures: `chars_per_token` of the byte-level vocabulary,
    `byte_share` (tokens of the piece vocabulary that stand for single bytes) and
    `token_entropy` (of the byte-level tokens, as a share of the most that this
    many tokens can have). Measures are null for texts without a word; a null
    text counts as empty.
    """
    context = documents.sparkSession.sparkContext
    files = context.broadcast((byte_vocabulary(folder), vocabulary_file(PIECE_VOCABULARY, folder)))
    lang = F.col("lang").cast("string") if "lang" in documents.columns else F.lit(None).cast("string").alias("lang")
    schema = ", ".join(["doc_id long, lang string, text_hash binary", *(f"{name} long" for name in COUNTS), *(f"{name} double" for name in MEASURES)])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fertility = _Fertility(*files.value)
        for batch in batches:
            for block in blocks(batch.column(2)):
                words = find_words(block)
                sums = prefix_hashes(block.data)
                hashes = span_hashes(sums, words.start, words.end)
                counts = [words.counts, *_characters(block, words), _repeated_lines(block, sums), _repeated_words(hashes, words)]
                data, bounds = memoryview(block.data), block.bounds.tolist()
                ids = [batch.column(i).slice(block.first, len(block)) for i in (0, 1)]
                ids.append(pa.array([hashlib.sha256(data[a:b]).digest() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()))
                empty = words.counts == 0
                measures = [pa.array(x, mask=empty) for x in fertility.measure(block, words, hashes, counts[1])]
                yield pa.RecordBatch.from_arrays([*ids, *(pa.array(x.astype(np.int64)) for x in counts), *measures], ["doc_id", "lang", "text_hash", *COUNTS, *MEASURES])

    return documents.select(F.col("doc_id").cast("long"), lang, F.col("text").cast("string")).mapInArrow(measure, schema)


def _per_document(marked: np.ndarray, block: Block) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(marked)])[block.bounds])


def _characters(block: Block, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Code points in words, and symbols."""
    starts = np.concatenate([[0], np.cumsum(block.data & 0xC0 != 0x80)])
    in_words = np.bincount(words.doc, weights=starts[words.end] - starts[words.start], minlength=len(block))
    return in_words, _per_document(_SYMBOL[block.data], block)


def _repeated_lines(block: Block, sums: np.ndarray) -> np.ndarray:
    """Lines with a word that equal an earlier line of their document."""
    breaks = np.flatnonzero(block.data == 0x0A)
    start = np.sort(np.concatenate([block.bounds[:-1], breaks + 1]), kind="stable")
    doc = np.repeat(np.arange(len(block)), 1 + _per_document(block.data == 0x0A, block))
    start = np.minimum(start, block.bounds[doc + 1])
    end = np.concatenate([start[1:] - 1, block.bounds[-1:]])
    last = np.concatenate([doc[1:] != doc[:-1], [True]])
    end[last] = block.bounds[1:]
    ink = np.concatenate([[0], np.cumsum((block.data != 0x20) & ((block.data < 0x09) | (block.data > 0x0D)))])
    worded = ink[end] > ink[start]
    start, end, doc = start[worded], end[worded], doc[worded]
    _, first = np.unique(mix(span_hashes(sums, start, end) + doc.astype(np.uint64)), return_index=True)
    return np.bincount(doc, minlength=len(block)) - np.bincount(doc[first], minlength=len(block))


def _repeated_words(hashes: np.ndarray, words: Words) -> np.ndarray:
    """Words covered by windows that occur more than once in their document."""
    windows, at = window_hashes(hashes, words.counts, REPEAT_WINDOW)
    _, which, times = np.unique(mix(windows + words.doc[at].astype(np.uint64)), return_inverse=True, return_counts=True)
    at = at[times[which] > 1]
    covered = np.zeros(len(hashes) + 1, dtype=np.int32)
    np.add.at(covered, at, 1)
    np.add.at(covered, at + REPEAT_WINDOW, -1)
    return np.bincount(words.doc[np.cumsum(covered[:-1]) > 0], minlength=len(words.counts))


class _Fertility:
    """Vocabulary measures; each distinct word of a block is encoded once."""

    def __init__(self, vocabulary: tuple[bytes, bytes], model: bytes):
        self.encoder, self.pieces = byte_encoder(vocabulary), piece_processor(model)
        self.is_byte = np.array([self.pieces.is_byte(i) for i in range(self.pieces.get_piece_size())])

    def measure(self, block: Block, words: Words, hashes: np.ndarray, word_chars: np.ndarray) -> list[np.ndarray]:
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        data = block.data.tobytes()
        texts = [data[a:b].decode() for a, b in zip(words.start[first].tolist(), words.end[first].tolist(), strict=True)]
        tokens, ends = _flat([self.encoder.encode(" " + text) for text in texts])
        pieces, piece_ends = _flat(self.pieces.encode(texts, num_threads=1))
        lengths, piece_lengths = np.diff(ends), np.diff(piece_ends)
        fallback = np.diff(np.concatenate([[0], np.cumsum(self.is_byte[pieces])])[piece_ends])

        def total(per_word: np.ndarray) -> np.ndarray:
            return np.bincount(words.doc, weights=per_word[which], minlength=len(block))

        n_tokens = np.maximum(total(lengths), 1)
        own = lengths[which]
        at = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own) + np.repeat(ends[:-1][which], own)
        _, first, times = np.unique(np.repeat(words.doc, own) << 20 | tokens[at], return_index=True, return_counts=True)
        doc = np.repeat(words.doc, own)[first]
        entropy = np.log2(n_tokens) - np.bincount(doc, weights=times * np.log2(times), minlength=len(block)) / n_tokens
        return [word_chars / n_tokens, total(fallback) / np.maximum(total(piece_lengths), 1), entropy / np.log2(np.maximum(n_tokens, 2))]


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ends = np.cumsum([0, *map(len, lists)])
    return np.fromiter(chain.from_iterable(lists), dtype=np.int64, count=ends[-1]), ends


def judge_documents(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """Measure all documents and decide which to keep.

    Adds to `measure_documents`: `base_failed` (fewer than 20 words, or over 30%
    of the words in repeated windows) and `kept`. A document that passes is kept
    if each measure lies in its language's band around the median of all its
    texts. The band widens for short texts as the square root of their length, and
    its width comes from the quartiles. Equal texts count once in medians and
    quartiles, so a text with many copies does not set the band for the others.
    Documents without a language share one band. Medians and bands are stored before they are joined: Spark
    then knows their size and need not sort documents by language.
    """
    measured = stored(measure_documents(documents, folder), "token-fertility")
    texts = measured.select("lang", "text_hash", "word_chars", *MEASURES).dropDuplicates(["lang", "text_hash"]).drop("text_hash")
    texts = stored(texts, "distinct-texts")
    medians = texts.groupBy(F.col("lang").alias("band_lang")).agg(*(F.percentile_approx(name, 0.5, 1000).alias(f"{name}_median") for name in MEASURES))
    medians = stored(medians, "language-medians")
    same_lang = F.col("lang").eqNullSafe(F.col("band_lang"))
    steadiness = F.sqrt(F.least(F.col("word_chars") / F.col("chars_per_token") / STEADY_TOKENS, F.lit(1.0)))
    shifts = {f"{name}_shift": (F.col(name) - F.col(f"{name}_median")) * steadiness for name in MEASURES}
    centred, centred_texts = (rows.join(medians, same_lang).withColumns(shifts).drop("band_lang") for rows in (measured, texts))
    quartiles = [F.percentile_approx(f"{name}_shift", [0.25, 0.75], 1000).alias(f"{name}_quartiles") for name in MEASURES]
    bands = centred_texts.groupBy(F.col("lang").alias("band_lang")).agg(*quartiles)
    bands = stored(bands, "language-bands")
    inside = F.lit(True)
    for name, least in LEAST_WIDTH.items():
        shift, quartile = F.col(f"{name}_shift"), F.col(f"{name}_quartiles")
        inside &= (F.abs(F.col(name) - F.col(f"{name}_median")) <= least) | shift.between(BAND_WIDTH * quartile[0], BAND_WIDTH * quartile[1])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    judged = centred.join(bands, same_lang).withColumn("base_failed", failed)
    return judged.select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"), *MEASURES)


def keep_fluent(documents: DataFrame) -> DataFrame:
    """The documents that `judge_documents` keeps, with all columns as they came.

    Rows that share a doc_id go together; rows without one stay.
    """
    rejected = judge_documents(documents).where("not kept").select(F.col("doc_id").alias("rejected_id")).distinct()
    return documents.join(rejected, documents["doc_id"] == rejected["rejected_id"], "left_anti")


def document_fertility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts, vocabulary measures and verdicts of all documents."""
    return judge_documents(read_table(spark, tables_dir, "documents"))
