"""Language identification with error-correcting output codes.

Every language gets a codeword of bits, and one binary classifier over byte
n-grams predicts each bit. A text belongs to the language whose codeword loses
least, with every bit's loss weighted by how reliable its classifier proved to
be. So single wrong bits are outvoted, and a close second codeword shows that a
text is ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changefeed.llm.tables import rows_with_text, text_of
from changefeed.llm.training import fit_logistic, training_sample
from changefeed.sources.tables import read_table

UNDETERMINED = "und"
#: At most this many documents are used for training, shared among the languages.
SAMPLE_ROWS = 3000
#: Below this lead of the best codeword over the next one, a text is ambiguous.
AMBIGUOUS_LEAD = 0.1
_BUCKETS_LOG2 = 12

_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 0x20
_LETTERS = _LETTERS.tobytes()


@dataclass
class LanguageCodes:
    """Codewords (+1 and -1) of the languages, the bits' classifiers and weights."""

    languages: list[str]
    codewords: np.ndarray
    classifiers: np.ndarray
    bit_weights: np.ndarray

    def decode(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text: the nearest language, its score (0 to 1) and its lead over the next."""
        margins = features @ self.classifiers[:-1] + self.classifiers[-1]
        losses = np.logaddexp(0, -margins[:, None, :] * self.codewords) @ self.bit_weights
        chances = np.exp(losses.min(axis=1, keepdims=True) - losses)
        chances /= chances.sum(axis=1, keepdims=True)
        ordered = np.sort(chances, axis=1)
        lead = ordered[:, -1] - ordered[:, -2] if len(self.languages) > 1 else ordered[:, -1]
        return losses.argmin(axis=1), ordered[:, -1], lead


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 for each language, far apart from one another.

    Up to six languages get every way to part them in two; for more, the best of
    many random codes of ten bits per doubling is taken.
    """
    if languages <= 6:
        splits = np.arange(1, max(2, 2 ** (languages - 1)))
        return np.where(splits[None, :] >> np.arange(languages)[:, None] & 1, 1, -1)
    random, best, widest = np.random.default_rng(3), None, -1
    for _ in range(200):
        code = random.choice([-1, 1], size=(languages, int(10 * np.ceil(np.log2(languages)))))
        apart = (code.shape[1] - code @ code.T) // 2 + code.shape[1] * np.eye(languages, dtype=int)
        if (np.abs(code.sum(axis=0)) < languages).all() and apart.min() > widest:
            best, widest = code, apart.min()
    return best


def ngram_shares(texts: list[str]) -> np.ndarray:
    """Square roots of each text's shares of hashed byte n-grams of one to three letters."""
    found = np.zeros((len(texts), 2**_BUCKETS_LOG2), dtype=np.float32)
    shift = np.uint32(32 - _BUCKETS_LOG2)
    for row, text in zip(found, texts, strict=True):
        letters = np.frombuffer(b" " + text.lower().encode().translate(_LETTERS) + b" ", dtype=np.uint8)
        letters = letters[np.concatenate([[True], (letters[1:] != 0x20) | (letters[:-1] != 0x20)])].astype(np.uint32)
        grams = letters
        for width in (1, 2, 3):
            if width > 1:
                grams = (grams[:-1] << np.uint32(8)) + letters[width - 1 :]
            buckets = (grams + np.uint32(width << 24)) * np.uint32(0x9E3779B1) >> shift
            row += np.bincount(buckets, minlength=len(row))
        np.sqrt(row / row.sum(), out=row)
    return found


def train_language_codes(documents: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageCodes:
    """Learn from `text` and non-null `lang` of at most `sample_rows` documents."""
    known = documents.where("lang is not null and text is not null")
    languages = sorted(row["lang"] for row in known.select("lang").distinct().collect())
    if not languages:
        return LanguageCodes([], np.zeros((0, 0)), np.zeros((1, 0)), np.zeros(0))
    sample = training_sample(known, known.select("doc_id", F.col("lang").alias("label")), max(1, sample_rows // len(languages)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                rows = [row.tobytes() for row in ngram_shares(part.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column("label"), part.column("mixed"), pa.array(rows, pa.binary())], ["label", "mixed", "features"])

    rows = sample.select("text", "label", "mixed").mapInArrow(count, "label string, mixed long, features binary").orderBy("mixed").collect()
    features = np.frombuffer(b"".join(row["features"] for row in rows), dtype=np.float32).reshape(len(rows), -1)
    label = np.array([languages.index(row["label"]) for row in rows])
    code = codewords(len(languages))
    bits, even = (code[label] > 0).astype(np.float32), np.ones(len(rows), dtype=np.float32)
    test = np.arange(len(rows)) % 5 == 0
    trial = fit_logistic(features[~test], bits[~test], even[~test]) if (~test).any() else np.zeros((features.shape[1] + 1, code.shape[1]))
    wrong = ((features[test] @ trial[:-1] + trial[-1] > 0) != (bits[test] > 0)).mean(axis=0)
    return LanguageCodes(languages, code, fit_logistic(features, bits, even), np.maximum(0.05, 1 - 2 * wrong))


def identify_languages(documents: DataFrame, model: LanguageCodes) -> DataFrame:
    """The language of every whole text: `doc_id`, `lang_pred`, `score` (0 to 1) and `ambiguous`.

    A text that is null or has no letter is `und` with score 0, as is every text
    if no language was learned. Other columns are not used.
    """
    return _identified(rows_with_text(documents, ["doc_id"]), model).select("row.doc_id", "lang_pred", "score", "ambiguous")


def _identified(rows: DataFrame, model: LanguageCodes) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(model)
    schema = StructType([rows.schema["row"], *StructType.fromDDL("lang_pred string, score double, ambiguous boolean").fields])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = [text or "" for text in text_of(part).to_pylist()]
                written = np.array([bool(model.languages) and any(map(str.isalpha, text)) for text in texts])
                best, score, lead = np.zeros(len(texts), dtype=int), np.zeros(len(texts)), np.zeros(len(texts))
                if written.any():
                    best[written], score[written], lead[written] = model.decode(ngram_shares([t for t, w in zip(texts, written, strict=True) if w]))
                names = [model.languages[i] if w else UNDETERMINED for i, w in zip(best, written, strict=True)]
                columns = [part.column(0), pa.array(names, pa.string()), pa.array(score), pa.array(written & (lead < AMBIGUOUS_LEAD))]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.mapInArrow(identify, schema)


def keep_identified(documents: DataFrame) -> DataFrame:
    """The documents in one clear language, learned from their own `lang` column.

    Texts without a letter and ambiguous ones go. All columns are returned as
    they came. If no row has a language to learn from, all documents stay.
    """
    model = train_language_codes(documents)
    if not model.languages:
        return documents
    return _identified(rows_with_text(documents), model).where((F.col("lang_pred") != UNDETERMINED) & ~F.col("ambiguous")).select("row.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_language_codes(documents.where(~held_out))
    return identify_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
