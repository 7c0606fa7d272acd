"""A quality score from how well texts compress.

Two Zstandard dictionaries are built, one from good and one from bad texts. A
text that shrinks more with the good dictionary resembles the good texts. The
difference of both sizes, normalised, and the share of the text that remains are
turned into a calibrated probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.llm.training import fit_logistic, sigmoid, training_sample
from changefeed.sources.tables import read_table

#: At most this many documents of each label are used for training.
SAMPLE_ROWS = 3000
#: Texts are compressed in passages of this many bytes, so that the dictionary counts throughout.
PASSAGE_BYTES = 1024
DICTIONARY_BYTES = 1 << 16
#: At most this many passages of each label make its dictionary.
DICTIONARY_PASSAGES = 4000
PREDICT_FROM = 0.3
_LEVEL = 3


@dataclass
class QualityModel:
    """Dictionaries of bad and good texts, and the calibration of the compressed sizes."""

    dictionaries: list[bytes]
    centre: np.ndarray
    spread: np.ndarray
    calibration: np.ndarray


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=_LEVEL)
    return zstandard.ZstdCompressor(level=_LEVEL, dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False)


def passages(text: bytes) -> list[bytes]:
    """The whole text in passages of at most PASSAGE_BYTES bytes; an empty text is one passage."""
    return [text[at : at + PASSAGE_BYTES] for at in range(0, max(1, len(text)), PASSAGE_BYTES)]


def size_measures(text: bytes, compressors: list[zstandard.ZstdCompressor]) -> list[float]:
    """Normalised size difference and remaining share, over the whole text and at the worst passage.

    A short last passage counts in the whole text only.
    """
    parts = passages(text)
    lengths = np.array([max(1, len(part)) for part in parts], dtype=float)
    bad, good = np.array([[len(c.compress(part)) for part in parts] for c in compressors], dtype=float)
    difference, rest = (bad - good) / (bad + good), (bad + good) / lengths
    full = slice(None) if len(parts) == 1 or lengths[-1] > PASSAGE_BYTES / 2 else slice(-1)
    total = bad.sum() + good.sum()
    return [(bad.sum() - good.sum()) / total, difference[full].min(), np.log(total / lengths.sum()), np.log(rest[full].min()), 1 / np.sqrt(lengths.sum())]


def _measured(rows: DataFrame, kept: list[str], dictionaries: list[bytes]) -> DataFrame:
    """The `kept` columns with the `measures` of every whole text."""
    shared = rows.sparkSession.sparkContext.broadcast(dictionaries)
    rows = rows.select(*kept, F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    schema = rows.drop("text").withColumn("measures", F.array(F.lit(0.0))).schema

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = [_compressor(dictionary) for dictionary in shared.value]
        for batch in batches:
            found = [size_measures(text.as_py(), compressors) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.list_(pa.float64()))], schema.names)

    return rows.mapInArrow(measure, schema)


def train_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel | None:
    """Learn from labelled documents: half of a bounded sample makes the dictionaries, half calibrates.

    `labels` has `doc_id` and `label` (1 good, 0 bad). Returns None if either
    label is missing or has too little text for a dictionary.
    """
    sample = training_sample(documents, labels, sample_rows)
    first_half = F.pmod("mixed", F.lit(2)) == 0

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(label.as_py(), part) for label, text in zip(*batch.columns, strict=True) for part in passages(text.as_py().encode())]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], kind) for i, kind in enumerate((pa.int32(), pa.binary()))], ["label", "passage"])

    parts = sample.where(first_half).select(F.col("label").cast("int"), "text").mapInArrow(cut, "label int, passage binary")
    dictionaries = []
    for label in (0, 1):
        chosen = parts.where((F.col("label") == label) & (F.octet_length("passage") >= 64)).orderBy(F.xxhash64("passage"), "passage").limit(DICTIONARY_PASSAGES)
        texts = [bytes(row["passage"]) for row in chosen.collect()]
        size = min(DICTIONARY_BYTES, sum(map(len, texts)) // 4)
        if len(texts) < 8 or size < 512:
            return None
        dictionaries.append(zstandard.train_dictionary(size, texts).as_bytes())
    rows = _measured(sample.where(~first_half), ["label", "share", "mixed"], dictionaries).orderBy("mixed").collect()
    measures = np.array([row["measures"] for row in rows]).reshape(len(rows), -1)
    good = np.array([[row["label"]] for row in rows], dtype=float)
    if not 0 < good.sum() < len(good):
        return None
    centre, spread = measures.mean(axis=0), measures.std(axis=0) + 1e-9
    weights = np.array([row["share"] for row in rows])
    return QualityModel(dictionaries, centre, spread, fit_logistic((measures - centre) / spread, good, weights, steps=1500, decay=1e-4))


def score_quality(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """Score every whole text: `doc_id`, `score` (0 to 1, higher is better) and `predicted` (1 from 0.3 on).

    A null text counts as empty. Without a model every score is 0.5. Other
    columns are not used.
    """
    if model is None:
        return documents.select("doc_id", F.lit(0.5).alias("score"), F.lit(1).alias("predicted"))
    weights = model.calibration[:-1, 0] / model.spread
    start = float(model.calibration[-1, 0] - weights @ model.centre)
    total = sum((F.col("measures")[i] * float(weight) for i, weight in enumerate(weights)), F.lit(start))
    scored = _measured(documents, ["doc_id"], model.dictionaries).select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= PREDICT_FROM).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled ones."""
    documents, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_quality(documents, labels.where(~held_out).select("doc_id", F.col("quality").alias("label")))
    return score_quality(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
