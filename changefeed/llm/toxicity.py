"""Toxic documents, found by a recurrent network over overlapping windows.

Each word enters the network with learned vectors of the word and of its letters,
and with two scores: how strongly the whole word, and how strongly its first
characters, point to toxic documents. The network reads windows of words in both
directions; the most toxic windows decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.llm.recurrent_network import Adam, AttentiveRecurrentNet
from changefeed.llm.tables import stored
from changefeed.llm.training import fit_logistic, sigmoid, training_sample
from changefeed.llm.word_vectors import WordVectors, spell
from changefeed.llm.words import Block, Words, blocks, find_words, prefix_hashes, span_hashes
from changefeed.sources.tables import read_table

#: At most this many documents of each label are used for training.
SAMPLE_ROWS = 3000
WINDOW_WORDS = 64
WINDOW_STEP = 32
PREDICT_FROM = 0.3
#: Lengths in bytes of the word beginnings that serve as character inputs.
BEGINNINGS = range(3, 9)
#: Of this share of the words, training shows only letters, so that the network can judge unknown words.
LETTERS_ONLY = 0.4
#: Words and spellings of few training documents have slopes below this, so they are not learned by heart.
VECTOR_FLOOR = 0.003
_LEAST_DOCUMENTS = 3
#: Words of training windows are cut to this many bytes, which bounds what the driver holds.
_TRAINING_WORD_BYTES = 64
_WINDOWS_AT_ONCE = 2048
_TABLE_LOG2 = 20

_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 0x20


def _word_blocks(texts: pa.Array) -> Iterator[tuple[Block, Words, np.ndarray]]:
    """Blocks with their words (runs of letters, lower case) and the hashes of each word's
    features: the whole word, then its beginnings, 0 where the word is shorter."""
    for block in blocks(texts, fold_case=True):
        block = Block(block.first, _LETTERS[block.data], block.bounds)
        words = find_words(block)
        sums = prefix_hashes(block.data)
        features = np.zeros((1 + len(BEGINNINGS), len(words.start)), dtype=np.uint64)
        features[0] = span_hashes(sums, words.start, words.end)
        length = words.end - words.start
        for row, size in zip(features[1:], BEGINNINGS, strict=True):
            long = np.flatnonzero(length >= size)
            row[long] = span_hashes(sums, words.start[long], words.start[long] + size) ^ np.uint64(size)
        yield block, words, features


class Evidence:
    """How many toxic and clean training documents hold each telling feature."""

    def __init__(self, keys: np.ndarray, toxic: np.ndarray, clean: np.ndarray, totals: tuple[float, float]):
        order = np.argsort(toxic, kind="stable")
        self.keys = np.concatenate([np.zeros(1, dtype=np.uint64), keys[order]])
        self.toxic, self.clean = (np.concatenate([[0], x[order]]).astype(np.float32) for x in (toxic, clean))
        self.totals = totals
        self.table = np.zeros(1 << _TABLE_LOG2, dtype=np.int32)
        self.table[(self.keys >> np.uint64(64 - _TABLE_LOG2)).astype(np.int64)] = np.arange(len(self.keys))

    def inputs(self, features: np.ndarray, own_label: np.ndarray | None = None) -> np.ndarray:
        """Two inputs per word: evidence of the word and of its best beginning, 0 if unknown.

        For training documents, `own_label` per word takes the document itself
        out of the counts.
        """
        at = self.table[(features >> np.uint64(64 - _TABLE_LOG2)).astype(np.int64)]
        row, word = np.nonzero((at > 0) & (self.keys[at] == features))
        at = at[row, word]
        toxic, clean = self.toxic[at], self.clean[at]
        if own_label is not None:
            toxic, clean = toxic - own_label[word], clean - (1 - own_label[word])
        odds = np.log((toxic + 0.5) / (clean + 0.5) * (self.totals[1] + 1) / (self.totals[0] + 1))
        found = np.zeros((features.shape[1], 2), dtype=np.float32)
        np.maximum.at(found, (word, (row > 0).astype(int)), np.clip(odds / 4, 0, 2))
        return found


class WindowReader:
    """The network with the word vectors that feed it."""

    def __init__(self):
        self.vectors = WordVectors()
        self.network = AttentiveRecurrentNet(inputs=2 + 2 * self.vectors.size)

    def logits(self, block: Block, words: Words, hashes: np.ndarray, evidence: np.ndarray, place: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """One logit per window; a long text is read some windows at a time."""
        found = np.zeros(len(place))
        for at in range(0, len(place), _WINDOWS_AT_ONCE):
            part = slice(at, at + _WINDOWS_AT_ONCE)
            near = slice(place[part].min(), place[part].max() + 1)
            inputs = np.hstack([evidence[near], self.vectors.read(spell(block.data, words.start[near], words.end[near], hashes[near]))])
            found[part] = self.network.logits(inputs[place[part] - near.start] * mask[part, :, None], mask[part])
        return found

    def fit(self, texts: list[bytes], evidence: np.ndarray, toxic: np.ndarray, steps: int = 250, batch: int = 256, rate: float = 0.01) -> None:
        """Train on the texts of single windows, with the evidence of all their words; both classes weigh the same in total."""
        random = np.random.default_rng(11)
        data = np.frombuffer(b" ".join(texts), dtype=np.uint8)
        words = find_words(Block(0, data, np.array([0, len(data)])))
        hashes = span_hashes(prefix_hashes(data), words.start, words.end)
        counts = np.array([text.count(b" ") + 1 for text in texts], dtype=int)
        place, mask, _ = _windows(counts)
        importance = np.where(toxic > 0, 0.5 / max(toxic.sum(), 1), 0.5 / max((1 - toxic).sum(), 1)) * len(toxic)
        known = 2 + self.vectors.size
        network, vectors = Adam(self.network.weights), Adam(self.vectors.weights, VECTOR_FLOOR)
        epochs = -(-steps * batch // max(len(texts), batch))
        for epoch in range(epochs):
            order = random.permutation(len(texts))
            for at in range(0, len(order), batch):
                rows = order[at : at + batch]
                seen = mask[rows] > 0
                chosen = place[rows][seen]
                spelled = spell(data, words.start[chosen], words.end[chosen], hashes[chosen])
                shown = np.ones((len(chosen), 2 + 2 * self.vectors.size), dtype=np.float32)
                shown[random.random(len(chosen)) < LETTERS_ONLY, :known] = 0
                inputs = np.zeros((*seen.shape, shown.shape[1]), dtype=np.float32)
                inputs[seen] = np.hstack([evidence[chosen], self.vectors.read(spelled)]) * shown
                slopes = self.network.gradients(inputs, mask[rows], toxic[rows], importance[rows] / len(rows))
                to_vectors = (slopes["inputs"][seen] * shown)[:, 2:]
                network.step(slopes, rate * (1 - epoch / epochs))
                vectors.step(self.vectors.gradients(spelled, to_vectors), rate * (1 - epoch / epochs))


@dataclass
class ToxicityModel:
    evidence: Evidence
    reader: WindowReader
    calibration: np.ndarray


def _windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All overlapping windows of documents with these word counts: word numbers, mask and owning document."""
    per_doc = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW_WORDS) // WINDOW_STEP)), 0)
    doc = np.repeat(np.arange(len(per_doc)), per_doc)
    turn = np.arange(len(doc)) - np.repeat(np.cumsum(per_doc) - per_doc, per_doc)
    first = (np.cumsum(counts) - counts)[doc, None]
    place = turn[:, None] * WINDOW_STEP + np.arange(WINDOW_WORDS)
    mask = place < counts[doc, None]
    return first + np.where(mask, place, 0), mask.astype(np.float32), doc


def _summary(logits: np.ndarray, doc: np.ndarray, documents: int) -> np.ndarray:
    """Per document: the highest and the third-highest logit, the mean chance and the log count of windows."""
    order = np.lexsort((-logits, doc))
    counts = np.bincount(doc, minlength=documents)
    first = np.cumsum(counts) - counts
    found = np.zeros((documents, 4))
    some = counts > 0
    found[some, 0] = logits[order[first[some]]]
    found[some, 1] = logits[order[first[some] + np.minimum(2, counts[some] - 1)]]
    found[some, 2] = (np.bincount(doc, weights=sigmoid(logits), minlength=documents)[some]) / counts[some]
    found[:, 3] = np.log1p(counts)
    return found


def _evidence(sample: DataFrame) -> Evidence:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(0).to_numpy()
            keys = [np.zeros((2, 0), dtype=np.uint64)]
            for block, words, features in _word_blocks(batch.column(1)):
                labels = toxic[block.first :][: len(block)]
                for label in (0, 1):
                    chosen = labels[words.doc] == label
                    pairs = np.stack([features[:, chosen].ravel(), np.broadcast_to(words.doc[chosen], (len(features), chosen.sum())).ravel().astype(np.uint64)])
                    pairs = pairs[:, pairs[0] > 0]
                    pairs = pairs[:, np.lexsort(pairs)]
                    fresh = np.concatenate([[True], (pairs[:, 1:] != pairs[:, :-1]).any(axis=0)])[: pairs.shape[1]]
                    keys.append(np.stack([pairs[0, fresh], np.full(fresh.sum(), label, dtype=np.uint64)]))
            key, label = np.concatenate(keys, axis=1)
            distinct, which = np.unique(key, return_inverse=True)
            sums = [np.bincount(which, weights=label == value, minlength=len(distinct)).astype(np.int64) for value in (1, 0)]
            yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), *map(pa.array, sums)], ["feature", "toxic", "clean"])

    totals = {row["label"]: row["n"] for row in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    total = float(totals.get(1, 0)), float(totals.get(0, 0))
    counts = sample.select("label", "text").mapInArrow(count, "feature long, toxic long, clean long").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    telling = counts.where((F.col("toxic") >= _LEAST_DOCUMENTS) & ((F.col("toxic") + 0.5) * (total[1] + 1) > 3 * (F.col("clean") + 0.5) * (total[0] + 1)))
    strongest = telling.orderBy(F.desc("toxic"), "feature").limit(1 << _TABLE_LOG2 - 3).toPandas()
    return Evidence(strongest["feature"].to_numpy(np.int64).view(np.uint64), strongest["toxic"].to_numpy(), strongest["clean"].to_numpy(), total)


def train_toxicity(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel | None:
    """Learn from a bounded sample of labelled documents; `label` is 1 for toxic ones.

    Every sampled document gives its most suspicious windows to the network, and
    the summary of all its windows to the calibration. Returns None if either
    label is missing.
    """
    sample = stored(training_sample(documents, labels, sample_rows).select(F.col("label").cast("int"), "text", "share", "mixed"), "toxicity-sample")
    evidence = _evidence(sample)
    if not min(evidence.totals):
        return None
    shared = sample.sparkSession.sparkContext.broadcast(evidence)

    def suspicious(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, order = batch.column(0).to_numpy(), batch.column(2)
            for block, words, features in _word_blocks(batch.column(1)):
                own = labels[block.first :][: len(block)]
                inputs = shared.value.inputs(features, own[words.doc])
                place, mask, doc = _windows(words.counts)
                strength = (inputs.sum(axis=1)[place] * mask).sum(axis=1)
                ranked = np.lexsort((-strength, doc))
                turn = np.arange(len(doc)) - np.searchsorted(doc[ranked], doc[ranked])
                chosen = ranked[turn < np.where(own[doc[ranked]] == 1, 1, 2)]
                spans = [at[shown > 0] for at, shown in zip(place[chosen], mask[chosen], strict=True)]
                texts = [b" ".join(block.data[a : min(b, a + _TRAINING_WORD_BYTES)].tobytes() for a, b in zip(words.start[at], words.end[at], strict=True)) for at in spans]
                columns = [pa.array(own[doc[chosen]]), order.take(pa.array(block.first + doc[chosen])), pa.array(texts, pa.binary()), pa.array([inputs[at].tobytes() for at in spans], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["label", "mixed", "words", "evidence"])

    rows = sample.select("label", "text", "mixed").mapInArrow(suspicious, "label int, mixed long, words binary, evidence binary").orderBy("mixed", "words").collect()
    reader = WindowReader()
    scores = np.frombuffer(b"".join(row["evidence"] for row in rows), dtype=np.float32).reshape(-1, 2)
    reader.fit([bytes(row["words"]) for row in rows], scores, np.array([row["label"] for row in rows], dtype=np.float32))
    rows = _summaries(sample, evidence, reader, ["label", "share", "mixed"]).orderBy("mixed").collect()
    measures = np.array([row["summary"] for row in rows]).reshape(len(rows), -1)
    toxic, weights = np.array([[row["label"]] for row in rows], dtype=float), np.array([row["share"] for row in rows])
    return ToxicityModel(evidence, reader, fit_logistic(measures, toxic, weights, steps=1500, decay=1e-4))


def _summaries(rows: DataFrame, evidence: Evidence, reader: WindowReader, kept: list[str]) -> DataFrame:
    """The `kept` columns with a `summary` of all windows of each whole text.

    With a `label` among the columns, a document's own share is taken out of the
    evidence.
    """
    shared = rows.sparkSession.sparkContext.broadcast((evidence, reader))
    rows = rows.select(*kept, F.col("text").cast("string").alias("text"))
    schema = rows.drop("text").withColumn("summary", F.array(F.lit(0.0))).schema

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        evidence, reader = shared.value
        for batch in batches:
            for block, words, features in _word_blocks(batch.column("text")):
                part = batch.slice(block.first, len(block))
                own = part.column("label").to_numpy()[words.doc] if "label" in kept else None
                place, mask, doc = _windows(words.counts)
                logits = reader.logits(block, words, features[0], evidence.inputs(features, own), place, mask)
                summary = _summary(logits, doc, len(block))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(block) + 1, dtype=np.int32) * 4), pa.array(summary.ravel()))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], lists], schema.names)

    return rows.mapInArrow(summarise, schema)


def score_toxicity(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Score every whole text: `doc_id`, `score` (0 to 1, higher is more toxic) and `predicted` (1 from 0.3 on).

    A text that is null or has no letter scores 0, as does every text without a
    model. Other columns are not used.
    """
    if model is None:
        return documents.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    weights = [float(x) for x in model.calibration[:, 0]]
    total = sum((F.col("summary")[i] * weight for i, weight in enumerate(weights[:-1])), F.lit(weights[-1]))
    chance = F.when(F.col("summary")[3] > 0, 1 / (1 + F.exp(-total))).otherwise(0.0)
    scored = _summaries(documents, model.evidence, model.reader, ["doc_id"]).select("doc_id", chance.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= PREDICT_FROM).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labelled ones."""
    documents, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_toxicity(documents, labels.where(~held_out).select("doc_id", F.col("toxic").alias("label")))
    return score_toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
