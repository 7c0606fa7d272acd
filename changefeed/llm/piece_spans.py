"""SentencePiece encoding that knows where in the source every piece comes from.

A model normalises text through a compiled character map: at each position the
longest mapped prefix is replaced. Recording the source range of every
replacement aligns the normalised text with the original, so each piece can be
projected to the original bytes it stands for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from changefeed.llm.vocabularies import PIECE_VOCABULARY, piece_processor, vocabulary_file
from changefeed.llm.words import blocks
from changefeed.sources.tables import read_table

_SPACE = "▁".encode()
ENCODED = "doc_id long, n_tokens long, ids binary, span_starts binary, span_ends binary, decoded string"


class CharacterMap:
    """A model's compiled character map: a double-array trie over UTF-8 prefixes,
    followed by the null-terminated replacements that its leaves point to."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], dtype="<u4").tolist()
        self.replacements = compiled[4 + size :]

    def longest_prefix(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped prefix of text[at:]."""
        if not self.units:
            return None
        found, node = None, self._children(0, self.units[0])
        for end in range(at, len(text)):
            node ^= text[end]
            unit = self.units[node] if node < len(self.units) else 0
            if unit & 0x800000FF != text[end]:
                break
            node = self._children(node, unit)
            if unit >> 8 & 1:
                start = self.units[node] & 0x7FFFFFFF
                found = end + 1 - at, self.replacements[start : self.replacements.index(b"\0", start)]
        return found

    @staticmethod
    def _children(node: int, unit: int) -> int:
        return node ^ (unit >> 10 << ((unit & 0x200) >> 6))


class SpanEncoder:
    """Encodes texts with a SentencePiece model and aligns the pieces with the source."""

    def __init__(self, model: bytes):
        self.processor = piece_processor(model)
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.rules, suffix = spec.normalizer_spec, spec.trainer_spec.treat_whitespace_as_suffix
        if suffix or not self.rules.escape_whitespaces:
            raise ValueError("models that mark spaces behind words, or not at all, are not supported")
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        names = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        lengths = [self._length(i, name) for i, name in enumerate(names)]
        self.lengths = np.array(lengths, dtype=np.int64)

    def _length(self, i: int, name: str) -> int:
        """Bytes of normalised text that a piece covers; -1 if only the text tells."""
        if self.processor.is_control(i):
            return 0
        if self.processor.is_unknown(i):
            return -1
        return 1 if self.processor.is_byte(i) else len(name.encode())

    def align(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Source range of each byte of the normalised text, with spaces as the model marks them."""
        if not self.map.units and not self.rules.remove_extra_whitespaces:
            source = np.frombuffer(text, dtype=np.uint8)
            width = np.where(source == 0x20, len(_SPACE), 1)
            begin = np.repeat(np.arange(len(source)), width)
            end = begin + 1
        else:
            begin, end = self._align_mapped(text)
        if self.rules.add_dummy_prefix and len(begin):
            prefix = np.zeros(len(_SPACE), dtype=np.int64)
            begin, end = np.concatenate([prefix, begin]), np.concatenate([prefix, end])
        return begin, end

    def _align_mapped(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        characters, at = [], 0
        while at < len(text):
            length, new = self.map.longest_prefix(text, at) or (_character_length(text[at]), None)
            new = text[at : at + length] if new is None else new
            characters += [(piece, at, at + length) for piece in (new[i : i + 1] for i in range(len(new)))]
            at += length
        if self.rules.remove_extra_whitespaces:
            spaces = [c[0] == b" " for c in characters]
            last = max((i for i, space in enumerate(spaces) if not space), default=-1)
            characters = [c for i, c in enumerate(characters[: last + 1]) if not spaces[i] or i and not spaces[i - 1]]
        widths = [len(_SPACE) if c[0] == b" " else 1 for c in characters]
        return tuple(np.repeat(np.array([c[i] for c in characters], dtype=np.int64), widths) for i in (1, 2))

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids with begin and end marks, and the source byte range of every id."""
        for text, ids in zip(texts, self.processor.encode(texts, add_bos=True, add_eos=True, num_threads=1), strict=True):
            ids = np.fromiter(ids, dtype=np.uint32, count=len(ids))
            lengths = self.lengths[ids]
            if (lengths < 0).any():
                lengths[1:-1] = [len(piece.encode()) for piece in self.processor.encode(text, out_type=str)]
            begin, end = self.align(text.encode())
            stop = np.cumsum(lengths)
            start = stop - lengths
            edge = np.concatenate([begin, [len(text.encode())]])
            yield ids, edge[start], np.where(lengths > 0, np.concatenate([[0], end])[stop], edge[start])


def _character_length(first: int) -> int:
    return 1 if first < 0xC0 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4


def encode_documents(documents: DataFrame, folder: str | None = None, name: str = PIECE_VOCABULARY) -> DataFrame:
    """Encode every whole text with a SentencePiece model, and decode the ids again.

    Returns one row per input row: `doc_id`, `n_tokens`, `ids` with begin and end
    marks, `span_starts` and `span_ends` (where in the text's UTF-8 bytes each id
    comes from; all three as little-endian unsigned 32-bit integers) and the
    `decoded` text. Marks have empty spans.

    A null text counts as empty and gives the two marks alone. Other columns are
    ignored, and repeated rows are encoded each.
    """
    model = documents.sparkSession.sparkContext.broadcast(vocabulary_file(name, folder))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SpanEncoder(model.value)
        for batch in batches:
            for block in blocks(batch.column(1)):
                texts = batch.column(1).slice(block.first, len(block)).fill_null("").to_pylist()
                found = list(encoder.encode(texts))
                decoded = encoder.processor.decode([ids.tolist() for ids, _, _ in found], num_threads=1)
                packed = [pa.array([x.astype("<u4").tobytes() for x in column], pa.binary()) for column in zip(*found, strict=True)]
                counts = pa.array([len(ids) for ids, _, _ in found], pa.int64())
                columns = [batch.column(0).slice(block.first, len(block)), counts, *packed, pa.array(decoded, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids", "span_starts", "span_ends", "decoded"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, ENCODED)


def encoded_document_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the ids, source spans and decoded text of every document."""
    encoded = encode_documents(read_table(spark, tables_dir, "documents"))
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        F.sha2(F.concat("span_starts", "span_ends"), 256).alias("spans_sha256"),
    )
