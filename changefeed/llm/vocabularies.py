"""Public tokenizer vocabularies, read once and shipped to the tasks that use them.

Functions take the folder of the vocabulary files; without one they use the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import sentencepiece
import tiktoken
from tokenizers import Tokenizer

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
#: How the byte-level vocabulary splits a text before merging: contractions, then words, numbers and other runs with the space before them.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """The bytes of a vocabulary file, read on the machine that builds the job."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


#: The one special token of the byte-level vocabulary; it has an id of its own wherever a text spells it out.
END_OF_TEXT = "<|endoftext|>"
#: White space of this length is left to the slower library, since the fast one can run out of stack on it.
LONG_SPACE = 100_000
_LONG_SPACE = re.compile(rf"\s{{{LONG_SPACE}}}")


class ByteEncoder:
    """Byte-level BPE with the ids of the `tokenizers` library, several times as fast."""

    def __init__(self, ranks: bytes, definition: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._fast = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})
        self._definition = definition

    def encode(self, text: str) -> list[int]:
        if len(text) >= LONG_SPACE and _LONG_SPACE.search(text):
            return _library(self._definition).encode(text, add_special_tokens=False).ids
        if END_OF_TEXT in text:
            return self._fast.encode(text, allowed_special="all")
        return self._fast.encode_ordinary(text)


@lru_cache(maxsize=1)
def _library(definition: bytes) -> Tokenizer:
    return Tokenizer.from_buffer(definition)


@lru_cache(maxsize=2)
def _byte_encoder(ranks: bytes, definition: bytes) -> ByteEncoder:
    return ByteEncoder(ranks, definition)


def byte_encoder(files: tuple[bytes, bytes]) -> ByteEncoder:
    """The encoder of the files that `byte_vocabulary` read, built once per worker."""
    return _byte_encoder(*files)


def byte_vocabulary(folder: str | None = None) -> tuple[bytes, bytes]:
    """The byte-level vocabulary's files, for `byte_encoder`."""
    return vocabulary_file(BYTE_VOCABULARY, folder), vocabulary_file(BYTE_TOKENIZER, folder)


@lru_cache(maxsize=2)
def piece_processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """A SentencePiece encoder and decoder."""
    return sentencepiece.SentencePieceProcessor(model_proto=model)
