"""A common interface over tokenizer libraries, mapping text to token ids and token ids to bytes.

An encoder is loaded from a file on the driver and serialized to the executors as that file's contents.
"""

from abc import ABC, abstractmethod
from functools import cached_property
from pathlib import Path
from typing import Self

import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

# A byte-level vocabulary maps these bytes to themselves and the rest to consecutive code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


class Encoder(ABC):
    def __init__(self, definition: bytes):
        self._definition = definition

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        return cls(Path(path).read_bytes())

    def __reduce__(self):
        return type(self), (self._definition,)

    @abstractmethod
    def encode(self, text: str) -> list[int]:
        """Return the token ids of ``text``, which must start with a space. Special tokens are treated as plain text."""

    @property
    @abstractmethod
    def spellings(self) -> pa.BinaryArray:
        """The bytes of each token, indexed by token id."""


class ByteLevelEncoder(Encoder):
    """Encoder for a byte-level vocabulary in the ``tokenizers`` JSON format."""

    def encode(self, text: str) -> list[int]:
        # Only the batch API can skip computing offsets.
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    @cached_property
    def spellings(self) -> pa.BinaryArray:
        unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        byte_decoder = dict(enumerate(unprintable, start=0x100))
        added_tokens = {
            token_id: token.content
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }

        def token_to_bytes(token_id: int) -> bytes:
            if token_id in added_tokens:
                return added_tokens[token_id].encode()
            return (
                self._tokenizer.id_to_token(token_id)
                .translate(byte_decoder)
                .encode("latin-1")
            )

        return pa.array(
            map(token_to_bytes, range(self._tokenizer.get_vocab_size())), pa.binary()
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class SentencePieceEncoder(Encoder):
    """Encoder for a SentencePiece model that adds its own leading space (dummy prefix)."""

    def encode(self, text: str) -> list[int]:
        return self._processor.encode(text[1:])

    @cached_property
    def spellings(self) -> pa.BinaryArray:
        def token_to_bytes(token_id: int) -> bytes:
            piece = self._processor.id_to_piece(token_id)
            if self._processor.is_byte(token_id):
                return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
            return piece.replace(_SPACE_MARKER, " ").encode()

        return pa.array(
            map(token_to_bytes, range(self._processor.vocab_size())), pa.binary()
        )

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)
