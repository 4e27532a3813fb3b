"""Byte-level BPE encoding and decoding with ``tiktoken`` and a local rank file.

Token ids are packed as little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer(ids, "<u4")``.
"""

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardlens.llm.batches import with_batch_columns, sanitize_text
from wardlens.llm.vocabularies import PACKED_ID, read_vocabulary

# The GPT-2 pre-tokenization pattern: each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Positions that no SPLIT_PATTERN match or lookahead can cross: between non-whitespace and whitespace, and
# between a letter and a digit or punctuation mark.
SAFE_BOUNDARY = r"(?<=\S)(?=[ \t\r\n])|(?<=[A-Za-z一-龥])(?=[!-@、。，])"

# tiktoken's regex engine overflows its stack on about a million whitespace characters.
_MAX_MATCHED_PIECE_LENGTH = 2**18


@dataclass
class BytePairCodec:
    """A BPE codec defined by rank file contents, a split pattern and the boundaries where text is safe to split.

    Attributes:
        piece_chars: longer texts are split at the first safe boundary after this many characters.
    """

    rank_file: bytes
    pattern: str = SPLIT_PATTERN
    safe_boundary: str = SAFE_BOUNDARY
    piece_chars: int = 16_384

    @classmethod
    def open(cls, path: str, **options) -> "BytePairCodec":
        """Load a codec from a ``.tiktoken`` file."""
        return cls(read_vocabulary(path), **options)

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        fields = self.rank_file.split()
        ranks = dict(
            zip(
                map(base64.b64decode, fields[0::2]), map(int, fields[1::2]), strict=True
            )
        )
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return self._encoding(self.pattern)

    @cached_property
    def _merging_only(self) -> tiktoken.Encoding:
        return self._encoding("(?s).+")

    def _pieces(self, text: str) -> Iterator[str]:
        boundary_pattern = re.compile(self.safe_boundary)
        start = 0
        while boundary := boundary_pattern.search(text, start + self.piece_chars):
            yield text[start : boundary.start()]
            start = boundary.start()
        yield text[start:]

    def _encoded_pieces(self, text: str) -> Iterator[np.ndarray]:
        for piece in self._pieces(text):
            if len(piece) <= _MAX_MATCHED_PIECE_LENGTH:
                yield self._splitting.encode_to_numpy(piece, disallowed_special=())
            else:
                for match in regex.finditer(self.pattern, piece):
                    yield self._merging_only.encode_to_numpy(
                        match[0], disallowed_special=()
                    )

    def encode(self, texts: pa.Array) -> tuple[list[bytes], list[int]]:
        """Return the packed token ids and the token count of each text."""
        packed_ids = [
            b"".join(
                ids.astype(PACKED_ID, copy=False).tobytes()
                for ids in self._encoded_pieces(text)
            )
            for text in texts.to_pylist()
        ]
        return packed_ids, [len(ids) // PACKED_ID.itemsize for ids in packed_ids]

    def decode(self, packed_ids: list[bytes | None]) -> list[bytes]:
        """Decode each sequence of packed token ids to bytes."""
        return [
            self._splitting.decode_bytes(np.frombuffer(ids or b"", PACKED_ID).tolist())
            for ids in packed_ids
        ]


def encode_texts(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add packed ``token_ids`` and ``n_tokens``. Null text has no tokens; special tokens are treated as plain text."""
    return with_batch_columns(
        docs, codec.encode, [sanitize_text()], "token_ids binary, n_tokens bigint"
    )


def decode_ids(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column of raw bytes, which may start or end mid-character.

    Null ids decode to empty bytes. An id missing from the rank file raises an error.
    """
    return with_batch_columns(
        encoded_df,
        lambda ids: [codec.decode(ids.to_pylist())],
        [col("token_ids")],
        "decoded binary",
    )


def encode_and_decode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Run the equivalent of ``encode_texts`` followed by ``decode_ids`` in a single Python UDF."""

    def round_trip(texts: pa.Array) -> tuple[list, list, list]:
        packed_ids, token_counts = codec.encode(texts)
        return packed_ids, token_counts, codec.decode(packed_ids)

    return with_batch_columns(
        docs,
        round_trip,
        [sanitize_text()],
        "token_ids binary, n_tokens bigint, decoded binary",
    )
