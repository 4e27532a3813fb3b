"""Exact token counts for documents of any length, computed by aligning overlapping chunks.

A tokenizer needs about 100 bytes of memory per character, so long texts are encoded in chunks.
Tokens near a chunk boundary can be wrong, so chunks overlap and are spliced after a complete unit
that appears at the same offsets in both encodings. The result is exact:

- For SentencePiece BPE, the unit is a token. A sequence is the BPE encoding of its text if and only if
  every adjacent token pair is the encoding of that pair's text, and every adjacent pair in the spliced
  sequence is also adjacent in one of the chunks.
- For ``tokenizers`` files, the unit is a pre-tokenized word. Words are encoded independently, and
  pre-tokenization restarts after each word.
"""

from array import array
from bisect import bisect_left
from dataclasses import dataclass
from functools import cached_property
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from wardlens.llm.batches import with_batch_columns, sanitize_text
from wardlens.llm.vocabularies import load_json_tokenizer, read_vocabulary


@dataclass
class SentencePieceEncoder:
    """Encoder backed by a SentencePiece model."""

    content: bytes

    @cached_property
    def _model(self):
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)

    @cached_property
    def margin(self) -> int | None:
        """Minimum distance in characters from a unit to a chunk boundary, or None if splicing may be inexact.

        Exact splicing requires a BPE model (detected by its integer rank scores) that does not normalise text.
        """
        probe = " a  ﬁ é \U0010fffd "
        has_integer_scores = all(
            self._model.get_score(piece).is_integer()
            for piece in range(self._model.get_piece_size())
        )
        return (
            1
            if has_integer_scores
            and self._model.decode(self._model.encode(probe)) == probe
            else None
        )

    def count(self, text: str) -> int:
        return len(self._model.encode(text))

    def units(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit's end offset and cumulative token count. An unknown character's bytes form one unit."""
        ends = np.fromiter(
            map(itemgetter(1), self._model.encode_as_offset_mapping(text)["offsets"]),
            np.int64,
        )
        last_token_indices = np.flatnonzero(np.diff(ends, prepend=0))
        return ends[last_token_indices], last_token_indices + 1


@dataclass
class HuggingFaceEncoder:
    """Encoder backed by the Hugging Face ``tokenizers`` library."""

    content: bytes

    @cached_property
    def _model(self):
        return load_json_tokenizer(self.content)

    @cached_property
    def margin(self) -> int:
        """Minimum distance in characters from a unit to a chunk boundary; longer than any truncated special token."""
        return max(
            [
                8,
                *(
                    len(token.content)
                    for token in self._model.get_added_tokens_decoder().values()
                ),
            ]
        )

    def count(self, text: str) -> int:
        return len(self._model.encode_batch_fast([text], add_special_tokens=False)[0])

    def units(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's end offset and cumulative token count."""
        encoding = self._model.encode(text, add_special_tokens=False)
        ends = np.fromiter(map(itemgetter(1), encoding.offsets), np.int64)
        last_token_indices = np.flatnonzero(
            np.diff(np.array(encoding.word_ids, np.int64), append=-1)
        )
        last_token_indices = last_token_indices[
            np.diff(ends[last_token_indices], append=len(text) + 1) > 0
        ]
        return ends[last_token_indices], last_token_indices + 1


def count_tokens_chunked(
    encoder: SentencePieceEncoder | HuggingFaceEncoder,
    text: str,
    chunk_chars: int,
    overlap_chars: int,
) -> int:
    """Count the tokens in ``text`` by encoding it in overlapping chunks.

    Invariant: ``ends`` and ``totals`` describe the exact encoding of ``text[:processed_chars]``. If the next chunk
    shares no unit with that encoding, it is widened on both sides, back to the start of the text if necessary.
    """
    if len(text) <= chunk_chars or encoder.margin is None:
        return encoder.count(text)
    ends = array("q")
    totals = array("q")
    processed_chars = 0
    overlap = overlap_chars
    while processed_chars < len(text):
        start = max(0, processed_chars - overlap)
        stop = processed_chars + max(chunk_chars, overlap)
        chunk_ends, chunk_totals = encoder.units(text[start:stop])
        chunk_ends += start
        n_retained = n_skipped = 0
        if start:
            splice_point = _find_common_unit(
                ends,
                chunk_ends,
                start + encoder.margin,
                processed_chars - encoder.margin,
            )
            if splice_point is None:
                # An odd overlap also shifts the chunk's alignment in periodic text.
                overlap = 2 * overlap + 1
                continue
            n_retained, n_skipped = splice_point
            chunk_totals += totals[n_retained - 1] - chunk_totals[n_skipped - 1]
        ends[n_retained:] = array("q", chunk_ends[n_skipped:].tobytes())
        totals[n_retained:] = array("q", chunk_totals[n_skipped:].tobytes())
        processed_chars, overlap = stop, overlap_chars
    return totals[-1] if totals else 0


def _find_common_unit(
    left: array, right: np.ndarray, min_offset: int, max_offset: int
) -> tuple[int, int] | None:
    """Return each side's unit count up to and including the first common unit in the offset range, or None."""
    for right_index in range(
        bisect_left(right, min_offset) + 1, bisect_left(right, max_offset + 1)
    ):
        left_index = bisect_left(left, right[right_index])
        if (
            0 < left_index < len(left)
            and left[left_index] == right[right_index]
            and left[left_index - 1] == right[right_index - 1]
        ):
            return left_index + 1, right_index + 1
    return None


def load_encoder(tokenizer: str) -> SentencePieceEncoder | HuggingFaceEncoder:
    """Load a Hugging Face encoder for a ``.json`` file, or a SentencePiece encoder otherwise."""
    return (
        HuggingFaceEncoder if tokenizer.endswith(".json") else SentencePieceEncoder
    )(read_vocabulary(tokenizer))


def count_tokens(
    docs: DataFrame, tokenizer: str, chunk_chars: int = 16_384, overlap_chars: int = 128
) -> DataFrame:
    """Add ``n_tokens``, matching the tokenizer library's count for the full text without BOS or EOS tokens.

    Null or empty text has 0 tokens. Chunk and overlap sizes never affect the count. Requires no shuffle.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("Chunks and overlaps need at least one character")
    encoder = load_encoder(tokenizer)

    def count_batch_tokens(texts: pa.Array) -> list[list[int]]:
        return [
            [
                count_tokens_chunked(encoder, text, chunk_chars, overlap_chars)
                for text in texts.to_pylist()
            ]
        ]

    return with_batch_columns(
        docs, count_batch_tokens, [sanitize_text()], "n_tokens bigint"
    )
