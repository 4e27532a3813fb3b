"""Split batches of texts into flat word arrays, with vectorized window and span operations."""

from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITESPACE = b" \t\n\x0b\x0c\r"
SPANS_TYPE = "array<struct<start: int, stop: int>>"

_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


class Words:
    """The words in a batch of non-null texts, split on ``separators``, which must include the line feed.

    Words are indexed across the batch. Text ``i`` has the words from ``firsts[i]`` up to ``firsts[i + 1]``, and
    ``rows`` maps each word to its text. Spans use word indices relative to their own text, with ``stop`` exclusive.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE):
        self._data, self._offsets = concat_bytes(texts, b"\n")
        self._edges = np.flatnonzero(np.diff(self._among(separators), prepend=True))
        self.begins, self.ends = self._edges[0::2], self._edges[1::2]
        self.firsts = np.searchsorted(self.begins, self._offsets)
        self.counts = np.diff(self.firsts)
        self.rows = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.rows)

    def _among(self, byte_set: bytes) -> np.ndarray:
        return np.frombuffer(
            self._data.translate(bytes(byte in byte_set for byte in range(256))), bool
        )

    @cached_property
    def values(self) -> pa.Array:
        """The bytes of every word."""
        buffers = [
            None,
            pa.py_buffer(np.append(self._edges, len(self._data))),
            pa.py_buffer(self._data),
        ]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        return words_and_separators.take(np.arange(0, len(self._edges), 2))

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.values.dictionary_encode()

    @cached_property
    def ids(self) -> np.ndarray:
        """Each word's index in ``vocabulary``."""
        return self._encoded.indices.to_numpy().astype(np.int64)

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words."""
        return self._encoded.dictionary

    def vocabulary_hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        distinct_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words, repeat(seed)),
            np.uint64,
            len(distinct_words),
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of every word."""
        return self.vocabulary_hashes(seed)[self.ids]

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` consecutive words within a single text."""
        last_rows = self.rows[length - 1 :]
        return np.flatnonzero(self.rows[: len(last_rows)] == last_rows)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each text."""
        return np.diff(np.concatenate([[0], np.cumsum(values)])[self.firsts])

    def count_bytes(self, byte_set: bytes) -> np.ndarray:
        """Count each text's bytes that are in ``byte_set``, which must not include the line feed."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self._among(byte_set)), self._offsets)
        )

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop indices of every maximal run of words selected by ``mask`` within a text."""
        continues_run = np.zeros(len(self) + 1, bool)
        continues_run[1:-1] = mask[:-1] & mask[1:]
        continues_run[self.firsts] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )

    def spans(self, mask: np.ndarray) -> pa.Array:
        """Convert a boolean word mask to a list of spans per text."""
        starts, stops = self.runs(mask)
        bounds = [
            (bound - self.firsts[self.rows[starts]]).astype(np.int32)
            for bound in (starts, stops)
        ]
        return to_list_array(
            pa.StructArray.from_arrays(bounds, ["start", "stop"]),
            np.searchsorted(starts, self.firsts),
        )

    def marks(self, spans: pa.Array) -> np.ndarray:
        """Convert per-text ``spans``, which may overlap or be null, to a boolean word mask."""
        rows = np.repeat(
            np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
        )
        bounds = [
            np.minimum(bound.to_numpy(), self.counts[rows])
            for bound in spans.flatten().flatten()
        ]
        return ranges_to_mask(
            self.firsts[rows] + bounds[0], self.firsts[rows] + bounds[1], len(self)
        )

    def without(self, mask: np.ndarray) -> pa.Array:
        """Return the texts with only the words selected by ``mask`` and their trailing separators removed."""
        starts, stops = self.runs(mask)
        rows = self.rows[starts]
        text_ends = self._offsets[1:] - 1
        byte_starts = self.begins[starts]
        byte_stops = np.minimum(
            np.append(self.begins, len(self._data))[stops], text_ends[rows]
        )
        run_lengths = np.diff(
            np.column_stack([byte_starts, byte_stops]).ravel(),
            prepend=0,
            append=len(self._data),
        )
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        keep_mask[text_ends] = False
        n_removed_bytes = (
            np.bincount(rows, byte_stops - byte_starts, len(text_ends)).astype(np.int64)
            + 1
        )
        offsets = self._offsets - np.concatenate([[0], np.cumsum(n_removed_bytes)])
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.frombuffer(self._data, np.uint8)[keep_mask]),
        ]
        return pa.Array.from_buffers(pa.large_string(), len(text_ends), buffers)


def concat_bytes(values: pa.Array, terminator: bytes = b"") -> tuple[bytes, np.ndarray]:
    """Concatenate ``values``, each followed by ``terminator``.

    Return the bytes and each value's start offset, with the total length as the final offset.
    """
    if not len(values):
        return b"", np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    if terminator:
        values = pc.binary_join_element_wise(
            values, pa.scalar(b"", values.type), pa.scalar(terminator, values.type)
        )
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return data[int(offsets[0]) : int(offsets[-1])].to_pybytes(), offsets - offsets[0]


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` into an Arrow list array at ``offsets``, whose last element is the total length."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def ranges_to_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true at positions covered by any range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(stops, minlength=size + 1)
        )[:size]
        > 0
    )


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range index and the position for every element of every range."""
    lengths = stops - starts
    range_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices)) + (stops - np.cumsum(lengths))[range_indices],
    )


def pair_ids(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dictionary-encode pairs of 31-bit integers, assigning ids from 0 in order of first occurrence."""
    return (
        pa.array(left << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )


def is_first_occurrence(ids: np.ndarray) -> np.ndarray:
    """Flag the first occurrence of each id. The ids must have been assigned in order of first occurrence."""
    return np.diff(np.maximum.accumulate(ids), prepend=-1) > 0


def reduce_sliding_windows(values: np.ndarray, length: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``length`` values to one value by repeatedly combining smaller windows."""
    width = 1
    while width < length:
        step = min(width, length - width)
        values = combine(values[:-step], values[step:])
        width += step
    return values


def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of 64-bit integers."""
    mixed = left * _HASH_MULTIPLIERS[0]
    mixed += right
    mixed ^= mixed >> np.uint64(32)
    mixed *= _HASH_MULTIPLIERS[1]
    return mixed
