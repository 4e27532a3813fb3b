"""A fixed-size cache from words to token ids, with vectorized batch lookups."""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlens.llm.words import concat_bytes, mix

_BYTES_PER_SLOT = 6
_PREFIX_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


class _BinaryBuffer:
    """A fixed-capacity, append-only buffer of byte strings. Entry 0 is the empty string."""

    def __init__(self, max_entries: int, size: int):
        self._data = np.empty(size, np.uint8)
        self._offsets = np.zeros(max_entries + 2, np.int32)
        self.count = 1

    def append(self, values: pa.Array) -> bool:
        """Append all ``values``, or append nothing and return False if they do not fit."""
        (data, offsets), used_bytes = concat_bytes(values), int(
            self._offsets[self.count]
        )
        if used_bytes + len(data) > len(self._data) or self.count + len(offsets) > len(
            self._offsets
        ):
            return False
        self._data[used_bytes : used_bytes + len(data)] = np.frombuffer(data, np.uint8)
        self._offsets[self.count : self.count + len(offsets)] = used_bytes + offsets
        self.count += len(values)
        return True

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return (
            pa.Array.from_buffers(pa.binary(), self.count, buffers)
            .take(indices)
            .cast(pa.large_binary())
        )


class WordCache:
    """A direct-mapped cache from words to packed token ids, cleared when full.

    Words are always compared by their bytes, so hash collisions and the number of slots cannot affect the ids.

    Args:
        encode: returns the packed token ids for words that miss the cache.
        n_slots: the number of hash slots; each takes 20 bytes.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.Array], n_slots: int):
        self._encode = encode
        self._slots = np.zeros(n_slots, np.int32)
        self._words, self._ids = (
            _BinaryBuffer(n_slots // 2, _BYTES_PER_SLOT * n_slots) for _ in range(2)
        )

    def ids_of(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids for each word. ``words`` may contain duplicates."""
        signatures = _compute_signatures(words)
        hashes = reduce(mix, signatures) >> 32
        deduped_indices, inverse_indices = _deduplicate_words(signatures, hashes)
        return self._look_up(
            words.take(deduped_indices), hashes.take(deduped_indices)
        ).take(inverse_indices)

    def _look_up(self, words: pa.Array, hashes: np.ndarray) -> pa.Array:
        slots = _hashes_to_slots(hashes, len(self._slots))
        entries = self._slots.take(slots)
        is_miss = pc.not_equal(self._words.take(entries), words)
        uncached_words = words.filter(is_miss)
        encoded = self._encode(uncached_words)
        ids = pc.replace_with_mask(self._ids.take(entries), is_miss, encoded)
        next_entry = self._words.count
        if self._words.append(uncached_words) and self._ids.append(encoded):
            self._slots[slots[np.flatnonzero(is_miss)]] = next_entry + np.arange(
                len(encoded)
            )
        else:
            self._slots[:], self._words.count, self._ids.count = 0, 1, 1
        return ids


def _compute_signatures(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's length and first and last eight bytes, which uniquely identify words of up to 16 bytes."""
    data, offsets = concat_bytes(words)
    uint64_windows = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    starts, lengths = offsets[:-1], np.diff(offsets)
    masks = _PREFIX_MASKS.take(lengths, mode="clip")
    return (
        lengths.view(np.uint64),
        uint64_windows[starts] & masks,
        uint64_windows[np.maximum(starts, offsets[1:] - 8)] & masks,
    )


def _hashes_to_slots(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    """Map 32-bit hashes to slot indices in ``[0, n_slots)``."""
    return (hashes * n_slots >> 32).view(np.int64)


def _deduplicate_words(
    signatures: tuple[np.ndarray, ...], hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of representative words and the inverse indices that map every word to one of them.

    Deduplication is best-effort: words displaced by a slot collision or longer than 16 bytes are all retained.
    """
    indices = np.arange(len(hashes))
    hash_table = np.empty(2 * len(hashes), np.int32)
    slots = _hashes_to_slots(hashes, len(hash_table))
    hash_table[slots] = indices
    candidates = hash_table.take(slots).astype(np.intp)
    is_match = signatures[0] <= 16
    for component in signatures:
        is_match &= component == component.take(candidates)
    representatives = np.where(is_match, candidates, indices)
    is_representative = representatives == indices
    return np.flatnonzero(is_representative), (np.cumsum(is_representative) - 1).take(
        representatives
    )
