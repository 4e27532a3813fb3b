"""Block compression of token ids with an adaptive context-mixing range coder.

A block consists of a header (magic bytes, id count, vocabulary size, CRC-32 of the ids) and 32-bit code
words, all little-endian. The model is reset for every block, so blocks can be decoded independently.

The ids are split into contiguous lanes that advance in lockstep and share the model. Each lane has its
own range, which lets NumPy process thousands of ids per operation. Code words are stored in the order
the decoder reads them.
"""

import struct
import zlib

import numpy as np

from wardlens.llm.vocabularies import PACKED_ID

MAX_VOCABULARY = 2**19 - 1

_HEADER, _MARK = "<4sIII", b"CMR2"
# Avoid a power of two, which would make all lanes compete for the same cache lines.
_IDS_PER_LANE = 509
_WEIGHT_BITS = 8
_PAIR_SLOT_BITS = 18
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Frequencies are expensive to rebuild and converge quickly; weights are cheap to update and keep changing.
_FREQUENCY_STEPS = (1, 4, 16, 64, 256)
_WEIGHT_UPDATE_INTERVAL = 8
_WORD_BITS, _WORD_MASK = 32, 2**32 - 1
_MIN_RANGE = 2**30


class CorruptBlockError(ValueError):
    """Raised when a block is truncated, malformed or fails an integrity check."""


class _ContextPredictor:
    """Tracks the most likely next id per context, with a confidence counter (0-3) in the two lowest bits."""

    # Confidence delta, indexed by 2 * confidence + hit.
    _CHANGE = np.array([0, 1, -1, 1, -1, 1, -1, 0], np.int32)

    def __init__(self, n_contexts: int):
        self._table = np.zeros(n_contexts, np.int32)

    def predict(self, contexts: np.ndarray) -> None:
        self._contexts, self._entries = contexts, self._table.take(contexts)
        self.ids, self.confidence = self._entries >> 2, self._entries & 3

    def learn(self, ids: np.ndarray, hits: np.ndarray) -> None:
        delta_index = self.confidence << 1 | hits
        self._table[self._contexts] = np.where(
            delta_index, self._entries + self._CHANGE.take(delta_index), ids << 2
        )


class _MixtureModel:
    """Mixes order-0 id frequencies with order-1 and order-2 predictions, as integers that sum to ``2 ** bits``.

    The three weights track each order's hit rate, conditioned on the confidence of the predictions and
    whether they agree. Older outcomes decay exponentially.
    """

    def __init__(self, vocabulary: int, n_lanes: int):
        self._frequency_bits = vocabulary.bit_length() + 3
        self.bits = self._frequency_bits + _WEIGHT_BITS
        self.id_type = np.min_scalar_type(vocabulary)
        self._order1 = _ContextPredictor(vocabulary)
        self._order2 = _ContextPredictor(1 << _PAIR_SLOT_BITS)
        self._last = self._before_last = np.zeros(n_lanes, np.int64)
        self._counts = np.zeros(vocabulary, np.int64)
        # Per-state counts of which prediction was correct: neither, order 2 only, order 1 only, both.
        self._outcomes = np.tile([8, 1, 1, 0], (32, 1))
        self._recent_ids = []
        self._recent_outcomes = []
        self._steps = 0
        self._refresh_frequencies()
        self._refresh_weights()

    def _refresh_frequencies(self) -> None:
        _update_counts(self._counts, self._recent_ids)
        remaining_mass = (1 << self._frequency_bits) - len(self._counts)
        smoothed_counts = 16 * self._counts + 1
        self._sizes = (
            1 + smoothed_counts * remaining_mass // smoothed_counts.sum()
        ).astype(np.int32)
        self._starts = np.cumsum(self._sizes, dtype=np.int32) - self._sizes
        self._owners = None

    def _refresh_weights(self) -> None:
        self._outcomes -= self._outcomes >> 2
        _update_counts(self._outcomes, self._recent_outcomes)
        _, order2, order1, both = (
            self._outcomes.T * (2**_WEIGHT_BITS - 1) // self._outcomes.sum(axis=1)
        )
        masses = [
            order1 << self._frequency_bits,
            (order2 + both) << self._frequency_bits,
        ]
        self._weights = np.array(
            [2**_WEIGHT_BITS - order1 - order2 - both, *masses], np.int32
        )

    def predict(self) -> None:
        """Compute the distribution of the next id for each lane."""
        order1, order2 = self._order1, self._order2
        order1.predict(self._last)
        bigrams = (self._before_last << 32 | self._last).view(np.uint64)
        order2.predict(
            (bigrams * _HASH_MULTIPLIER >> 64 - _PAIR_SLOT_BITS).view(np.int64)
        )
        self._state = (
            order1.confidence << 3 | order2.confidence << 1 | (order1.ids == order2.ids)
        )
        state = self._state.astype(np.intp)
        self._scale, self._mass1, self._mass2 = (
            weights.take(state) for weights in self._weights
        )

    def owners(self, points: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains each point. A prediction's mass is at the start of its id's interval."""
        if self._owners is None:
            self._owners = np.repeat(
                np.arange(len(self._sizes), dtype=self.id_type), self._sizes
            )
        order1_ids = self._order1.ids
        order2_ids = self._order2.ids
        offset1 = (
            points
            - self._scale * self._starts.take(order1_ids)
            - self._mass2 * (order2_ids < order1_ids)
        )
        offset2 = (
            points
            - self._scale * self._starts.take(order2_ids)
            - self._mass1 * (order1_ids <= order2_ids)
        )
        order0_points = (
            points
            - np.minimum(np.maximum(offset1, 0), self._mass1)
            - np.minimum(np.maximum(offset2, 0), self._mass2)
        )
        return self._owners.take(
            (order0_points / self._scale).astype(np.intp), mode="clip"
        )

    def accept(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with ``ids`` and return the start and size of each id's interval before the update."""
        order1 = self._order1
        order2 = self._order2
        indices = ids.astype(np.int64)
        ids = ids.astype(np.int32)
        hit1, hit2 = order1.ids == ids, order2.ids == ids
        preceding_mass = self._mass1 * (order1.ids < ids) + self._mass2 * (
            order2.ids < ids
        )
        starts = self._scale * self._starts.take(indices) + preceding_mass
        sizes = (
            self._scale * self._sizes.take(indices)
            + self._mass1 * hit1
            + self._mass2 * hit2
        )

        order1.learn(ids, hit1)
        order2.learn(ids, hit2)
        self._before_last, self._last = self._last, indices
        if self._steps < _FREQUENCY_STEPS[-1]:
            self._recent_ids.append(indices)
        self._recent_outcomes.append((self._state << 1 | hit1) << 1 | hit2)
        self._steps += 1
        if self._steps in _FREQUENCY_STEPS:
            self._refresh_frequencies()
        if self._steps.bit_count() == 1 or self._steps % _WEIGHT_UPDATE_INTERVAL == 0:
            self._refresh_weights()
        return starts, sizes


def _update_counts(counts: np.ndarray, observations: list[np.ndarray]) -> None:
    """Add the buffered ``observations`` to ``counts`` in place and clear the buffer."""
    if observations:
        counts += np.bincount(
            np.concatenate(observations), minlength=counts.size
        ).reshape(counts.shape)
        observations.clear()


def _layout(n_ids: int) -> tuple[int, int]:
    """Return the number of lanes and the number of ids per lane."""
    return -(-n_ids // _IDS_PER_LANE), min(n_ids, _IDS_PER_LANE)


def encode_block(ids: np.ndarray, vocabulary: int) -> bytes:
    """Encode ``ids`` as a single block. Every id must be less than ``vocabulary``."""
    if not 0 < vocabulary <= MAX_VOCABULARY or (
        len(ids) and not 0 <= ids.min() <= ids.max() < vocabulary
    ):
        raise ValueError(
            f"Ids must lie within a vocabulary of at most {MAX_VOCABULARY}"
        )
    n_lanes, n_steps = _layout(len(ids))
    model = _MixtureModel(vocabulary, n_lanes)
    lows = np.zeros(n_lanes, np.int64)
    ranges = np.full(n_lanes, 2**_WORD_BITS)
    ids_by_step = (
        np.pad(ids.astype(model.id_type), (0, n_lanes * n_steps - len(ids)))
        .reshape(n_lanes, n_steps)
        .T
    )
    renormalizations = []
    for step_ids in ids_by_step:
        model.predict()
        starts, sizes = model.accept(step_ids)
        units = ranges >> model.bits
        lows += units * starts
        ranges = units * sizes
        renorm_lanes = np.flatnonzero(ranges < _MIN_RANGE)
        renormalizations.append((renorm_lanes, lows[renorm_lanes]))
        lows[renorm_lanes] = 0
        ranges[renorm_lanes] <<= _WORD_BITS
    # A lane's code is the sum of its lows, each shifted one word further right. Add in reverse to propagate carries.
    code_words = []
    for renorm_lanes, earlier_lows in reversed(renormalizations):
        later_lows = lows[renorm_lanes]
        code_words.append(later_lows & _WORD_MASK)
        lows[renorm_lanes] = earlier_lows + (later_lows >> _WORD_BITS)
    header = struct.pack(
        _HEADER,
        _MARK,
        len(ids),
        vocabulary,
        zlib.crc32(np.ascontiguousarray(ids, PACKED_ID)),
    )
    return (
        header + np.concatenate([lows, *reversed(code_words)]).astype("<u4").tobytes()
    )


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raises ``CorruptBlockError`` if it is malformed or fails its checksum."""
    header_size = struct.calcsize(_HEADER)
    if len(block) < header_size or len(block) % 4:
        raise CorruptBlockError("The block is cut short")
    magic, n_ids, vocabulary, checksum = struct.unpack_from(_HEADER, block)
    code_words = np.frombuffer(block, "<u4", offset=header_size).astype(np.int64)
    n_lanes, n_steps = _layout(n_ids)
    if (
        magic != _MARK
        or not 0 < vocabulary <= MAX_VOCABULARY
        or len(code_words) < n_lanes
    ):
        raise CorruptBlockError("The block has no valid header")
    model = _MixtureModel(vocabulary, n_lanes)
    ids_by_step = np.empty((n_steps, n_lanes), model.id_type)
    codes = code_words[:n_lanes]
    code_words = code_words[n_lanes:]
    ranges = np.full(n_lanes, 2**_WORD_BITS)
    for step_ids in ids_by_step:
        model.predict()
        units = ranges >> model.bits
        step_ids[:] = model.owners((codes // units).astype(np.int32))
        starts, sizes = model.accept(step_ids)
        codes -= units * starts
        ranges = units * sizes
        renorm_lanes = np.flatnonzero(ranges < _MIN_RANGE)
        if len(renorm_lanes) > len(code_words):
            raise CorruptBlockError("The block is cut short")
        codes[renorm_lanes] = (
            codes[renorm_lanes] << _WORD_BITS | code_words[: len(renorm_lanes)]
        )
        ranges[renorm_lanes] <<= _WORD_BITS
        code_words = code_words[len(renorm_lanes) :]
    ids = ids_by_step.T.astype(PACKED_ID, order="C").ravel()[:n_ids]
    if len(code_words) or zlib.crc32(ids) != checksum:
        raise CorruptBlockError("The block's checksum is wrong")
    return ids
