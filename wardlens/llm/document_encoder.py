"""Encode documents with the ``tokenizers`` library, caching token ids per word.

The library spends most of its time normalising and pre-tokenizing each word. If a tokenizer discards
whitespace, each distinct word is therefore encoded once and cached. Words made of letters and trailing
punctuation take a fast path directly to the tokenizer's model, using a per-character normalisation table.
Probe words determine which optimisations are valid for a tokenizer; the fallback is to encode whole texts.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import cycle, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlens.llm.vocabularies import PACKED_ID, load_json_tokenizer
from wardlens.llm.word_cache import WordCache
from wardlens.llm.words import Words, concat_bytes

# Latin, Greek and Cyrillic letters are below this code point, and no two of them compose into one character.
_ALPHABETS_END = 0x530
_TRAILING_PUNCTUATION = '!"#$%&()*+,-./:;=?@[]_{|}'
_PROBE_WORDS = [
    "It's",
    "a",
    "42,",
    "é.",
    "--",
    "Zq",
    "HeLLo",
    "ÜBER!!",
    "Straße,",
    'ing?")',
    "ΟΔΟΣ",
    "unbelievables",
]


class _SimpleWordEncoder:
    """Fast path that encodes a word's letters and trailing punctuation as two pieces, using only the model.

    Pieces are also cached, so ``Word``, ``word,`` and ``word.`` share one model call for their stem.
    """

    def __init__(self, tokenizer, cache_slots: int):
        self._tokenize = tokenizer.model.tokenize
        self._spelling = {}
        for letter in filter(str.isalpha, map(chr, range(_ALPHABETS_END))):
            pieces = tokenizer.pre_tokenizer.pre_tokenize_str(
                tokenizer.normalizer.normalize_str(f"a{letter}a")
            )
            if len(pieces) == 1:
                self._spelling[ord(letter)] = pieces[0][0][1:-1]
        self._letters = "".join(map(chr, self._spelling))
        self._pieces = WordCache(self._encode_pieces, cache_slots)

    def encode(
        self, words: pa.Array, encode_others: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return each word's packed token ids, using ``encode_others`` where the fast path does not apply."""
        texts = words.cast(pa.large_string())
        suffixes = pc.utf8_ltrim(texts, self._letters)
        is_simple = pc.equal(pc.ascii_ltrim(suffixes, _TRAILING_PUNCTUATION), "")
        stems = pc.ascii_lower(pc.ascii_rtrim(texts, _TRAILING_PUNCTUATION))
        piece_ids = [
            self._pieces.ids_of(pc.if_else(is_simple, part, "").cast(words.type))
            for part in (stems, suffixes)
        ]
        ids = pc.binary_join_element_wise(*piece_ids, pa.scalar(b"", words.type))
        needs_fallback = pc.invert(is_simple)
        return pc.replace_with_mask(
            ids, needs_fallback, encode_others(words.filter(needs_fallback))
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        normalized = (
            piece if piece.isascii() else piece.translate(self._spelling)
            for piece in _to_numpy_strings(pieces)
        )
        return _pack_ids(
            [token.id for token in tokens] for tokens in map(self._tokenize, normalized)
        )


def _to_numpy_strings(words: pa.Array) -> np.ndarray:
    return words.cast(pa.large_string()).to_numpy(zero_copy_only=False)


def _pack_ids(id_lists: Iterable[list[int]]) -> pa.Array:
    ids, offsets = [], [0]
    for token_ids in id_lists:
        ids += token_ids
        offsets.append(len(ids))
    buffers = [
        None,
        pa.py_buffer(np.array(offsets) * PACKED_ID.itemsize),
        pa.py_buffer(np.array(ids, PACKED_ID)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass
class DocumentEncoder:
    """Encodes documents given the content of a ``tokenizers`` file and an end-of-document token id.

    Attributes:
        cache_slots: cache capacity, at 30 bytes per slot. Does not affect the token ids.
    """

    content: bytes
    end_id: int
    cache_slots: int = 2**22

    @cached_property
    def _tokenizer(self):
        return load_json_tokenizer(self.content)

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._word_encoder(), self.cache_slots)

    @cached_property
    def vocabulary(self) -> int:
        """Vocabulary size, defined as the largest token id plus one."""
        return max(self.end_id, *self._tokenizer.get_vocab().values()) + 1

    @cached_property
    def _special_strings(self) -> list[str]:
        return [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    @cached_property
    def _ignores_white_space(self) -> bool:
        probe_text = "".join(
            map(
                "".join,
                zip(
                    cycle(["\t", " ", "  ", "\n", "\r\n", "\x0b", "\x0c"]), _PROBE_WORDS
                ),
            )
        )
        per_word_ids = [
            token_id for word in _PROBE_WORDS for token_id in self._ids(word)
        ]
        return self._ids(probe_text) == per_word_ids and all(
            text.split() == [text] for text in self._special_strings
        )

    def _word_encoder(self) -> Callable[[pa.Array], pa.Array]:
        tokenizer = self._tokenizer
        encode_full = self._encode_words
        if not (
            tokenizer.normalizer
            and tokenizer.pre_tokenizer
            and all("<" in s for s in self._special_strings)
        ):
            return encode_full
        encode_fast = partial(
            _SimpleWordEncoder(tokenizer, max(1, self.cache_slots // 2)).encode,
            encode_others=encode_full,
        )
        punctuated_words = [
            "a" + suffix for suffix in (_TRAILING_PUNCTUATION, *_TRAILING_PUNCTUATION)
        ]
        probes = pa.array(_PROBE_WORDS + punctuated_words, pa.large_binary())
        return (
            encode_fast if encode_fast(probes) == encode_full(probes) else encode_full
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        return _pack_ids(map(self._ids, _to_numpy_strings(words)))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's packed token ids, encoded without special tokens and followed by ``end_id``."""
        if not self._ignores_white_space:
            return [
                np.array([*self._ids(text), self.end_id], PACKED_ID).tobytes()
                for text in texts.to_pylist()
            ]
        words = Words(texts)
        packed_end_id = np.array([self.end_id], PACKED_ID).tobytes()
        packed, offsets = concat_bytes(self._cache.ids_of(words.values))
        return [
            packed[start:end] + packed_end_id
            for start, end in pairwise(offsets[words.firsts].tolist())
        ]
