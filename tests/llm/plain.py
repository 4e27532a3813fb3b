"""Unoptimized reference implementations of the operators, and synthetic texts for testing them."""

import base64
import hashlib
import os
import random
import re
import struct
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken
import tokenizers
import xxhash

# Synthetic edge cases for word splitting, line splitting and tokenization.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "12345 ... !!!",
    "no\u00a0break\u2003em\x1cfile\x85next \x00 nul",
    "İstanbul ΟΔΟΣ Straße ǅ e\u0301 \u0301accent ﬁne",
    "𝔘𝔫𝔦 😀😀 漢字かな交じり文。한국어 \U0010fffd",
    "it's <s> </s> <|endoftext|> <|ENDOFTEXT|>x<|startoftext|> ^ a^b 'll ▁▁",
    "same line\nsame line\n\n \n \nsame line\r\nsame line",
    "la " * 300,
    "tick tock " * 150,
]


def prose(seed: int, length: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(length))


def random_text(
    seed: int,
    length: int,
    fragments: tuple[str, ...] = (*"ab eet\n  'sll1.,é😀漢", "<|endoftext|>", " the"),
) -> str:
    return "".join(random.Random(seed).choices(fragments, k=length))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sliding_windows(words: list[str], length: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def get_tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def library_encoder(name: str):
    """Return a function that encodes a full text to token IDs using the tokenizer's own library."""
    path = get_tokenizer_path(name)
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    if name.endswith(".json"):
        tokenizer = tokenizers.Tokenizer.from_file(path)
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    lines = Path(path).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def contamination(
    docs: list[tuple], benchmark_items: list[tuple], window_size: int = 10
) -> list[tuple]:
    """Return each document's ID, word count, matched word count and sorted matching benchmark item IDs."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        for ngram in filter(
            None, sliding_windows(tokenize(text), min(window_size, len(tokenize(text))))
        ):
            item_ids_by_ngram[ngram].add(item_id)
    rows = []
    for doc_id, text in docs:
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for start, ngram in enumerate(sliding_windows(words, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        rows.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_item_ids - {None})),
            )
        )
    return rows


def remove_duplicate_spans(docs: list[tuple], length: int = 50) -> list[tuple]:
    """Return each document's ID, word count, removed word count and remaining words."""
    min_doc_id_by_window = {}
    for doc_id, text in docs:
        for window in (
            sliding_windows(split_words(text), length) if doc_id is not None else ()
        ):
            min_doc_id_by_window[window] = min(
                doc_id, min_doc_id_by_window.get(window, doc_id)
            )
    rows = []
    for doc_id, text in docs:
        words, removed_positions = split_words(text), set()
        for start, window in enumerate(sliding_windows(words, length)):
            if doc_id is not None and min_doc_id_by_window[window] < doc_id:
                removed_positions.update(range(start, start + length))
        rows.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                [word for i, word in enumerate(words) if i not in removed_positions],
            )
        )
    return rows


def compute_quality_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(sliding_windows(words, 3))
    repeated_positions = {
        start + offset
        for start, window in enumerate(sliding_windows(words, 3))
        if trigram_counts[window] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def fingerprint(text: str | None) -> int:
    words = split_words(lowercase_ascii(text))
    shingles = sliding_windows(words, min(3, len(words))) if words else []
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def group_by_simhash(docs: list[tuple], max_distance: int = 2) -> list[tuple]:
    """Return each document's ID, its fingerprint and the smallest ID in its connected component."""
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in docs]
    components = []
    for _, simhash in fingerprints:
        adjacent = [
            component
            for component in components
            if any((simhash ^ other).bit_count() <= max_distance for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{simhash}.union(*adjacent)]
    component_ids = {}
    for component in components:
        component_id = min(
            (
                doc_id
                for doc_id, simhash in fingerprints
                if simhash in component and doc_id is not None
            ),
            default=None,
        )
        component_ids |= dict.fromkeys(component, component_id)
    return [
        (doc_id, simhash, component_ids[simhash]) for doc_id, simhash in fingerprints
    ]
