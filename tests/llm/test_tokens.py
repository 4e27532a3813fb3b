"""Tests for token counts, byte-level BPE, the range coder and token files. Corrupt blocks are synthetic."""

import random
import string

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.plain import (
    EDGE_CASE_TEXTS,
    library_encoder,
    random_text,
    pack_ids,
    prose,
    get_tokenizer_path,
)
from tests.support import assert_rows_equal
from wardlens.llm.byte_bpe import BytePairCodec, decode_ids, encode_texts
from wardlens.llm.document_encoder import DocumentEncoder
from wardlens.llm.range_coder import CorruptBlockError, decode_block, encode_block
from wardlens.llm.token_counts import load_encoder, count_tokens_chunked
from wardlens.llm.token_files import read_tokens, write_tokens
from wardlens.llm.vocabularies import read_vocabulary
from wardlens.llm.word_cache import WordCache

REPETITIVE_TEXTS = [
    "a" * 999,
    " " * 777 + "x",
    "ab" * 400,
    "=" * 1001,
    "\n" * 300,
    "😀" * 200,
    "x" + "." * 500 + " y" * 50,
]
STRESS_TEXTS = [
    *EDGE_CASE_TEXTS[1:],
    *REPETITIVE_TEXTS,
    *(random_text(seed, 400) for seed in range(60)),
]


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
@pytest.mark.parametrize(("chunk", "overlap"), [(7, 1), (50, 9), (129, 64)])
def test_chunked_token_counts_match_unchunked_counts(name, chunk, overlap):
    encoder = load_encoder(get_tokenizer_path(name))
    reference_encode = library_encoder(name)
    assert encoder.margin
    for text in STRESS_TEXTS:
        assert count_tokens_chunked(encoder, text, chunk, overlap) == len(
            reference_encode(text)
        ), text


def test_chunks_grow_only_when_alignment_fails(monkeypatch):
    encoder = load_encoder("byte_bpe_50k.json")
    chunk_sizes = []
    original_units = encoder.units
    monkeypatch.setattr(
        encoder,
        "units",
        lambda text: chunk_sizes.append(len(text)) or original_units(text),
    )
    count_tokens_chunked(encoder, prose(0, 5000), 1000, 64)
    assert max(chunk_sizes) == 1064
    chunk_sizes.clear()
    count_tokens_chunked(encoder, prose(0, 500) + "z" * 3000 + prose(1, 500), 1000, 64)
    assert 3000 < max(chunk_sizes) < 9000


def test_reencoding_is_bounded_for_very_long_word(monkeypatch):
    encoder = load_encoder("byte_bpe_50k.json")
    chunk_sizes = []
    original_units = encoder.units
    monkeypatch.setattr(
        encoder,
        "units",
        lambda text: chunk_sizes.append(len(text)) or original_units(text),
    )
    assert count_tokens_chunked(encoder, "z" * 50_000, 100, 32) == len(
        library_encoder("byte_bpe_50k.json")("z" * 50_000)
    )
    assert sum(chunk_sizes) < 12 * 50_000


@pytest.mark.parametrize("piece_chars", [1, 23])
def test_splitting_at_safe_boundaries_preserves_token_ids(piece_chars):
    name = "byte_bpe_multi_50k.tiktoken"
    texts = [
        *STRESS_TEXTS,
        random_text(
            0, 5000, (*"aZ漢。、，'s1!@[ \t\n\x1c\x85\u00a0\u180e\u2028", "'re")
        ),
    ]
    ids, _ = BytePairCodec.open(name, piece_chars=piece_chars).encode(pa.array(texts))
    assert ids == [pack_ids(library_encoder(name)(text)) for text in texts]


def test_spans_without_safe_boundary_are_encoded_unsplit():
    codec = BytePairCodec.open("byte_bpe_50k.tiktoken")
    texts = ["é.\x1c" * 100_000 + " \n" * 200_000 + "x", "a" + " " * 1_200_000 + "b"]
    ids, _ = codec.encode(pa.array(texts))
    assert ids[0] == pack_ids(library_encoder("byte_bpe_50k.tiktoken")(texts[0]))
    assert codec.decode(ids) == [text.encode() for text in texts]


def test_decode_ids_returns_raw_bytes_for_partial_character(documents):
    codec = BytePairCodec.open("byte_bpe_50k.tiktoken")
    encoded_df = encode_texts(documents([(1, "\U0010fffd"), (2, None)]), codec)
    first_token_df = encoded_df.selectExpr(
        "doc_id", "nullif(substring(token_ids, 1, 4), x'') as token_ids"
    )
    assert_rows_equal(
        decode_ids(first_token_df, codec).drop("token_ids"), [(1, b"\xf4"), (2, b"")]
    )


@settings(max_examples=40, deadline=None)
@given(
    st.sampled_from([1, 2, 300, 49_408, 2**19 - 1]),
    st.integers(0, 3000),
    st.floats(1.01, 6),
    st.integers(0, 99),
)
def test_block_encoding_round_trips(vocab_size, num_ids, skew, seed):
    ids = (
        vocab_size
        - 1
        - (np.random.default_rng(seed).zipf(skew, num_ids) - 1) % vocab_size
    )
    assert np.array_equal(decode_block(encode_block(ids, vocab_size)), ids)


def test_each_context_order_improves_compression():
    def measure_bits_per_id(ids: np.ndarray) -> float:
        block = encode_block(ids, 49_408)
        assert np.array_equal(decode_block(block), ids)
        return 8 * len(block) / len(ids)

    rng = np.random.default_rng(0)
    second_order_ids = [0, 1]
    while len(second_order_ids) < 200_000:
        second_order_ids.append((second_order_ids[-1] + 3 * second_order_ids[-2]) % 47)
    assert measure_bits_per_id(rng.integers(0, 49_408, 200_000)) < 17.5
    assert 4 < measure_bits_per_id(rng.integers(0, 16, 200_000)) < 4.5
    assert measure_bits_per_id(np.tile(rng.permutation(1000), 200)) < 0.6
    assert measure_bits_per_id(np.array(second_order_ids)) < 0.8
    assert measure_bits_per_id(np.tile(second_order_ids, 9)) < 0.8


def test_full_block_updates_model_with_every_id():
    # Each lane repeats four ids unique to it, so the model cannot learn their order from another lane.
    ids = (4 * np.arange(4096)[:, None] + np.arange(509) % 4).ravel()
    block = encode_block(ids, 49_408)
    assert np.array_equal(decode_block(block), ids)
    assert 8 * len(block) / len(ids) < 1


def test_rejects_corrupt_blocks_and_out_of_vocabulary_ids():
    ids = np.random.default_rng(0).integers(0, 1000, 2000)
    block = encode_block(ids, 1000)
    bit_flipped = [
        block[:pos] + bytes([block[pos] ^ 16]) + block[pos + 1 :]
        for pos in (0, 4, 7, 8, 12, 19, 500, 2001)
    ]
    for corrupt_block in [b"", block[:-4], block[:-1], block + bytes(4), *bit_flipped]:
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)
    with pytest.raises(ValueError, match="vocabulary"):
        encode_block(ids, 999)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("cache_slots", [2, 2**12, 2**20])
def test_document_encoder_matches_reference_tokenizer(name, cache_slots):
    encoder = DocumentEncoder(read_vocabulary(name), end_id=2, cache_slots=cache_slots)
    for texts in (STRESS_TEXTS, STRESS_TEXTS[::-1], [""]):
        assert encoder.encode(pa.array(texts)) == [
            pack_ids([*library_encoder(name)(text), 2]) for text in texts
        ]


def test_mixed_script_words_with_punctuation_match_reference_tokenizer():
    rng = random.Random(0)
    chars = [chr(code_point) for code_point in range(33, 0x600)]
    words = [
        "".join(
            [
                *rng.choices(chars, k=rng.randrange(4)),
                *rng.choices(string.punctuation, k=rng.randrange(3)),
            ]
        )
        for _ in range(40_000)
    ]
    encoded = DocumentEncoder(read_vocabulary("word_bpe_49k.json"), end_id=2).encode(
        pa.array(words)
    )
    assert encoded == [
        pack_ids([*library_encoder("word_bpe_49k.json")(word), 2]) for word in words
    ]


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.lists(st.text("ab\0", max_size=3), max_size=30), max_size=4),
    st.sampled_from([1, 8, 2**10]),
)
def test_cache_distinguishes_words_with_same_prefix_and_suffix(
    infix_batches, cache_slots
):
    def reverse_words(words: pa.Array) -> pa.Array:
        return pa.array([word[::-1] for word in words.to_pylist()], pa.large_binary())

    cache = WordCache(reverse_words, cache_slots)
    for batch in infix_batches:
        words = pa.array(
            [
                "x" * pad_len + infix + "y" * pad_len
                for pad_len in (0, 7, 8)
                for infix in batch
            ],
            pa.large_binary(),
        )
        assert cache.ids_of(words) == reverse_words(words)


def test_only_unusual_words_fall_back_to_full_tokenizer(monkeypatch):
    encoder = DocumentEncoder(read_vocabulary("word_bpe_49k.json"), end_id=2)
    fallback_words = []
    encoder.encode(pa.array([""]))
    monkeypatch.setattr(encoder, "_ids", lambda word: fallback_words.append(word) or [])
    for _ in range(2):
        encoder.encode(pa.array(["Plain wörds, plain words. B2B isn't"]))
    assert sorted(fallback_words) == ["B2B", "isn't"]


def test_token_files_contain_all_documents_sorted_by_id(
    spark, documents, tmp_path, as_if_large
):
    rows = [
        (doc_id * 37 % 101 - 50, prose(doc_id, 2000 if doc_id == 7 else doc_id))
        for doc_id in range(60)
    ]
    path = str(tmp_path / "tokens")
    write_tokens(
        documents(rows),
        path,
        "byte_bpe_50k.json",
        end_id=50_300,
        shards=3,
        block_ids=1500,
    )
    frames = [
        frame
        for file in sorted(tmp_path.glob("tokens/part-*"))
        for frame in pq.read_table(file).to_pylist()
    ]
    assert [doc_id for frame in frames for doc_id in frame["doc_ids"]] == sorted(
        doc_id for doc_id, _ in rows
    )
    assert {frame["shard"] for frame in frames} == {0, 1, 2} and max(
        len(frame["blocks"]) for frame in frames
    ) > 2

    expected, offset = [], 0
    for doc_id, text in sorted(rows):
        ids = [*library_encoder("byte_bpe_50k.json")(text), 50_300]
        expected.append((doc_id, offset, len(ids), pack_ids(ids)))
        offset += len(ids)
    assert_rows_equal(read_tokens(spark, path), expected)
