import re
import sys
from types import SimpleNamespace

import numpy as np
import pytest

from tests.support import assert_rows_equal, get_data_dir
from wardlens.jobs import recipes
from wardlens.operators.embedding import (
    embed_text,
    model_encoder,
    trigram_encoder,
    word_vector_encoder,
)
from wardlens.operators.sentence_models import onnx_model, sentence_transformer
from wardlens.plans.items import resolve_encoder


def embeddings(table, texts: list, encoder) -> list:
    texts_df = table("n int, text string", *enumerate(texts))
    return [
        row.embedding
        for row in embed_text(texts_df, "text", encoder).orderBy("n").collect()
    ]


def test_word_vectors_are_summed_per_occurrence_ignoring_case(table):
    word_vectors_df = table(
        "word string, embedding array<float>",
        ("up", [3.0, 0]),
        ("k2", [0.0, 2]),
        ("down", [-3.0, 0]),
    )
    texts = [
        "K2_up,k2",
        "UPék2 k2 other",
        "up down",
        "\N{KELVIN SIGN}2",
        "",
        None,
        "x " * 5000 + "up",
    ]
    expected = [[0.6, 0.8], [0.6, 0.8], None, None, None, None, [1.0, 0.0]]
    assert_rows_equal(
        [embeddings(table, texts, word_vector_encoder(word_vectors_df))], [expected]
    )


def test_trigram_embeddings_capture_spelling_similarity(table):
    texts = ["Heart Rate", "HEART RATE", "Heart Rates", "WBC"]
    original, uppercase, typo, unrelated = embeddings(table, texts, trigram_encoder())
    assert original == uppercase
    assert np.dot(original, typo) > 0.75 > np.dot(original, unrelated)


def test_label_embeddings_have_unit_norm(spark):
    for row in recipes.spelling_vectors(spark, get_data_dir("sf0.001")).collect():
        assert (
            row.embedding is None
            if row.label is None
            else np.linalg.norm(row.embedding) == pytest.approx(1)
        )


def test_model_encoder_batches_texts_without_truncation(table):
    def load_model():
        return lambda texts: np.array(
            [[text.count("a"), text.count("b")] for text in texts], dtype=np.float32
        )

    texts = ["aaabbbb", "x" * 9000 + "b", "aaabbbb", "", None]
    expected = [[0.6, 0.8], [0.0, 1.0], [0.6, 0.8], None, None]
    assert_rows_equal(
        [embeddings(table, texts, model_encoder(load_model, batch_size=2))], [expected]
    )


def build_onnx_lookup_model(weights: list) -> bytes:
    """Build a minimal ONNX model that looks up each token in ``weights``, hand-encoded in protobuf wire format."""

    def encode_message(*fields: tuple) -> bytes:
        return b"".join(
            (
                bytes([tag << 3, value])
                if isinstance(value, int)
                else bytes([tag << 3 | 2, len(value)]) + value
            )
            for tag, value in fields
        )

    def encode_value_info(name: bytes, element_type: int) -> bytes:
        return encode_message(
            (1, name), (2, encode_message((1, encode_message((1, element_type)))))
        )

    node = encode_message((1, b"w"), (1, b"input_ids"), (2, b"y"), (4, b"Gather"))
    tensor = encode_message(
        (1, len(weights)),
        (1, 2),
        (2, 1),
        (8, b"w"),
        (9, np.array(weights, "<f4").tobytes()),
    )
    graph = encode_message(
        (1, node),
        (2, b"g"),
        (5, tensor),
        (11, encode_value_info(b"input_ids", 7)),
        (12, encode_value_info(b"y", 1)),
    )
    return encode_message((1, 8), (7, graph), (8, encode_message((2, 13))))


def test_onnx_model_does_not_truncate_long_text(spark, table, tmp_path):
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "a": 1, "b": 2}, unk_token="?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.BertProcessing(("?", 0), ("?", 0))
    tokenizer.enable_truncation(4)
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(
        build_onnx_lookup_model([[0, 0], [1, 0], [0, 1]])
    )
    encoder = resolve_encoder(spark, f"onnx:{tmp_path}", {})
    texts = ["a", "a " * 600 + "b " * 800, "unknown", ""]
    assert_rows_equal(
        [embeddings(table, texts, encoder)],
        [[[1.0, 0.0], pytest.approx([0.6, 0.8]), None, None]],
    )


def test_sentence_transformer_splits_long_text_into_chunks(monkeypatch):
    """Stub sentence-transformers with a fake model that counts "a" and "b" among the first three words."""

    class FakeTokenizer:
        def __call__(self, text, **_):
            return {
                "offset_mapping": [match.span() for match in re.finditer(r"\S+", text)]
            }

        def num_special_tokens_to_add(self):
            return 2

    def encode(texts, **_):
        return np.array(
            [[text.split()[:3].count(letter) for letter in "ab"] for text in texts]
        )

    fake_model = SimpleNamespace(
        tokenizer=FakeTokenizer(), max_seq_length=5, encode=encode
    )
    monkeypatch.setitem(
        sys.modules,
        "sentence_transformers",
        SimpleNamespace(SentenceTransformer=lambda _: fake_model),
    )
    assert sentence_transformer()()(np.array(["a a a b b b ", "b", ""])).tolist() == [
        [18, 18],
        [0, 1],
        [0, 0],
    ]

    monkeypatch.setitem(sys.modules, "sentence_transformers", None)
    with pytest.raises(ImportError, match="needs the sentence-transformers package"):
        sentence_transformer()()


def test_missing_onnx_model_file_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="model.onnx"):
        onnx_model(spark, tmp_path)
