"""Pretrained sentence encoder loaders for ``model_encoder``. The loaders run in the Python workers."""

import sys
from itertools import batched
from pathlib import Path

import numpy as np
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import SparkSession

from wardlens.operators.embedding import ModelLoader
from wardlens.runtime.files import FileSystems, join_path

# Pickle the loaders by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_MODEL = "all-MiniLM-L6-v2"

# Maps each supported transformer input to the corresponding tokenizer encoding field.
_ENCODING_FIELD_BY_INPUT = {
    "input_ids": "ids",
    "attention_mask": "attention_mask",
    "token_type_ids": "type_ids",
}


def sentence_transformer(model_name: str = DEFAULT_MODEL) -> ModelLoader:
    """Return a loader for a ``sentence-transformers`` model. That package must be installed on the executors.

    Texts over the model's maximum sequence length are chunked, and the chunk embeddings are combined
    with weights proportional to chunk length.
    """

    def load_model():
        try:
            from sentence_transformers import SentenceTransformer
        except ImportError as error:
            raise ImportError(
                f"The encoder {model_name!r} needs the sentence-transformers package"
            ) from error
        return _TransformerModel(SentenceTransformer(model_name))

    return load_model


def onnx_model(
    spark: SparkSession, folder: str, max_seq_length: int = 256
) -> ModelLoader:
    """A model exported to ``model.onnx`` and ``tokenizer.json`` in ``folder``, which Spark ships.

    The network's first output must hold one vector per token; a text's vector is their sum. A text of
    more than ``window`` tokens goes through the network in several pieces, so none of it is cut off.
    """
    for required_file in ("model.onnx", "tokenizer.json"):
        if not FileSystems(spark).exists(join_path(folder, required_file)):
            raise FileNotFoundError(
                f"The encoder folder {folder} has no {required_file}"
            )
    spark.sparkContext.addFile(join_path(folder), recursive=True)
    folder_name = join_path(folder).rpartition("/")[2]
    return lambda: _OnnxModel(Path(SparkFiles.get(folder_name)), max_seq_length)


class _TransformerModel:
    def __init__(self, model):
        self._network = model

    def __call__(self, texts: np.ndarray) -> np.ndarray:
        chunks_by_text = [self._pieces(text) for text in texts]
        chunks = [chunk for text_chunks in chunks_by_text for chunk in text_chunks]
        lengths = np.array([[max(1, len(chunk))] for chunk in chunks])
        return _sum_per_text(
            self._network.encode(chunks, show_progress_bar=False) * lengths,
            chunks_by_text,
        )

    def _pieces(self, text: str) -> list[str]:
        encoding = self._network.tokenizer(
            text, add_special_tokens=False, return_offsets_mapping=True
        )
        chunk_size = (
            self._network.max_seq_length
            - self._network.tokenizer.num_special_tokens_to_add()
        )
        split_offsets = [
            start for start, _ in encoding["offset_mapping"][chunk_size::chunk_size]
        ]
        return [
            text[start:end]
            for start, end in zip([0, *split_offsets], [*split_offsets, len(text)])
        ]


class _OnnxModel:
    def __init__(self, folder: Path, max_seq_length: int):
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self._network = onnxruntime.InferenceSession(
            str(folder / "model.onnx"), options
        )
        self._tokenizer = Tokenizer.from_file(str(folder / "tokenizer.json"))
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._step = max_seq_length - self._tokenizer.num_special_tokens_to_add(False)

    def __call__(self, texts: np.ndarray) -> np.ndarray:
        chunks_by_text = [self._pieces(text) for text in texts]
        chunks = [chunk for text_chunks in chunks_by_text for chunk in text_chunks]
        return _sum_per_text(
            np.concatenate(
                [self._token_sums(batch) for batch in batched(chunks, len(texts))]
            ),
            chunks_by_text,
        )

    def _pieces(self, text: str) -> list:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        encoding.truncate(self._step)
        first_chunk = self._tokenizer.post_process(encoding)
        return [first_chunk, *first_chunk.overflowing]

    def _token_sums(self, chunks: tuple) -> np.ndarray:
        input_feed = {
            node.name: _pad_sequences(chunks, _ENCODING_FIELD_BY_INPUT[node.name])
            for node in self._network.get_inputs()
        }
        return np.einsum(
            "ptd,pt->pd",
            self._network.run(None, input_feed)[0],
            _pad_sequences(chunks, "attention_mask"),
        )


def _pad_sequences(chunks: tuple, field: str) -> np.ndarray:
    padded = np.zeros((len(chunks), max(1, *map(len, chunks))), dtype=np.int64)
    for row, chunk in zip(padded, chunks):
        row[: len(chunk)] = getattr(chunk, field)
    return padded


def _sum_per_text(
    chunk_embeddings: np.ndarray, chunks_by_text: list[list]
) -> np.ndarray:
    return np.add.reduceat(
        chunk_embeddings, np.cumsum([0, *map(len, chunks_by_text[:-1])])
    ).astype(np.float32)
