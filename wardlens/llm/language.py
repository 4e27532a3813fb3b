"""Language identification using a string kernel.

Similarity is the number of distinct character n-grams, up to a maximum length, that two texts share:
the blended-spectrum presence kernel, normalised to 1 for identical texts. One kernel ridge
regression per language is fitted in the span of a few landmark texts (the Nyström method).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    lit,
    row_number,
    xxhash64,
)

from wardlens.llm.batches import (
    with_batch_columns,
    restore_columns,
    stash_columns,
    sanitize_text,
)
from wardlens.llm.words import concat_bytes, to_list_array
from wardlens.runtime.scratch import materialize

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "lang_pred string, score double"
_LETTER = r"\p{L}"
_TILE_CELLS = 2**22
_SHARPNESS = 8.0
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes n-grams of up to ``longest`` characters into ``2 ** slot_bits`` slots per length.

    Texts are lowercased and non-letters are treated as spaces. Each n-gram has weight ``decay ** (n - 1)``.
    """

    longest: int = 4
    slot_bits: int = 17
    decay: float = 1.0

    def grams(self, texts: pa.Array) -> pa.Array:
        """Return the sorted, distinct hash slots of each text's n-grams that contain a letter."""
        data, _ = concat_bytes(pc.utf8_lower(texts), b" " * self.longest)
        characters = np.frombuffer(
            (" " * self.longest + data.decode()).encode("utf-32-le"), "<U1"
        )
        letters = characters.view("<u4") * np.strings.isalpha(characters)
        row_size = self.longest << self.slot_bits
        row_starts = (np.arange(len(texts) + 1) * row_size).astype(
            np.min_scalar_type(len(texts) * row_size)
        )
        row_offsets = np.repeat(
            row_starts[:-1], pc.utf8_length(texts).to_numpy() + self.longest
        )
        hashes = np.zeros(len(row_offsets), np.uint32)
        has_letter = np.zeros(len(row_offsets), bool)
        key_chunks = []
        for lag in range(self.longest):
            lagged_letters = letters[self.longest - lag : len(letters) - lag]
            hashes = ((hashes ^ hashes >> 15) + lagged_letters) * _HASH_MULTIPLIER
            has_letter |= lagged_letters > 0
            keys = np.sort(
                (
                    row_offsets
                    + (hashes >> 32 - self.slot_bits)
                    + (lag << self.slot_bits)
                )[has_letter]
            )
            key_chunks += [keys[:1], keys[1:][keys[1:] != keys[:-1]]]
        keys = np.sort(np.concatenate(key_chunks))
        return to_list_array(
            (keys % row_size).astype(np.int32), np.searchsorted(keys, row_starts)
        )

    def unit_rows(self, ngrams: pa.Array, columns: np.ndarray) -> Iterator[np.ndarray]:
        """Yield dense tiles of L2-normalised feature vectors, whose inner products give the kernel.

        ``columns`` maps each slot to a column index. Slots mapped to 0 contribute only to the vector's norm.
        """
        n_columns = int(columns.max()) + 1
        weights = self.decay ** np.arange(self.longest)
        rows_per_tile = max(1, _TILE_CELLS // n_columns)
        for start in range(0, len(ngrams), rows_per_tile):
            chunk = ngrams.slice(start, rows_per_tile)
            rows = np.repeat(np.arange(len(chunk)), chunk.value_lengths())
            slots = chunk.flatten().to_numpy()
            slot_weights = weights[slots >> self.slot_bits]
            tile = np.zeros((len(chunk), n_columns), np.float32)
            tile[rows, columns[slots]] = np.sqrt(
                slot_weights / np.bincount(rows, slot_weights)[rows]
            )
            tile[:, 0] = 0
            yield tile


@dataclass(frozen=True)
class _Landmarks:
    spectrum: NgramHasher
    grams: pa.Array

    @cached_property
    def columns(self) -> np.ndarray:
        """The 1-based column index of each slot used by a landmark, or 0 for unused slots."""
        used = np.zeros(self.spectrum.longest << self.spectrum.slot_bits, bool)
        used[self.grams.flatten().to_numpy()] = True
        return (np.cumsum(used) * used).astype(np.int32)

    def tiles(self) -> Iterator[np.ndarray]:
        return self.spectrum.unit_rows(self.grams, self.columns)

    def kernel_rows(self, texts: pa.Array) -> list[pa.Array]:
        """Compute the kernel between each text and every landmark."""
        text_tiles = self.spectrum.unit_rows(self.spectrum.grams(texts), self.columns)
        kernel = np.block(
            [[tile @ landmarks.T for landmarks in self.tiles()] for tile in text_tiles]
        )
        return [
            to_list_array(kernel.ravel(), np.arange(len(texts) + 1) * len(self.grams))
        ]

    def combined(self, coefficients: np.ndarray) -> np.ndarray:
        """Return a weighted sum of the landmark vectors for each column of ``coefficients``."""
        total = 0
        for tile in self.tiles():
            total = total + tile.T @ coefficients[: len(tile)]
            coefficients = coefficients[len(tile) :]
        return total.astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier whose weights are sums of landmark vectors, weighted by their ridge coefficients.

    Precomputing these sums reduces scoring a batch of texts to one matrix product. The model size is
    bounded by the number of slots times the number of languages.
    """

    spectrum: NgramHasher
    languages: list[str]
    columns: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's top language and its softmax probability, breaking ties by language name."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        ngrams = self.spectrum.grams(texts)
        scores = np.vstack(
            [
                tile @ self.weights
                for tile in self.spectrum.unit_rows(ngrams, self.columns)
            ]
        )
        confidence = 1 / np.exp(
            _SHARPNESS * (scores - scores.max(axis=1, keepdims=True)), dtype=float
        ).sum(axis=1)
        has_letter = ngrams.value_lengths().to_numpy() > 0
        predictions = np.array(self.languages)[scores.argmax(axis=1)]
        return np.where(has_letter, predictions, UNDETERMINED), np.round(
            confidence * has_letter, 4
        )


def fit_language_model(
    labelled_docs: DataFrame,
    max_rows: int = 8192,
    landmarks: int = 256,
    ridge: float = 0.1,
    hasher: NgramHasher = NgramHasher(),
) -> LanguageModel:
    """Fit a model on distinct ``text`` and ``lang`` pairs, ignoring rows with no language or no letters.

    Args:
        max_rows: maximum number of training texts. Each language gets an equal quota, sampled by text hash.
        landmarks: number of training texts used as the basis; also the maximum number of languages.
    """
    sample = _sample_training_texts(
        labelled_docs, max_rows, max_languages=min(landmarks, max_rows)
    )
    languages = sorted(row.lang for row in sample.select("lang").distinct().collect())
    if not languages:
        return LanguageModel(hasher, [], np.zeros(0), np.zeros(0))
    landmarks_per_language = landmarks // len(languages)
    sort_keys = [("rank", "ascending"), ("lang", "ascending")]
    landmark_docs = sample.filter(col("rank") <= landmarks_per_language)
    landmark_docs = with_batch_columns(
        landmark_docs,
        lambda texts: [hasher.grams(texts)],
        [col("text")],
        "grams array<int>",
    )
    basis = _Landmarks(
        hasher,
        landmark_docs.drop("text")
        .toArrow()
        .sort_by(sort_keys)["grams"]
        .combine_chunks(),
    )
    rows = (
        with_batch_columns(
            sample, basis.kernel_rows, [col("text")], "kernel array<float>"
        )
        .drop("text")
        .toArrow()
    )
    rows = rows.sort_by(sort_keys)

    kernel = (
        pc.list_flatten(rows["kernel"]).to_numpy().astype(float).reshape(len(rows), -1)
    )
    targets = rows["lang"].to_numpy()[:, None] == np.array(languages, object)
    coefficients = _solve_kernel_ridge(
        kernel, kernel[: len(basis.grams)], targets - 1 / len(languages), ridge
    )
    return LanguageModel(hasher, languages, basis.columns, basis.combined(coefficients))


def _sample_training_texts(
    labelled_docs: DataFrame, max_rows: int, max_languages: int
) -> DataFrame:
    """Sample and ``rank`` each language's distinct texts by lowest hash, pre-filtering to keep the shuffle small."""
    rows = labelled_docs.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    )
    rows = rows.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    text_counts = (
        rows.groupBy("lang").agg(approx_count_distinct("text")).take(max_languages + 1)
    )
    if len(text_counts) > max_languages:
        raise ValueError(
            f"There are over {max_languages} languages; raise landmarks and max_rows"
        )
    if not text_counts:
        return rows.filter(lit(False)).withColumn("rank", lit(1))
    quota = max_rows // len(text_counts)
    fractions = create_map(
        *[
            lit(item)
            for lang, count in text_counts
            for item in (lang, (1.25 * quota + 20) / count)
        ]
    )
    uniform_hash = xxhash64("lang", "text") / 2.0**64 + 0.5
    ranked = (
        rows.filter(uniform_hash <= fractions[col("lang")])
        .distinct()
        .withColumn(
            "rank", row_number().over(Window.partitionBy("lang").orderBy(uniform_hash))
        )
        .filter(col("rank") <= quota)
    )
    return materialize(ranked)


def _solve_kernel_ridge(
    kernel: np.ndarray, landmark_kernel: np.ndarray, targets: np.ndarray, ridge: float
):
    """Minimise squared error plus ``ridge`` times the squared kernel norm, over the span of the landmarks."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    above_tolerance = eigenvalues > 1e-6 * eigenvalues.max()
    whitening = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    features = kernel @ whitening
    regularized_gram = features.T @ features + ridge * np.eye(features.shape[1])
    return whitening @ np.linalg.solve(regularized_gram, features.T @ targets)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, using only the text and without a shuffle.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model has no languages.
    """
    return with_batch_columns(
        docs, model.predict, [sanitize_text()], _PREDICTION_SCHEMA
    )


def filter_identified_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.1
) -> DataFrame:
    """Keep documents whose language is identified, preserving the input columns.

    A model with no languages rejects only texts that contain no letters.

    Args:
        min_margin: minimum score margin over chance, on a scale from random guessing (0) to certainty (1).
    """
    if not model.languages:
        return docs.filter(sanitize_text().rlike(_LETTER))
    chance_score = 1 / len(model.languages)
    scored = identify_language(stash_columns(docs, text=col("text")), model)
    return restore_columns(
        scored.filter(col("score") >= chance_score + min_margin * (1 - chance_score)),
        docs,
    )
