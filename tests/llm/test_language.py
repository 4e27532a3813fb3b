import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from tests.llm.plain import EDGE_CASE_TEXTS
from tests.support import assert_rows_equal, get_data_dir, get_physical_plan
from wardlens.llm import jobs
from wardlens.llm.language import (
    NgramHasher,
    fit_language_model,
    identify_language,
    filter_identified_languages,
)


@pytest.fixture(scope="module")
def corpus(spark):
    return jobs.read_table(spark, get_data_dir("sf0.01"), "documents")


@pytest.fixture(scope="module")
def model(corpus):
    return jobs.train_language_model(corpus)


def test_inner_products_match_blended_presence_kernel():
    texts = ["Abab abab, abab!", "baba", "Über 12 漢字", "über"]
    hasher = NgramHasher(longest=3, slot_bits=18, decay=0.5)

    def extract_ngrams(text: str) -> set[str]:
        padded = (
            "  "
            + "".join(char if char.isalpha() else " " for char in text.lower())
            + "  "
        )
        ngrams = {
            padded[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(padded) - n + 1)
        }
        return {ngram for ngram in ngrams if ngram.strip()}

    def compute_kernel(left: str, right: str) -> float:
        return sum(
            0.5 ** len(ngram) for ngram in extract_ngrams(left) & extract_ngrams(right)
        )

    vectors = np.vstack(
        list(hasher.unit_rows(hasher.grams(pa.array(texts)), np.arange(3 << 18) + 1))
    )
    expected = [
        [
            compute_kernel(a, b)
            / math.sqrt(compute_kernel(a, a) * compute_kernel(b, b))
            for a in texts
        ]
        for b in texts
    ]
    assert np.allclose(vectors @ vectors.T, expected, atol=1e-6)


def test_identifies_language_of_held_out_documents(corpus, model):
    held_out = identify_language(
        corpus.filter("crc32(string(doc_id)) % 4 = 2"), model
    ).collect()
    assert np.mean([row.lang == row.lang_pred for row in held_out]) > 0.98
    assert all(
        row.lang == row.lang_pred and row.score > 0.7
        for row in held_out
        if row.n_chars > 1000
    )


def test_model_is_invariant_to_held_out_rows_duplicates_and_partitioning(corpus, model):
    mislabeled_df = corpus.withColumn(
        "lang", expr("if(crc32(string(doc_id)) % 4 = 2, 'xx', lang)")
    )
    retrained_model = jobs.train_language_model(
        mislabeled_df.union(mislabeled_df.filter("doc_id < 300")).repartition(5)
    )
    assert retrained_model.languages == model.languages == ["de", "en", "es", "fr"]
    assert np.allclose(retrained_model.weights, model.weights, atol=1e-4)


def test_learns_rare_language_from_small_sample(corpus):
    model = fit_language_model(
        corpus.filter("lang != 'es' or doc_id < 60"), max_rows=80, landmarks=24
    )
    rows = identify_language(
        corpus.filter("lang = 'es' and doc_id >= 60 and n_chars > 500"), model
    ).collect()
    assert np.mean([row.lang_pred == "es" for row in rows]) > 0.9


def test_raises_when_language_count_exceeds_landmarks(corpus):
    with pytest.raises(ValueError, match="over 3 languages"):
        fit_language_model(corpus, landmarks=3)


def test_drops_only_unidentified_texts(corpus, documents, model):
    unidentifiable_df = documents(
        [(-1, None), (-2, ""), (-3, "12 + 34"), (-4, "これは日本語の文章です")]
    )
    valid_df = corpus.filter("n_chars > 200").select("doc_id", "text")
    filtered_df = filter_identified_languages(
        valid_df.union(unidentifiable_df).withColumn("score", lit("own")), model
    )
    assert_rows_equal(filtered_df, valid_df.withColumn("score", lit("own")))
    assert (
        "Exchange" not in get_physical_plan(filtered_df)
        and get_physical_plan(filtered_df).count("ArrowEvalPython (") == 1
    )


def test_predicts_undetermined_without_labels(documents):
    docs = documents(list(enumerate(EDGE_CASE_TEXTS))).withColumn("lang", lit(None))
    rows = identify_language(docs, fit_language_model(docs)).collect()
    assert {(row.lang_pred, row.score) for row in rows} == {("und", 0)}
    assert (
        filter_identified_languages(docs, fit_language_model(docs)).count()
        == len(EDGE_CASE_TEXTS) - 4
    )
