import random
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tests.llm import plain
from tests.support import assert_rows_equal
from wardlens.llm import repeats
from wardlens.llm.repeats import add_longest_repeat, remove_repeats
from wardlens.runtime.scratch import materialize


@pytest.mark.parametrize(
    ("min_words", "first_length", "sampled"),
    [(1, 1, 0.001), (9, 3, 0.001), (9, 3, 0.5)],
)
def test_remove_repeats_matches_reference(
    documents, as_if_large, monkeypatch, min_words, first_length, sampled
):
    monkeypatch.setattr(repeats, "WITNESS_SHARE", sampled)
    rng = random.Random(0)
    rows = [
        (rng.randrange(-40, 40), plain.prose(seed, rng.randrange(90), vocabulary=3))
        for seed in range(120)
    ]
    rows += [
        (doc_id, text) for doc_id in (None, 100, 101) for text in plain.EDGE_CASE_TEXTS
    ]
    rows += [(rng.randrange(-40, 40), text) for _, text in rng.choices(rows[:20], k=60)]
    deduped_rows = remove_repeats(
        documents(rows).repartition(7), min_words, first_length
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, " ".join(plain.split_words(row.text)))
        for row in deduped_rows
    ]
    assert_rows_equal(
        actual,
        [
            (*row[:3], " ".join(row[3]))
            for row in plain.remove_duplicate_spans(rows, min_words)
        ],
    )


def test_removes_only_later_passages_meeting_min_length(documents):
    passage = plain.prose(1, 50)
    short_passage = plain.prose(2, 49)
    double_spaced = passage.replace(" ", "  ")
    rows = [
        (1, f"{passage} x {short_passage} {passage}"),
        (2, f" Keep\tthis:\n{double_spaced}\n\nÜber {short_passage} "),
    ]
    expected = [
        (1, rows[0][1], 150, 0, []),
        (2, f" Keep\tthis:\nÜber {short_passage} ", 102, 50, [(2, 52)]),
    ]
    assert_rows_equal(remove_repeats(documents(rows)), expected)


def test_keeps_passage_in_earliest_document_across_partitions(documents):
    text = plain.prose(1, 80)
    other_text = plain.prose(2, 50)
    partitions = [
        [(1, text), (2, other_text)],
        [(5, text), (7, "own " + text)],
        [(6, other_text), (6, other_text), (2, other_text)],
    ]
    docs = reduce(
        DataFrame.union,
        [materialize(documents(rows).coalesce(1)) for rows in partitions],
    )
    expected = [(1, 0), (2, 0), (2, 0), (5, 80), (7, 80), (6, 50), (6, 50)]
    assert_rows_equal(remove_repeats(docs).select("doc_id", "n_removed"), expected)


@pytest.mark.parametrize("sampled", [0.001, 1.0])
def test_window_length_doubles_until_no_candidates_remain(
    documents, monkeypatch, sampled
):
    monkeypatch.setattr(repeats, "WITNESS_SHARE", sampled)
    long_passage = plain.prose(1, 37)
    short_passage = plain.prose(2, 8)
    rows = [
        (1, f"{long_passage} a {short_passage}"),
        (2, f"b {long_passage}"),
        (3, f"c {short_passage}"),
        (4, plain.prose(3, 99)),
        (None, long_passage),
    ]
    result_df = add_longest_repeat(documents(rows), min_words=8, first_length=4)
    assert_rows_equal(
        result_df.drop("text"), [(1, 32), (2, 32), (3, 8), (4, 0), (None, 0)]
    )


def test_only_documents_up_to_sampled_doc_id_shuffle_on_hot_key(spark, monkeypatch):
    monkeypatch.setattr(repeats, "WITNESS_SHARE", 0.05)
    full_span_expr = "array(named_struct('start', 0, 'stop', 3)) AS spans"
    docs = spark.range(1000).selectExpr(
        "'one common passage' AS text", "id AS doc_id", full_span_expr
    )
    hot_keys = repeats._sample_hot_keys(docs, length=3, passage=3)
    (hot_key,), (sampled_doc_id,) = (
        hot_keys["key"].to_pylist(),
        hot_keys["witness"].to_pylist(),
    )
    hot_key_doc_ids = []
    for batch in docs.toArrow().to_batches(max_chunksize=1):
        texts, doc_ids, spans = batch.columns
        (shuffle_key,), *_ = repeats._find_occurrences(
            texts, doc_ids, doc_ids, spans, length=3, passage=3, witnesses=hot_keys
        )
        hot_key_doc_ids += doc_ids.to_pylist() if shuffle_key == hot_key else []
    assert hot_key_doc_ids == list(range(sampled_doc_id + 1)) and sampled_doc_id < 150


def test_passage_shared_by_all_documents_emits_one_row_per_key():
    texts = pa.array(
        [
            f"{plain.prose(seed, 5)} {plain.prose(0, 60)} {'tick tock ' * 100}"
            for seed in range(1, 200)
        ]
    )
    full_spans = pa.array([[{"start": 0, "stop": 999}]] * len(texts))
    doc_ids = pa.array(range(len(texts)))
    keys, *_ = repeats._find_occurrences(
        texts, doc_ids, doc_ids, full_spans, length=50, passage=50
    )
    assert len(np.unique(keys)) == len(keys) < 8 * len(texts)
