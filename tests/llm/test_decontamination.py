import numpy as np
import pyarrow as pa
import pytest

from tests.llm import plain
from tests.support import assert_rows_equal, get_physical_plan
from wardlens.llm import decontamination
from wardlens.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)

BENCHMARK_ITEMS = [
    (n, plain.prose(n, n % 9, vocabulary=7)) for n in range(3, 40) if n % 9 != 1
] + [(None, "tick-TOCK")]
DOCS = list(
    enumerate(
        [
            *plain.EDGE_CASE_TEXTS,
            *(plain.prose(100 + n, n, vocabulary=7) for n in range(60)),
        ]
    )
)


@pytest.mark.parametrize("bytes_per_pass", [300, 10**6])
def test_contamination_matches_reference_for_any_pass_count(
    table, documents, bytes_per_pass
):
    result_df = find_contamination(
        documents(DOCS),
        table("item_id int, text string", *BENCHMARK_ITEMS),
        4,
        bytes_per_pass,
    )
    assert_rows_equal(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"),
        plain.contamination(DOCS, BENCHMARK_ITEMS, 4),
    )


def test_hash_collisions_cause_no_false_positives(spark, monkeypatch):
    monkeypatch.setattr(
        decontamination, "mix", lambda left, right: (left ^ right) & np.uint64(3 << 62)
    )
    items = pa.table(
        {
            "item_id": [str(item_id) for item_id, _ in BENCHMARK_ITEMS[:-1]],
            "text": [text for _, text in BENCHMARK_ITEMS[:-1]],
        }
    )
    index = spark.sparkContext.broadcast(decontamination._build_window_index(items, 4))
    null_spans = pa.nulls(
        len(DOCS), pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))
    )
    _, hit_counts, _, _ = decontamination._scan(
        index, pa.array([text or "" for _, text in DOCS]), null_spans
    )
    assert hit_counts.tolist() == [
        row[2] for row in plain.contamination(DOCS, BENCHMARK_ITEMS[:-1], 4)
    ]


def test_removes_contaminated_spans_or_documents_without_shuffle(table, documents):
    benchmark_df = table(
        "item_id string, text string", ("q1", "What is the capital of Péru?")
    )
    contaminated_text = "Quiz: WHAT is\nthe capital... of Péru? Lima."
    docs = documents(
        [(1, contaminated_text), (2, "What is the capital of PÉRU?"), (3, None)]
    )
    assert_rows_equal(
        remove_contaminated_spans(docs, benchmark_df),
        [(1, "Quiz: Lima."), (2, "What is the capital of PÉRU?"), (3, "")],
    )
    decontaminated_df = drop_contaminated(docs, benchmark_df)
    assert_rows_equal(decontaminated_df, docs.filter("doc_id > 1"))
    assert "Exchange" not in get_physical_plan(decontaminated_df)
