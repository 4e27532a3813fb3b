from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.llm.plain import EDGE_CASE_TEXTS, prose

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
}
# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score lang_pred held_out rank n_words N_TOKENS fingerprint component_id spans checksum key host path paths "
    "shape template verdict rule good kept item_ids hit_spans token_ids copy count draw _salt _input0 a.b"
).split()


def write_tables(
    output_dir: Path,
    rows_by_table: dict[str, list[tuple]],
    extra_columns: list[str] = (),
) -> str:
    for name, column_types in SCHEMAS.items():
        schema = pa.schema({**column_types, **dict.fromkeys(extra_columns, "string")})
        records = [
            dict(zip(column_types, row)) | dict.fromkeys(extra_columns, "extra")
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def documents(table) -> Callable[[list[tuple]], DataFrame]:
    """Return a factory that builds a DataFrame from (doc_id, text) rows."""
    return lambda rows: table("doc_id bigint, text string", *rows)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty_corpus"), {})


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """Write a synthetic corpus with nulls in every column, duplicate rows and IDs, a very long text and extra columns."""
    shared_text = prose(1, 120)
    benchmark_text = prose(2, 14)
    texts = [
        *EDGE_CASE_TEXTS,
        shared_text,
        f"{prose(3, 70)}\n{shared_text} {benchmark_text}",
        f"{prose(4, 450_000)} {shared_text}",
        shared_text.upper(),
    ]
    docs = [
        (doc_id - 2, text, ["en", "de", None][doc_id % 3], None, None)
        for doc_id, text in enumerate(texts)
    ]
    docs += [
        docs[13],
        docs[14],
        (14, prose(5, 90), "en", "s", 1),
        (None, shared_text, "de", "s", 1),
        (None,) * 5,
    ]
    article = "<nav>Home</nav><article><h1>Title</h1><p>Some &amp; more</p></article>"
    pages = [(1, "http://a.org/en/11", article)] * 2 + [
        (2, None, article),
        (3, "x", None),
        (None, None, None),
    ]
    pages += [
        (4, "https://A.com/de/", ""),
        (5, "http://a.org/long", "<div>" * 20_000 + "word " * 600_000),
    ]
    tables = {
        "documents": docs,
        "pages": pages,
        "benchmark": [
            (10, benchmark_text),
            (10, benchmark_text),
            (9, benchmark_text),
            (None, "tick tock"),
            (3, None),
            (4, "?"),
            (5, "ONE"),
        ],
        "labels": [
            (11, 1, 0),
            (11, 1, 0),
            (12, 0, None),
            (14, None, 1),
            (None, 0, 0),
            (999, 0, 0),
        ],
    }
    return write_tables(
        tmp_path_factory.mktemp("odd_corpus"), tables, CONFLICTING_COLUMNS
    )
