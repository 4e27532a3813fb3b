"""Check each job against its reference implementation on supplied, edge-case and empty tables."""

import zlib
from collections import Counter
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from tests.llm import plain
from tests.support import assert_equals_sql, assert_rows_equal, get_data_dir
from wardlens.llm import jobs, jobs_sql
from wardlens.llm.__main__ import main
from wardlens.llm.token_files import read_tokens


@pytest.fixture(params=["supplied", "odd", "empty"])
def folder(request, odd_corpus, empty_corpus) -> str:
    return {
        "supplied": get_data_dir("sf0.01"),
        "odd": odd_corpus,
        "empty": empty_corpus,
    }[request.param]


def read_parquet_rows(
    folder: str,
    table_name: str = "documents",
    columns: tuple[str, ...] = ("doc_id", "text"),
) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def test_predicts_known_or_undetermined_language_for_every_document(spark, folder):
    result_df = jobs.document_languages(spark, folder)
    assert (
        result_df.schema.simpleString()
        == "struct<doc_id:bigint,held_out:boolean,lang_pred:string,score:double>"
    )
    rows = result_df.collect()
    expected = [
        (
            doc_id,
            doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2,
            any(map(str.isalpha, text or "")),
        )
        for doc_id, text in read_parquet_rows(folder)
    ]
    assert_rows_equal(
        [(row.doc_id, row.held_out, row.lang_pred != "und") for row in rows], expected
    )
    assert all(
        0 <= row.score <= 1 and row.lang_pred in ("en", "de", "fr", "es", "und")
        for row in rows
    )


def test_extracts_text_for_every_page(spark, folder):
    rows = jobs.page_texts(spark, folder).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        read_parquet_rows(folder, "pages", ("page_id", "url")),
    )
    assert all(row.n_chars == len(row.text) for row in rows)


def test_token_counts_match_reference_tokenizer(spark, folder):
    encode = plain.library_encoder("piece_bpe_32k.model")
    sizes = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in read_parquet_rows(folder)
    ]
    assert_rows_equal(
        jobs.token_counts(spark, folder), [(*row, row[2] > 4096) for row in sizes]
    )


def test_url_rules_match_reference_sql(spark, folder):
    verdict_expr = "if(rule is null, null, verdict) as verdict"
    verdicts_df = jobs.url_verdicts(spark, folder).filter(
        "verdict in ('allow', 'block')"
    )
    assert_equals_sql(
        verdicts_df.selectExpr("page_id", "host", "path", "rule", verdict_expr),
        jobs_sql.URL_VERDICTS,
        folder,
    )


def test_benchmark_overlap_matches_reference(spark, folder):
    reference_rows = plain.contamination(
        read_parquet_rows(folder),
        read_parquet_rows(folder, "benchmark", ("item_id", "text")),
    )
    expected = [
        (*row[:3], len(row[3]), plain.sha256(",".join(row[3])), row[2] > 0)
        for row in reference_rows
    ]
    assert_rows_equal(jobs.benchmark_overlap(spark, folder), expected)


def test_repeated_passages_match_reference(spark, folder):
    expected = [
        (*row[:3], plain.sha256(" ".join(row[3])))
        for row in plain.remove_duplicate_spans(read_parquet_rows(folder))
    ]
    assert_rows_equal(jobs.repeated_passages(spark, folder), expected)


def test_quality_counts_match_reference(spark, folder):
    rows = jobs.quality_verdicts(spark, folder).collect()
    assert_rows_equal(
        [row[:7] for row in rows],
        [
            (doc_id, *plain.compute_quality_counts(text))
            for doc_id, text in read_parquet_rows(folder)
        ],
    )
    assert all(
        row.kept == (not row.base_failed and row.rejected_by is None) for row in rows
    )


def test_stored_tokens_match_reference_tokenizer_in_doc_id_order(spark, folder):
    encode = plain.library_encoder("word_bpe_49k.json")
    encoded = [
        (doc_id, [*encode(text or ""), 2]) for doc_id, text in read_parquet_rows(folder)
    ]
    rows = sorted(
        jobs.stored_tokens(spark, folder).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, len(token_ids), zlib.crc32(plain.pack_ids(token_ids)))
        for doc_id, token_ids in encoded
    ]
    assert Counter(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in rows
    ) == Counter(expected)
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    assert rows == sorted(
        rows, key=lambda row: (row.doc_id is not None, row.doc_id or 0)
    )


def test_near_duplicates_match_pairwise_comparison(spark, folder):
    expected = [
        (doc_id, f"{simhash:016x}", component_id)
        for doc_id, simhash, component_id in plain.group_by_simhash(
            read_parquet_rows(folder)
        )
    ]
    assert_rows_equal(jobs.near_duplicates(spark, folder), expected)


def test_bpe_matches_reference_tokenizer_and_round_trips(spark, folder):
    encode = plain.library_encoder("byte_bpe_multi_50k.tiktoken")
    encoded = [
        (doc_id, text or "", encode(text or ""))
        for doc_id, text in read_parquet_rows(folder)
    ]
    expected = [
        (
            doc_id,
            len(token_ids),
            plain.sha256(plain.pack_ids(token_ids)),
            plain.sha256(text),
        )
        for doc_id, text, token_ids in encoded
    ]
    assert_rows_equal(jobs.byte_pair_round_trip(spark, folder), expected)


def test_cli_writes_token_files_and_manifest(spark, tmp_path):
    main(
        [
            "stored_tokens",
            get_data_dir("sf0.001"),
            "--out-dir",
            str(tmp_path),
            "--save",
            str(tmp_path / "listing"),
        ]
    )
    manifest_df = spark.read.parquet(str(tmp_path / "listing")).drop("ids_crc32")
    assert_rows_equal(
        read_tokens(spark, str(tmp_path / "tokens")).drop("token_ids"), manifest_df
    )
    assert manifest_df.count() == len(read_parquet_rows(get_data_dir("sf0.001")))
