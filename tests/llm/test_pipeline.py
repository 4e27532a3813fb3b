from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length

import corpus_pipeline
from tests.llm import plain
from tests.llm.test_jobs import read_parquet_rows
from tests.support import assert_rows_equal, get_data_dir
from wardlens.llm import jobs
from wardlens.runtime.scratch import materialize


def test_each_stage_processes_previous_stage_output(spark):
    data_dir = get_data_dir("sf0.01")
    docs = jobs.read_table(spark, data_dir, "documents")
    docs = docs.withColumn(
        "text", expr("case doc_id when 5 then null when 6 then '1 2 3' else text end")
    )
    results = [docs.collect()]
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == corpus_pipeline.COLUMNS
        docs = materialize(stage(spark, docs, data_dir))
        results.append(docs.collect())
    raw, identified, near_deduped, substring_deduped, decontaminated, token_counts = (
        [row[:2] for row in rows] for rows in results
    )

    rejected = set(raw) - set(identified)
    assert {(5, None), (6, "1 2 3")} <= rejected and all(
        len(text or "") < 50 for _, text in rejected
    )
    component_ids = {
        component_id for _, _, component_id in plain.group_by_simhash(identified)
    }
    assert_rows_equal(
        near_deduped, [row for row in identified if row[0] in component_ids]
    )
    expected = {
        doc_id: words
        for doc_id, _, _, words in plain.remove_duplicate_spans(near_deduped)
        if words
    }
    assert {
        doc_id: plain.split_words(text) for doc_id, text in substring_deduped
    } == expected
    assert all(row.n_chars == len(row.text) for row in results[3])
    contaminated_ids = {
        row[0]
        for row in plain.contamination(
            substring_deduped,
            read_parquet_rows(data_dir, "benchmark", ("item_id", "text")),
        )
        if row[2]
    }
    assert_rows_equal(
        decontaminated,
        [row for row in substring_deduped if row[0] not in contaminated_ids],
    )
    encode = plain.library_encoder(jobs.BPE_RANK_FILE)
    assert_rows_equal(
        token_counts, [(doc_id, len(encode(text))) for doc_id, text in decontaminated]
    )
    assert len(raw) > len(identified) > len(near_deduped) >= len(
        substring_deduped
    ) > len(decontaminated) and set(substring_deduped) - set(near_deduped)


def test_pipeline_handles_edge_case_rows_and_empty_tables(
    spark, odd_corpus, empty_corpus
):
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0
    rows = corpus_pipeline.run(spark, odd_corpus).drop("token_ids").collect()
    assert len(rows) == len({row.decoded_sha256 for row in rows}) > 0


def test_intermediate_stages_handle_edge_case_rows_in_isolation(spark, odd_corpus):
    docs = jobs.read_table(spark, odd_corpus, "documents").filter(
        "length(text) < 9999 or text is null"
    )
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        result_df = stage(spark, docs, odd_corpus)
        chars_before, chars_after = (
            df.agg(F.sum(length("text"))).first()[0] for df in (docs, result_df)
        )
        assert result_df.dtypes == docs.dtypes[:5] and 0 < chars_after < chars_before
