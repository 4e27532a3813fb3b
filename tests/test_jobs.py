"""Compare each job that can be expressed in SQL with its reference query."""

import inspect
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.support import (
    assert_equals_sql,
    assert_rows_equal,
    get_data_dir,
    to_sorted_rows,
    run_sql,
)
from wardlens.jobs import (
    charts,
    charts_sql,
    cohort,
    cohort_sql,
    diagnoses,
    diagnoses_sql,
    icu,
    icu_sql,
    ingest,
    ingest_sql,
    items,
    items_sql,
    labs,
    labs_sql,
    matrix,
    matrix_sql,
    recipes,
    recipes_sql,
    streams,
    streams_sql,
)
from wardlens.operators import joins
from wardlens.plans.cohort import split_by_patient

REFERENCE_SQL_BY_JOB = {
    ingest.read_lab_csv: ingest_sql.ACCEPTED_LAB_LINES,
    ingest.lab_csv_rejects: ingest_sql.REJECTED_LAB_LINES,
    ingest.infer_csv_schema: ingest_sql.LAB_FILE_LAYOUTS,
    ingest.validate_inputs: ingest_sql.INPUT_QUALITY_CHECKS,
    cohort.build_cohort: cohort_sql.COHORT,
    cohort.first_patient_rows: cohort_sql.FIRST_PATIENT_ROWS,
    cohort.cohort_demographics: cohort_sql.COHORT_DEMOGRAPHICS,
    labs.lab_features: labs_sql.LAB_FEATURES,
    labs.panel_readings: labs_sql.PANEL_READINGS,
    labs.lab_item_stats: labs_sql.LAB_ITEM_STATS,
    labs.top_lab_items: labs_sql.TOP_LAB_ITEMS,
    labs.first_day_lab_stats: labs_sql.FIRST_DAY_LAB_STATS,
    labs.lab_test_auc: labs_sql.LAB_TEST_AUC,
    labs.lab_test_roc_curve: labs_sql.LAB_TEST_ROC_CURVE,
    diagnoses.diagnosis_features: diagnoses_sql.DIAGNOSIS_FEATURES,
    diagnoses.crosswalk_codes: diagnoses_sql.CATEGORIZED_DIAGNOSES,
    diagnoses.unmapped_codes: diagnoses_sql.UNMAPPED_CODES,
    diagnoses.category_mortality: diagnoses_sql.CATEGORY_MORTALITY,
    diagnoses.category_pairs: diagnoses_sql.CATEGORY_PAIRS,
    charts.item_coverage: charts_sql.ITEM_COVERAGE,
    charts.coverage_threshold_sweep: charts_sql.COVERAGE_SWEEP,
    items.item_feature_map: items_sql.FEATURE_MAP,
    items.embed_item_text: items_sql.ITEM_EMBEDDINGS,
    items.similar_item_pairs: items_sql.SIMILAR_ITEM_PAIRS,
    items.cluster_all_items: items_sql.ITEM_CLUSTERS,
    items.cluster_embeddings: items_sql.EMBEDDING_CLUSTERS,
    items.cluster_threshold_sweep: items_sql.MERGE_DISTANCE_SWEEP,
    items.rare_item_nearest_feature: items_sql.NEAREST_FEATURES,
    icu.icu_features: icu_sql.ICU_FEATURES,
    icu.tagged_chart_readings: icu_sql.TAGGED_READINGS,
    icu.stay_feature_stats: icu_sql.STAY_FEATURE_STATS,
    icu.feature_unit_conflicts: icu_sql.UNIT_CONFLICTS,
    icu.first_day_icu_features: icu_sql.FIRST_DAY_ICU_FEATURES,
    matrix.feature_matrix: matrix_sql.FEATURE_MATRIX,
    matrix.feature_catalog: matrix_sql.FEATURE_CATALOG,
    matrix.dataset_summary: matrix_sql.DATASET_SUMMARY,
    matrix.block_presence: matrix_sql.BLOCK_PRESENCE,
    matrix.feature_profile: matrix_sql.FEATURE_PROFILE,
    matrix.feature_auc_screen: matrix_sql.FEATURE_AUC,
    matrix.feature_drift: matrix_sql.FEATURE_DRIFT,
    matrix.row_attrition: matrix_sql.ROW_DISPOSITIONS,
    matrix.matrix_with_stored_columns: matrix_sql.NEW_ROWS_IN_STORED_LAYOUT,
    streams.stream_lab_csv_files: streams_sql.LAB_FILE_SUMMARY,
    streams.stream_cohort: cohort_sql.COHORT,
    streams.stream_lab_stats: labs_sql.PANEL_STATS,
    streams.stream_diagnosis_flags: diagnoses_sql.ADMISSION_CATEGORIES,
    streams.stream_item_coverage: streams_sql.COVERAGE_OF_SEEN_ITEMS,
    streams.stream_daily_chart_stats: streams_sql.DAILY_CHART_STATS,
    streams.stream_icu_features: icu_sql.ICU_FEATURES,
    recipes.abnormal_lab_readings: recipes_sql.ABNORMAL_LAB_READINGS,
    recipes.exported_dictionary: recipes_sql.DICTIONARY,
    recipes.stored_stay_totals: recipes_sql.STAY_TOTALS,
    recipes.stored_daily_stats: streams_sql.DAILY_CHART_STATS,
    recipes.admissions_without_outcome: recipes_sql.ADMISSIONS_WITHOUT_OUTCOME,
    recipes.complete_lab_readings: recipes_sql.COMPLETE_LAB_READINGS,
    recipes.panel_events: recipes_sql.PANEL_EVENTS,
    recipes.filled_normal_ranges: recipes_sql.FILLED_NORMAL_RANGES,
    recipes.first_item_per_label: recipes_sql.FIRST_ITEM_PER_LABEL,
    recipes.stays_with_demographics: recipes_sql.STAYS_WITH_DEMOGRAPHICS,
    recipes.charted_items: recipes_sql.CHARTED_ITEMS,
    recipes.readings_by_category: recipes_sql.READINGS_BY_CATEGORY,
    recipes.warnings_by_admission: recipes_sql.WARNINGS_BY_ADMISSION,
    recipes.record_counts: recipes_sql.RECORD_COUNTS,
    recipes.chart_variability: recipes_sql.CHART_VARIABILITY,
    recipes.lab_ranges: recipes_sql.LAB_RANGES,
    recipes.number_of_stays: recipes_sql.NUMBER_OF_STAYS,
    recipes.admissions_per_code: recipes_sql.ADMISSIONS_PER_CODE,
    recipes.common_lab_tests: recipes_sql.COMMON_LAB_TESTS,
    recipes.electrolyte_extremes: recipes_sql.ELECTROLYTE_EXTREMES,
    recipes.electrolytes_ordered: recipes_sql.ELECTROLYTES_ORDERED,
    recipes.mean_stay_length: recipes_sql.MEAN_STAY_LENGTH,
    recipes.category_short_names: recipes_sql.CATEGORY_SHORT_NAMES,
    recipes.busiest_stays: recipes_sql.BUSIEST_STAYS,
    recipes.named_lab_events: recipes_sql.NAMED_LAB_EVENTS,
    recipes.item_descriptions: recipes_sql.ITEM_DESCRIPTIONS,
    recipes.versioned_codes: recipes_sql.VERSIONED_CODES,
    recipes.stays_with_warning: recipes_sql.STAYS_WITH_WARNING,
    recipes.word_clusters: recipes_sql.WORD_CLUSTERS,
    recipes.model_inputs: recipes_sql.MODEL_INPUTS,
    recipes.age_auc: recipes_sql.AGE_AUC,
}


@pytest.fixture(scope="module", params=["sf0.001", "awkward"])
def folder(request, awkward_folder) -> str:
    return awkward_folder if request.param == "awkward" else get_data_dir(request.param)


@pytest.fixture(scope="module")
def out_dir(folder, tmp_path_factory) -> str:
    """Create one output directory per input directory so each stored output is built once and reused."""
    return str(tmp_path_factory.mktemp("outputs"))


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_job_matches_reference_sql(spark, job, folder, out_dir):
    options = (
        {"out_dir": out_dir} if "out_dir" in inspect.signature(job).parameters else {}
    )
    assert_equals_sql(job(spark, folder, **options), REFERENCE_SQL_BY_JOB[job], folder)


@pytest.mark.parametrize(
    "job",
    [
        ingest.read_lab_csv,
        cohort.cohort_demographics,
        labs.lab_test_auc,
        diagnoses.crosswalk_codes,
        items.cluster_all_items,
        icu.first_day_icu_features,
        matrix.feature_matrix,
    ],
)
def test_job_matches_sql_when_all_duplicate_keys_are_hot(
    spark, job, awkward_folder, as_if_large, monkeypatch
):
    original_hot_keys = joins._hot_keys
    monkeypatch.setattr(
        joins,
        "_hot_keys",
        lambda df, keys, _: original_hot_keys(df, keys, rows_per_task=1),
    )
    assert_equals_sql(
        job(spark, awkward_folder), REFERENCE_SQL_BY_JOB[job], awkward_folder
    )


def test_warnings_by_admission_counts_each_stay_once(spark, table, tmp_path):
    chartevents_df = table(
        "stay_id bigint, warning int", (1, 1), (1, 1), (2, 0), (3, 1), (None, 1)
    )
    chartevents_df.write.parquet(str(tmp_path / "chartevents.parquet"))
    stays_df = table(
        "stay_id bigint, hadm_id bigint",
        (1, 10),
        (1, 10),
        (1, None),
        (2, 21),
        (2, 20),
        (None, 30),
    )
    stays_df.write.parquet(str(tmp_path / "icustays.parquet"))
    assert_rows_equal(
        recipes.warnings_by_admission(spark, tmp_path), [(2, 10), (0, 20), (1, None)]
    )


def test_same_code_is_distinct_across_icd_versions(spark, table, tmp_path):
    rows = [
        (1, "V10", "9"),
        (1, "V10", "9"),
        (1, "V10", "10"),
        (2, "V10", " 9"),
        (3, "V10", None),
        (4, None, "X"),
    ]
    diagnoses_df = table("hadm_id bigint, icd_code string, icd_version string", *rows)
    diagnoses_df.write.parquet(str(tmp_path / "diagnoses_icd.parquet"))
    assert_rows_equal(
        recipes.admissions_per_code(spark, tmp_path),
        [("9", "V10", 1), ("10", "V10", 3)],
    )
    assert_rows_equal(
        recipes.versioned_codes(spark, tmp_path).select("code_system"),
        [("ICD-9",)] * 2 + [("ICD-10",)] * 4,
    )


def test_train_and_test_splits_have_no_patient_overlap(spark, table, tmp_path):
    valid_rows = [
        (subject, 10 * subject + n, int(subject < 7 and n == 0))
        for subject in range(31)
        for n in range(3)
    ]
    valid_rows += [valid_rows[0], (30, 0, 0)]
    invalid_rows = [(40, 1, None), (None, 2, 1)]
    admissions_df = table(
        "subject_id bigint, hadm_id bigint, hospital_expire_flag int",
        *valid_rows,
        *invalid_rows,
    )
    admissions_df.write.parquet(str(tmp_path / "admissions.parquet"))
    rows = cohort.patient_level_split(spark, tmp_path).collect()
    assert_rows_equal([row[:3] for row in rows], valid_rows)
    assignments = {(row.subject_id, row.split) for row in rows}
    sizes = Counter((subject < 7, split) for subject, split in assignments)
    assert sizes == {
        (False, "train"): 19,
        (False, "test"): 5,
        (True, "train"): 5,
        (True, "test"): 2,
    }
    for seed, should_match in [(42, True), (43, False)]:
        rerun_rows = split_by_patient(
            admissions_df.union(admissions_df).repartition(3), 0.2, seed
        ).collect()
        assert (
            {(row.subject_id, row.split) for row in rerun_rows} == assignments
        ) == should_match


def test_stricter_coverage_rebuilds_feature_map_and_block(spark):
    data_dir = get_data_dir("sf0.01")
    assert_equals_sql(
        icu.rebuild_after_setting_change(spark, data_dir), icu_sql.MAP_CHANGES, data_dir
    )


def test_approx_auc_is_within_tolerance(spark, folder):
    estimates = to_sorted_rows(labs.approx_lab_test_auc(spark, folder))
    exact = to_sorted_rows(run_sql(labs_sql.LAB_TEST_AUC, folder))
    assert estimates == [
        (*counts, pytest.approx(auc, abs=0.01)) for *counts, auc in exact
    ]


def test_approx_coverage_is_within_five_percent_for_most_items(spark):
    data_dir = get_data_dir("sf0.1")
    exact = {
        row["itemid"]: row["n_stays"]
        for row in run_sql(charts_sql.ITEM_COVERAGE, data_dir).to_pylist()
    }
    estimates = {
        row.itemid: row.n_stays_estimate
        for row in charts.approx_item_coverage(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(exact, rel=0.15, abs=2)
    within_tolerance = [
        estimates[item] == pytest.approx(n_stays, rel=0.05, abs=2)
        for item, n_stays in exact.items()
    ]
    assert sum(within_tolerance) >= 0.95 * len(within_tolerance)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark):
    data_dir = get_data_dir("sf0.1")
    query = "SELECT itemid, list(valuenum ORDER BY valuenum) FROM chartevents WHERE isfinite(valuenum) GROUP BY 1"
    values_by_item = dict(to_sorted_rows(run_sql(query, data_dir)))
    values_by_item.pop(None, None)
    estimates = charts.approx_item_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(values_by_item)
    for item, count, min_value, *quantiles, max_value in estimates:
        values = values_by_item[item]
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        for level, estimate in zip(
            (0.01, 0.25, 0.5, 0.75, 0.99), quantiles, strict=True
        ):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tol = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tol <= level * count <= max_rank + tol
            )


def test_approx_similar_items_has_high_recall_and_no_false_positives(spark, folder):
    approx = to_sorted_rows(items.approx_similar_items(spark, folder))
    exact = to_sorted_rows(
        run_sql(
            f"SELECT itemid_a, itemid_b, similarity FROM ({items_sql.SIMILAR_ITEM_PAIRS})",
            folder,
        )
    )
    keys = {pair[:2] for pair in approx}
    assert_rows_equal(
        approx, [pair for pair in exact if pair[:2] in keys or pair[2] > 1 - 1e-12]
    )
    assert len(approx) >= 0.95 * len(exact)
