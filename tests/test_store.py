"""End-to-end tests from raw CSV files to the feature matrix, using synthetic records and hand-computed results."""

import shutil
from pathlib import Path

import pytest

from tests.support import assert_rows_equal
from wardlens import cli
from wardlens.plans.attrition import compute_row_attrition
from wardlens.plans.icu import unpivot_icu_block
from wardlens.plans.matrix import (
    build_feature_catalog,
    build_feature_matrix,
    build_labelled_spine,
    with_features,
)
from wardlens.plans.monitoring import compute_feature_drift
from wardlens.plans.store import FeatureStore
from wardlens.plans.validation import validate_inputs
from wardlens.settings import Settings
from wardlens.sources.tables import CsvTables, ParquetTables

RAW_FILES = {
    "hosp/patients.csv": "subject_id,age|1,70|1,69|2,55",
    "hosp/admissions.csv": "subject_id,hadm_id,hospital_expire_flag|1,100.0,1|2,101,0|3,102,0|2,,0|,104,0",
    "hosp/labevents.csv": "hadm_id,itemid,valuenum|100,50971,3|100,50971,4|100,50971,5|100,51301,9|101,50971,4.5"
    "|101,99999,1|101,51301,NaN|,50971,8",
    "hosp/diagnoses_icd.csv": "icd_code,hadm_id,icd_version|0389,100,9|A419,100,10|4019,100,9|I10,101,|ZZZ,102,10",
    "icu/icustays.csv": "stay_id,hadm_id|10,100|11,100|12,101",
    "icu/chartevents.csv": "stay_id,itemid,valuenum|10,1,60|10,2,80|10,1,100|11,2,120|11,3,7|12,1,70|12,4,|99,1,500",
    "icu/d_items.csv": "itemid,label,category|1,Heart Rate,Vitals|2,HR,Vitals|3,WBC,|4,Rhythm,Vitals|5,Unused,Other",
}
TWO_TEST_PANEL = {50971: "Potassium", 51301: "WBC"}
SETTINGS = Settings(lab_panel=TWO_TEST_PANEL, trees=2)


@pytest.fixture(scope="module")
def raw_dir(table, tmp_path_factory) -> Path:
    base_dir = tmp_path_factory.mktemp("raw")
    for name, content in RAW_FILES.items():
        (base_dir / name).parent.mkdir(exist_ok=True)
        (base_dir / name).write_text(content.replace("|", "\n"))
    vectors = {"heart": [1.0, 0], "hr": [24.0, 7], "wbc": [3.0, 4], "rhythm": [-1.0, 0]}
    lookups = {
        "icd10_to_icd9": table(
            "icd10 string, icd9 string", ("A419", "0389"), ("I10", "4019")
        ),
        "icd9_to_ccs": table("icd9 string, ccs string", ("0389", "2"), ("4019", "98")),
        "word_vectors": table("word string, embedding array<float>", *vectors.items()),
    }
    for name, lookup in lookups.items():
        lookup.write.parquet(str(base_dir / f"{name}.parquet"))
    return base_dir


@pytest.fixture(scope="module")
def tables(spark, raw_dir) -> CsvTables:
    return CsvTables(spark, raw_dir, ParquetTables(spark, raw_dir))


@pytest.fixture(scope="module")
def store(spark, tables, tmp_path_factory) -> FeatureStore:
    populated_store = FeatureStore(
        spark, tables, str(tmp_path_factory.mktemp("outputs")), SETTINGS
    )
    populated_store.cohort_and_blocks()
    return populated_store


@pytest.fixture
def out_dir(store, tmp_path) -> Path:
    """Return a copy of the completed run's output directory."""
    return shutil.copytree(store.out_dir, tmp_path / "outputs")


def get_built_outputs(store: FeatureStore) -> set[str]:
    store.cohort_and_blocks()
    return {name for name, output in store.outputs.items() if output.built}


def test_cohort_deduplicates_patients_keeping_first_row(store):
    assert_rows_equal(
        store.cohort(), [(1, 100, 1, "70"), (2, 101, 0, "55"), (3, 102, 0, None)]
    )


def test_feature_map_merges_synonyms_and_keeps_text_only_items(store):
    assert store.feature_map().columns == [
        "itemid",
        "label",
        "category",
        "text",
        "cluster",
        "feature_name",
    ]
    item_features = store.feature_map().select("itemid", "cluster", "feature_name")
    assert_rows_equal(
        item_features, [(1, 1, "HR"), (2, 1, "HR"), (3, 3, "WBC"), (4, 4, "Rhythm")]
    )


def test_matrix_applies_both_fill_values_and_averages_over_stays(store):
    cohort, blocks = store.cohort_and_blocks()
    expected_names = (
        "Potassium_mean WBC_mean_x Potassium_std WBC_std CCS_2 CCS_98".split()
    )
    expected_names += "HR_mean WBC_mean_y HR_min WBC_min HR_max WBC_max".split()
    expected_rows = [
        (100, 1, [4.0, 9.0, 1.0, 0.0, 1, 1, 100.0, 7.0, 90.0, 7.0, 110.0, 7.0]),
        (101, 0, [4.5, 0.0, 0.0, 0.0, 0, 1, 70.0, -1.0, 70.0, -1.0, 70.0, -1.0]),
        (102, 0, [-1.0] * 4 + [-1] * 2 + [-1.0] * 6),
    ]
    matrix = build_feature_matrix(cohort, **blocks)
    assert (
        matrix.columns[2:]
        == [feature.name for feature in build_feature_catalog(blocks)]
        == expected_names
    )
    assert_rows_equal(
        matrix, [(key, label, *features) for key, label, features in expected_rows]
    )
    assert_rows_equal(
        with_features(build_labelled_spine(cohort), blocks), expected_rows
    )


def test_rerun_reuses_outputs_without_reading_inputs(spark, store):
    assert get_built_outputs(FeatureStore(spark, {}, store.out_dir, SETTINGS)) == set()


def test_rebuilds_only_partially_written_output(spark, store, tables, out_dir):
    (out_dir / "diagnoses.parquet" / "_SUCCESS").unlink()
    (out_dir / "diagnoses.parquet" / "part-9.parquet").write_text("PAR1")
    resumed_store = FeatureStore(spark, tables, out_dir, SETTINGS)
    assert get_built_outputs(resumed_store) == {"diagnoses"}
    assert_rows_equal(resumed_store.diagnoses(), store.diagnoses())


def test_setting_change_rebuilds_dependent_outputs(spark, tables, out_dir):
    strict_store = FeatureStore(
        spark, tables, out_dir, Settings(lab_panel=TWO_TEST_PANEL, min_coverage_pct=100)
    )
    assert get_built_outputs(strict_store) == {"feature_map", "icu"}
    assert strict_store.icu().columns == [
        "hadm_id",
        "Heart Rate_mean",
        "Heart Rate_min",
        "Heart Rate_max",
    ]


def test_edited_feature_map_is_preserved_and_applied(spark, tables, tmp_path):
    map_path = tmp_path / "feature_map.csv"
    for name, force in [("Cells", True), ("Leukocytes", False)]:
        map_path.write_text(f"feature_name,itemid\n{name},3\n,1\n")
        store = FeatureStore(spark, tables, tmp_path, force=force)
        assert_rows_equal(unpivot_icu_block(store.icu()), [(100, name, 7.0, 7.0, 7.0)])
        assert not store.outputs["feature_map"].built
    map_path.write_text("itemid,feature_name\n3,a\n3,b\n")
    with pytest.raises(ValueError, match="itemid 3 more than once"):
        FeatureStore(spark, tables, tmp_path).icu()


def test_cli_runs_single_stage(raw_dir, store, capsys):
    cli.main(
        [
            "run",
            str(raw_dir),
            store.out_dir,
            "--lookups",
            str(raw_dir),
            "--stage",
            "icu",
        ]
    )
    assert capsys.readouterr().out.count("reused") == 2


def test_cli_accepts_custom_paths_null_tokens_crosswalks_and_lab_panel(
    spark, raw_dir, tmp_path
):
    files = {
        "labevents": "valuenum,itemid,hadm_id|3,7,100|5,7,100|null,7,100|9,7,null|1,50971,101",
        "icd10_to_icd9": "icd9,icd10|0389,A419|#N/A,I10|4019,I10",
        "icd9_to_ccs": "icd9,ccs|0389,02|389,5|4019,#N/A",
    }
    options = [
        "--stage",
        "matrix",
        "--null",
        "null",
        "--null",
        "#N/A",
        "--lab",
        "7=Lactate",
    ]
    for name, content in files.items():
        (tmp_path / f"{name}.txt").write_text(content.replace("|", "\n"))
        options += ["--input", f"{name}={tmp_path / name}.txt"]
    cli.main(
        [
            "run",
            str(raw_dir),
            str(tmp_path / "out"),
            *options,
            "--save",
            str(tmp_path / "matrix"),
        ]
    )
    matrix = spark.read.parquet(str(tmp_path / "matrix")).selectExpr(
        "hadm_id", "slice(features, 1, 4)"
    )
    assert_rows_equal(
        matrix,
        [
            (100, [4.0, 2**0.5, 1.0, 100.0]),
            (101, [-1.0] * 3 + [70.0]),
            (102, [-1.0] * 4),
        ],
    )
    assert spark.read.parquet(str(tmp_path / "out/diagnoses.parquet")).columns == [
        "hadm_id",
        "CCS_02",
    ]

    (tmp_path / "twice.txt").write_text("icd9,ccs\n0389,1\n0389,2")
    with pytest.raises(ValueError, match="icd9 '0389' more than once"):
        cli.main(
            [
                "run",
                str(raw_dir),
                str(tmp_path / "out"),
                *options,
                "--input",
                f"icd9_to_ccs={tmp_path}/twice.txt",
            ]
        )


def test_row_attrition_counts_each_raw_row_once(store):
    attrition = compute_row_attrition(
        store.tables, store.feature_map(), TWO_TEST_PANEL
    ).drop("share")
    expected = {
        "admissions": {"used": 3, "no_key": 2},
        "labevents": {"used": 5, "no_key": 1, "no_number": 1, "not_selected": 1},
        "diagnoses_icd": {"used": 4, "unmapped": 1},
        "chartevents": {"used": 6, "no_number": 1, "no_admission": 1},
    }
    assert_rows_equal(
        attrition,
        [
            (name, *count)
            for name, counts in expected.items()
            for count in counts.items()
        ],
    )


def test_drift_is_max_distribution_distance_between_periods(store):
    cohort, blocks = store.cohort_and_blocks()
    drift = compute_feature_drift(
        cohort.filter("hadm_id != 101"), cohort.filter("hadm_id = 101"), blocks
    )
    expected = [
        (1, "Potassium_mean", 2, 1, 0.5, 0.0, 1.0),
        (8, "WBC_mean_y", 2, 1, 0.5, 1.0, 0.5),
    ]
    assert_rows_equal(drift.filter("position in (1, 8)"), expected)
    empty_baseline_drift = compute_feature_drift(
        cohort.limit(0), cohort, blocks
    ).filter("position = 1")
    assert_rows_equal(
        empty_baseline_drift, [(1, "Potassium_mean", 0, 3, None, 1 / 3, None)]
    )


def test_cli_lists_and_runs_jobs(spark, awkward_folder, tmp_path, capsys):
    cli.main(["list"])
    assert "item_coverage" in capsys.readouterr().out
    cli.main(
        [
            "job",
            "item_coverage",
            awkward_folder,
            "--min-coverage-pct",
            "50",
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "result"))
        .filter("selected")
        .select("itemid"),
        [(1,)],
    )
