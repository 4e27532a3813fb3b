"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from tests.support import get_data_dir, get_physical_plan
from wardlens.jobs import charts, cohort, diagnoses, ingest, labs, matrix
from wardlens.plans.icu import compute_stay_item_totals
from wardlens.plans.labs import build_lab_features
from wardlens.plans.store import FeatureStore
from wardlens.sources.tables import ParquetTables


@pytest.fixture(scope="module")
def folder() -> str:
    return get_data_dir("sf0.001")


def count_operators(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}", plan, re.MULTILINE))


def test_lab_features_prune_columns_push_down_filters_and_avoid_python_udfs(
    spark, folder
):
    plan = get_physical_plan(
        build_lab_features(ParquetTables(spark, folder)["labevents"])
    )
    assert "ReadSchema: struct<hadm_id:bigint,itemid:bigint,valuenum:double>" in plan
    assert re.search(
        r"PushedFilters: .*LessThan\(valuenum,Infinity\).*In\(itemid", plan
    )
    assert count_operators("Exchange", plan) == 2 and "Python" not in plan


def test_chart_readings_are_partially_aggregated_before_single_shuffle(spark, folder):
    plan = get_physical_plan(
        compute_stay_item_totals(ParquetTables(spark, folder)["chartevents"])
    )
    assert "ReadSchema: struct<stay_id:bigint,itemid:bigint,valuenum:double>" in plan
    assert count_operators("Exchange", plan) == 1 and "partial_sum" in plan


def test_icu_stage_loads_chartevents_once(spark, folder):
    loaded_tables = []

    class SpyTables(ParquetTables):
        def __getitem__(self, name):
            loaded_tables.append(name)
            return super().__getitem__(name)

    FeatureStore(spark, SpyTables(spark, folder)).run_icu_stage()
    assert loaded_tables.count("chartevents") == 1


@pytest.mark.parametrize("job", [diagnoses.crosswalk_codes, labs.panel_readings])
def test_row_level_jobs_do_not_shuffle(spark, folder, job):
    assert count_operators("Exchange", get_physical_plan(job(spark, folder))) == 0


def test_raw_csv_lines_are_parsed_once_and_never_shuffled(spark, folder):
    plan = get_physical_plan(ingest.read_lab_csv(spark, folder))
    assert not any(
        "line#" in columns for columns in re.findall(r"\) Exchange\nInput (.*)", plan)
    )
    assert plan.count("regexp_extract_all") == 2


@pytest.mark.parametrize(
    "job",
    [charts.item_coverage, diagnoses.category_mortality, diagnoses.category_pairs],
)
def test_global_totals_are_added_without_cross_join(spark, folder, job):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin", get_physical_plan(job(spark, folder))
    )


@pytest.mark.parametrize("job", [cohort.stratified_split, labs.lab_test_roc_curve])
def test_sorted_rows_are_not_reshuffled(spark, folder, job):
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput (.*)", get_physical_plan(job(spark, folder))
    )
    assert not any(
        re.search("hadm_id#|threshold#", columns) for columns in shuffle_inputs
    )


def test_dataset_summary_has_no_joins(spark, folder):
    assert "Join" not in get_physical_plan(matrix.dataset_summary(spark, folder))
