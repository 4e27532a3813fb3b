import pytest

from tests.support import assert_rows_equal
from wardlens.plans.icu import build_icu_features
from wardlens.plans.incremental import IncrementalIcuBlock, IncrementalLabBlock
from wardlens.plans.labs import build_lab_features

LABS_SCHEMA = "hadm_id bigint, itemid bigint, valuenum double"
CHARTS_SCHEMA = "stay_id bigint, itemid bigint, valuenum double"
PANEL = {1: "Potassium", 2: "WBC"}


def test_lab_files_are_merged_exactly_once_after_interrupted_load(
    spark, table, tmp_path
):
    initial_rows = [(10, 1, 3.0), (10, 1, 4.0), (11, 2, 0.0), (13, 1, 5.0)]
    files = {
        "a.csv": [(10, 1, 8.0), (10, 1, 8.0), (12, 2, 1.0)],
        "b.csv": [(11, 2, 6.0), (12, 1, 2.0), (14, 9, 1.0)],
    }

    def make_batch(*names: str):
        records = [
            (name, row)
            for name in names
            for row in [("hadm_id", "itemid", "valuenum"), *files[name]]
        ]
        lines = [
            (line_id, name, ",".join(map(str, row)))
            for line_id, (name, row) in enumerate(records)
        ]
        return table("line_id bigint, file_name string, line string", *lines)

    block = IncrementalLabBlock(spark, tmp_path, PANEL)
    block.start(table(LABS_SCHEMA, *initial_rows))
    assert block.merge_files(make_batch("a.csv"))
    (tmp_path / "loaded_files" / "revision=1" / "_SUCCESS").unlink()
    assert_rows_equal(
        block.read(), build_lab_features(table(LABS_SCHEMA, *initial_rows), PANEL)
    )

    assert block.merge_files(make_batch("b.csv"))
    assert block.merge_files(make_batch("a.csv", "b.csv"))
    assert not block.merge_files(make_batch("a.csv"))
    rebuilt_df = build_lab_features(
        table(LABS_SCHEMA, *initial_rows, *files["a.csv"], *files["b.csv"]), PANEL
    )
    assert block.read().dtypes == rebuilt_df.dtypes
    assert_rows_equal(block.read(), rebuilt_df)
    assert_rows_equal(block.loaded_files(), [("a.csv",), ("b.csv",)])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "block" / "revision=2")).select("hadm_id"),
        [(10,), (12,)],
    )


def test_merging_late_chart_readings_matches_full_rebuild(spark, table, tmp_path):
    icustays_df = table(
        "stay_id bigint, hadm_id bigint", (1, 10), (1, 10), (2, 10), (3, 11), (4, 12)
    )
    feature_map_df = table(
        "itemid bigint, feature_name string", (1, "pH"), (2, "PH"), (3, "Never charted")
    )
    on_time_rows = [(1, 1, 7.0), (3, 1, 7.2)]
    late_rows = [(2, 1, 7.6), (1, 1, 7.4), (4, 2, 1.0), (None, 3, 1.0)]
    block = IncrementalIcuBlock(spark, tmp_path, icustays_df, feature_map_df)
    assert block.merge("on time", table(CHARTS_SCHEMA, *on_time_rows))
    assert block.merge("late", table(CHARTS_SCHEMA, *late_rows))
    assert not block.merge("late", table(CHARTS_SCHEMA, *late_rows))

    rebuilt_df = build_icu_features(
        table(CHARTS_SCHEMA, *on_time_rows, *late_rows), icustays_df, feature_map_df
    )
    assert block.read().dtypes == rebuilt_df.dtypes
    assert_rows_equal(block.read(), rebuilt_df)
    changes_df = block.changes("late").select("hadm_id", "feature_name", "change")
    assert_rows_equal(
        changes_df, [(10, "pH", "updated"), (11, "pH", "kept"), (12, "PH", "inserted")]
    )
    with pytest.raises(ValueError, match="no load named"):
        block.changes("unknown")
