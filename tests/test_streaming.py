"""Streaming tests: each stream gets its input in chunks, restarts per chunk and replays an already written batch."""

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import assert_equals_sql, assert_rows_equal, get_data_dir
from wardlens.jobs import (
    cohort_sql,
    diagnoses_sql,
    icu_sql,
    labs_sql,
    streams,
    streams_sql,
)
from wardlens.operators.joins import estimate_size_bytes
from wardlens.plans.store import FeatureStore
from wardlens.settings import Settings
from wardlens.sources.buckets import RepeatedLookup
from wardlens.sources.deliveries import stream_file_paths
from wardlens.sources.tables import ParquetTables
from wardlens.streaming.feeds import (
    live_icu_features,
    live_item_coverage,
    stream_lab_deliveries,
    live_lab_stats,
)

STREAMS = {
    streams.stream_cohort: ("admissions", cohort_sql.COHORT),
    streams.stream_lab_csv_files: ("lab_csv_lines", streams_sql.LAB_FILE_SUMMARY),
    streams.stream_lab_stats: ("labevents", labs_sql.PANEL_STATS),
    streams.stream_diagnosis_flags: (
        "diagnoses_icd",
        diagnoses_sql.ADMISSION_CATEGORIES,
    ),
    streams.stream_item_coverage: ("chartevents", streams_sql.COVERAGE_OF_SEEN_ITEMS),
    streams.stream_daily_chart_stats: ("chartevents", streams_sql.DAILY_CHART_STATS),
    streams.stream_icu_features: ("chartevents", icu_sql.ICU_FEATURES),
}


@pytest.fixture(scope="module")
def folder() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="module")
def out_dir(spark, folder, tmp_path_factory) -> Path:
    """Return an output directory prepopulated with features for the full dataset."""
    path = tmp_path_factory.mktemp("outputs")
    FeatureStore.over_parquet(spark, folder, path).cohort_and_blocks()
    return path


def run_in_micro_batches(
    spark,
    job,
    table_name: str,
    folder: str,
    landing_dir: Path,
    out_dir: Path,
    **options,
):
    for path in Path(folder).glob("*.parquet"):
        if path.stem != table_name:
            (landing_dir / path.name).symlink_to(path)
    (landing_dir / f"{table_name}.parquet").mkdir()
    rows = pq.read_table(Path(folder) / f"{table_name}.parquet")
    chunk_ids = np.random.default_rng(0).integers(3, size=len(rows))
    if "file_name" in rows.column_names:
        chunk_ids = np.unique(rows["file_name"], return_inverse=True)[1] % 3

    for chunk in range(3):
        pq.write_table(
            rows.filter(chunk_ids == chunk),
            landing_dir / f"{table_name}.parquet" / f"{chunk}.parquet",
        )
        previous_commits = set(out_dir.glob("*/progress/commits/*"))
        result = job(spark, landing_dir, out_dir, **options)
        if chunk == 1:
            for commit in set(out_dir.glob("*/progress/commits/*")) - previous_commits:
                commit.unlink()
    return result


@pytest.mark.parametrize("job", STREAMS)
def test_stream_matches_batch_result(spark, job, folder, out_dir, tmp_path):
    table_name, sql = STREAMS[job]
    assert_equals_sql(
        run_in_micro_batches(spark, job, table_name, folder, tmp_path, out_dir),
        sql,
        folder,
    )


def test_stream_scores_each_admission_once_and_matches_batch(
    spark, folder, out_dir, tmp_path
):
    job = streams.stream_risk_scores
    settings = Settings(trees=3)
    scores = run_in_micro_batches(
        spark, job, "admissions", folder, tmp_path, out_dir, settings=settings
    ).toArrow()
    labels_sql = (
        f"SELECT hadm_id, hospital_expire_flag AS label FROM ({cohort_sql.COHORT})"
    )
    assert_equals_sql(scores.select(["hadm_id", "label"]), labels_sql, folder)
    assert_rows_equal(
        scores.select(["hadm_id", "score"]), scores.select(["hadm_id", "batch_score"])
    )
    with pytest.raises(ValueError, match="made with other seed, trees"):
        job(spark, tmp_path, out_dir, Settings(trees=4, seed=1))


def test_state_store_defaults_to_rocksdb(spark, folder, tmp_path):
    streams.stream_lab_stats(spark, folder, tmp_path)
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "live_labs/progress/offsets/0").read_text()
    )
    assert list(tmp_path.glob("live_labs/progress/state/0/*/*.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_ingests_lab_files_from_landing_directory(spark, tmp_path):
    """Both files are synthetic; the second contains a malformed record."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, content in [
        ("a[1].csv", "hadm_id,itemid,valuenum\n1,2,3.5"),
        ("b.csv", "valuenum,itemid,hadm_id\n4,2"),
    ]:
        (landing_dir / name).write_text(content)
        summary = stream_lab_deliveries(
            stream_file_paths(spark, landing_dir), tmp_path / "stored"
        ).catch_up()
    assert_rows_equal(summary, [("a[1].csv", 1, 0, 1, 3.5), ("b.csv", 0, 1, 0, None)])


def test_backlog_is_processed_in_bounded_micro_batches(spark, folder, tmp_path):
    backlog = ParquetTables(spark, folder)["chartevents"].repartition(10)
    backlog.write.parquet(str(tmp_path / "chartevents.parquet"))
    chartevents = ParquetTables(spark, tmp_path).stream(
        "chartevents", max_batch_bytes=1
    )
    coverage = live_item_coverage(
        chartevents, ParquetTables(spark, folder)["icustays"], tmp_path / "live"
    ).catch_up()
    assert len(list(tmp_path.glob("live/table/revision=*"))) == 10
    assert_equals_sql(coverage, streams_sql.COVERAGE_OF_SEEN_ITEMS, folder)


def test_bucketed_lookup_finds_admission_stays_across_batches(
    spark, table, tmp_path, monkeypatch
):
    icustays = table(
        "stay_id bigint, hadm_id bigint",
        (1, 10),
        (1, 10),
        (2, 10),
        (3, 11),
        (4, None),
        (None, 11),
    )
    small_bucket_lookup = partial(
        RepeatedLookup, bucket_bytes=estimate_size_bytes(icustays) // 8
    )
    monkeypatch.setattr("wardlens.streaming.feeds.RepeatedLookup", small_bucket_lookup)
    for reading in [(1, 7, 3.0), (2, 7, 9.0), (3, 7, 1.0)]:
        batch = table(
            "stay_id bigint, itemid bigint, valuenum double", reading, (4, 7, 0.0)
        ).coalesce(1)
        batch.write.parquet(str(tmp_path / "chartevents.parquet"), mode="append")
    chartevents = ParquetTables(spark, tmp_path).stream(
        "chartevents", max_batch_bytes=1
    )
    feature_map = table("itemid bigint, feature_name string", (7, "pH"))
    features = live_icu_features(
        chartevents, icustays, feature_map, tmp_path / "live"
    ).catch_up()
    assert_rows_equal(features.select("hadm_id", "mean_value"), [(10, 5.0), (11, 1.0)])


def test_stream_runs_with_processing_time_trigger(spark, folder, tmp_path):
    live_table = live_lab_stats(
        ParquetTables(spark, folder).stream("labevents"), tmp_path
    )
    query = live_table.follow(every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert_equals_sql(live_table.read(), labs_sql.PANEL_STATS, folder)
    finally:
        query.stop()
