import re
from functools import partial
from types import SimpleNamespace

import pytest

from tests.support import assert_rows_equal, get_physical_plan
from wardlens.runtime.files import FileSystems
from wardlens.runtime.scratch import (
    scratch_scope,
    ensure_checkpoint_folder,
    materialize,
)
from wardlens.runtime.session import run_concurrently
from wardlens.sources.buckets import RepeatedLookup
from wardlens.sources.outputs import materialize_once
from wardlens.sources.revisions import AppendedTable, RevisedTable


@pytest.mark.parametrize("csv_types", [None, {"n": "int"}])
def test_materialize_once_rebuilds_only_when_needed(spark, table, tmp_path, csv_types):
    path = tmp_path / "output"

    def materialize_output(value: int, **options) -> tuple:
        output = materialize_once(
            spark,
            path,
            lambda: table("n int", (value,)),
            csv_types=csv_types,
            **options
        )
        return [row.n for row in output.table.collect()], output.built

    assert materialize_output(1) == ([1], True)
    assert materialize_output(2) == ([1], False)
    assert materialize_output(3, force=True) == ([3], True)
    assert materialize_output(4, settings={"cut": 5}) == ([4], True)
    assert materialize_output(5, settings={"cut": 5}) == ([4], False)
    (path / "_SUCCESS").unlink()
    assert materialize_output(6, settings={"cut": 5}) == ([6], True)


@pytest.mark.parametrize("editable", [False, True])
def test_build_interrupted_before_writing_settings_is_not_reused(
    spark, table, tmp_path, monkeypatch, editable
):
    def materialize_output(value: int) -> list:
        build = partial(table, "n int", (value,))
        return materialize_once(
            spark, tmp_path / "output", build, settings=value, editable=editable
        ).table.collect()

    def fail_on_settings_write(fs: FileSystems, path: str, text: str) -> None:
        if path.endswith("_settings.json"):
            raise InterruptedError
        original_write_note(fs, path, text)

    original_write_note = FileSystems.write_note
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystems, "write_note", fail_on_settings_write)
        materialize_output(5)
    assert (tmp_path / "output" / "_SUCCESS").exists()
    assert_rows_equal(materialize_output(1), [(1,)])


def test_truncated_file_at_output_path_is_neither_reused_nor_deleted(
    spark, table, tmp_path
):
    (tmp_path / "output").write_text("PAR1")
    for force in (False, True):
        with pytest.raises(FileExistsError, match="plain file"):
            materialize_once(
                spark, tmp_path / "output", lambda: table("n int", (1,)), force=force
            )
    assert (tmp_path / "output").read_text() == "PAR1"


def get_scanned_buckets(df) -> list[str]:
    return re.findall(
        r"PartitionFilters: .*key_bucket#\d+ = (\d+)", get_physical_plan(df)
    )


def test_single_key_lookup_scans_one_bucket_per_revision(spark, table, tmp_path):
    batches = [
        {},
        dict.fromkeys(range(50), "old"),
        {7: "new", 8: "new"},
        {},
        {9: "newer"},
        {7: "newest"},
    ]
    for revision, upserts in enumerate(batches):
        revised_table = RevisedTable(
            spark, tmp_path, ["key"], merge_every=2, buckets=8 + revision
        )
        revised_table.write(revision, table("key int, value string", *upserts.items()))
    assert (
        revised_table.read().count() == 50
        and len(list(tmp_path.glob("revision=4/key_bucket=*"))) == 8
    )
    for revision, expected in [
        (0, []),
        (1, [(7, "old")]),
        (3, [(7, "new")]),
        (5, [(7, "newest")]),
    ]:
        matched_df = revised_table.rows_for(table("key bigint", (7,)), revision)
        plan = get_physical_plan(matched_df)
        buckets = get_scanned_buckets(matched_df)
        assert_rows_equal(matched_df, expected)
    assert len(set(buckets)) == 1 and len(buckets) == plan.count("PartitionFilters")


def test_repeated_lookup_prunes_to_one_bucket_after_first_call(spark, table):
    lookup = RepeatedLookup(materialize(spark.range(1000)), "id", bucket_bytes=1000)
    for expected_buckets in (0, 1, 1):
        with scratch_scope(spark):
            matched_df = lookup.rows_for(table("id int", (5,)))
            assert len(get_scanned_buckets(matched_df)) == expected_buckets
            assert_rows_equal(matched_df, [(5,)])


def test_revised_table_returns_latest_row_per_key(spark, table, tmp_path):
    revised_table = RevisedTable(spark, tmp_path, ["key"], merge_every=2)
    snapshots = []
    for revision, upserts in enumerate(
        [{1: "a", 2: "b"}, {2: "c", 3: None}, {2: "d"}, {4: "e"}, {}, {1: None, 2: "f"}]
    ):
        revised_table.write(revision, table("key int, value string", *upserts.items()))
        snapshots.append((snapshots[-1] if snapshots else {}) | upserts)
    for revision, snapshot in enumerate(snapshots):
        assert_rows_equal(revised_table.read(revision), list(snapshot.items()))
    assert {file.split("/")[-2] for file in revised_table.read().inputFiles()} == {
        "revision=0",
        "revision=4",
        "revision=5",
    }


def test_uncommitted_revision_is_ignored_and_can_be_rewritten(spark, table, tmp_path):
    appended_table = AppendedTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        appended_table.read()
    for revision in range(2):
        appended_table.write(revision, table("n int", (revision,)))
    (tmp_path / "revision=1" / "_SUCCESS").unlink()
    assert_rows_equal(appended_table.read(), [(0,)])
    appended_table.write(1, table("n int", (1,)))
    assert_rows_equal(appended_table.read(), [(0,), (1,)])


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = materialize(spark.range(3)).inputFiles()
    assert outer_df.count() == 3 and not any(
        map(FileSystems(spark).exists, scoped_files)
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(5).count, spark.range(2).count]) == [
        5,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(5).count, lambda: 1 / 0])
