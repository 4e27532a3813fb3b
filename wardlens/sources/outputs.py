"""Materialized outputs that later runs can reuse."""

import json
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, substring_index, xxhash64

from wardlens.runtime.files import SUCCESS_MARKER, FileSystems, join_path
from wardlens.sources.formats import (
    scan_csv_typed,
    scan_parquet,
    sink_csv,
    sink_parquet,
)

_SETTINGS_FILE = "_settings.json"
_BEGUN, _DONE = "begun", "done"


class Output(NamedTuple):
    """A materialized table, and whether this call had to build it."""

    table: DataFrame
    built: bool


def materialize_once(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    *,
    csv_types: Mapping[str, str] | None = None,
    settings: Mapping | None = None,
    force: bool = False,
    editable: bool = False,
) -> Output:
    """Return the table at ``path``, calling ``build`` and writing its result only when needed.

    An existing table is reused if its last build completed with the same ``settings``. A sidecar state file
    marks the build as started before any data is written, so an interrupted write always triggers a rebuild.

    Args:
        csv_types: write as CSV and read back with these column types. The default format is Parquet.
        settings: JSON-serializable values that determine the result, other than the input tables.
        force: rebuild even a completed output directory. Required after the input tables change.
        editable: also reuse a manually supplied table. A regular file at ``path`` is never overwritten,
            and raises ``FileExistsError`` unless this is set.
    """
    fs = FileSystems(spark)
    settings_json = json.dumps(settings, sort_keys=True)
    if fs.is_file(path):
        if not editable:
            raise FileExistsError(
                f"{path} is a plain file and so no output of a run; move it away"
            )
        needs_build = False
    else:
        is_complete = fs.exists(join_path(path, SUCCESS_MARKER)) and fs.read_note(
            _state_file_path(path)
        ) in (None, _DONE)
        saved_settings = fs.read_note(join_path(path, _SETTINGS_FILE))
        needs_build = force or not (
            is_complete
            and (
                saved_settings == settings_json or (editable and saved_settings is None)
            )
        )
    if needs_build:
        df = build()
        sink = sink_parquet if csv_types is None else sink_csv
        fs.write_note(_state_file_path(path), _BEGUN)
        sink(df, path)
        fs.write_note(join_path(path, _SETTINGS_FILE), settings_json)
        fs.write_note(_state_file_path(path), _DONE)
    if csv_types is None:
        return Output(scan_parquet(spark, path), needs_build)
    return Output(scan_csv_typed(spark, path, csv_types, null_tokens=()), needs_build)


def _state_file_path(path: str) -> str:
    """Return the state file's path, which is outside the table directory because a rebuild clears that directory."""
    parent_dir, separator, name = str(path).rstrip("/").rpartition("/")
    return f"{parent_dir}{separator}_{name}.state"


def get_table_version(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes whenever the table at ``path`` is rewritten or edited.

    Only file metadata is hashed; no files are opened.
    """
    file_name = substring_index("path", "/", -1)
    files_df = spark.read.format("binaryFile").load(str(path))
    return str(
        files_df.agg(
            bit_xor(xxhash64(file_name, "length", "modificationTime"))
        ).first()[0]
    )
