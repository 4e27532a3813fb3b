"""Load hospital tables by name from a Parquet directory or raw CSV exports."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from wardlens.runtime.files import FileSystems, join_path
from wardlens.settings import DEFAULTS, Settings
from wardlens.sources.formats import scan_csv_typed, scan_parquet, sink_parquet
from wardlens.sources.schemas import COLUMN_TYPES, to_ddl


class Tables(Protocol):
    """Any object that looks up a table by name, such as a dict of DataFrames."""

    def __getitem__(self, name: str) -> DataFrame: ...


class ParquetTables:
    """Tables stored as ``<name>.parquet`` in a single directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = scan_parquet(self._spark, self._existing_path(name))
        return self._opened[name]

    def stream(self, name: str, max_batch_bytes: int | None = 64 * 2**30) -> DataFrame:
        """Stream the table's files with the declared schema, limiting micro-batches to ``max_batch_bytes``."""
        self._existing_path(name)
        reader = self._spark.readStream.schema(to_ddl(COLUMN_TYPES[name]))
        if max_batch_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        # The file stream source accepts a single file only if the path is a glob pattern.
        return reader.parquet(join_path(self._folder, f"{{{name}}}.parquet"))

    def _existing_path(self, name: str) -> str:
        path = join_path(self._folder, f"{name}.parquet")
        if not FileSystems(self._spark).exists(path):
            raise FileNotFoundError(f"Table {name} is absent: there is no {path}")
        return path


class CsvTables:
    """Tables read from raw CSV exports, using the paths and null tokens in ``settings``.

    Tables with no configured input file fall back to ``lookups``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lookups: Tables,
        settings: Settings = DEFAULTS,
    ):
        if not FileSystems(spark).exists(folder):
            raise FileNotFoundError(f"Input folder {folder} does not exist")
        if unknown_tables := set(settings.input_files) - set(COLUMN_TYPES):
            raise ValueError(
                f"There is no input table named {', '.join(sorted(unknown_tables))}"
            )
        self._spark = spark
        self._folder = folder
        self._lookups = lookups
        self._settings = settings
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._settings.input_files:
            return self._lookups[name]
        if name not in self._opened:
            path = self._settings.input_files[name]
            column_types = COLUMN_TYPES[name]
            path = (
                path
                if path.startswith("/") or ":/" in path
                else join_path(self._folder, path)
            )
            order_column = "line_no" if "line_no" in column_types else None
            self._opened[name] = scan_csv_typed(
                self._spark,
                path,
                column_types,
                self._settings.null_tokens,
                order_column,
            )
        return self._opened[name]

    def convert_to_parquet(self, name: str, path: str) -> DataFrame:
        """Parse a table once into typed Parquet at ``path``, overwriting any existing copy, and return it."""
        sink_parquet(self[name], path)
        return scan_parquet(self._spark, path)


def drop_generated_line_no(df: DataFrame) -> DataFrame:
    """Drop the synthetic ``line_no`` sort key that ``CsvTables`` adds when the source files lack that column."""
    return df.drop(
        *[
            name
            for name, dtype in df.dtypes
            if name == "line_no" and dtype.startswith("struct")
        ]
    )
