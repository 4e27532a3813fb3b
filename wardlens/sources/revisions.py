"""Versioned tables stored as one Parquet directory per numbered revision.

Only committed revisions are read, and rewriting a revision overwrites it, so retries are idempotent.
Revisions are numbered consecutively from 0, and a table supports only one writer at a time.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import StructType

from wardlens.operators.joins import semi_join
from wardlens.runtime.files import SUCCESS_MARKER, FileSystems, join_path
from wardlens.sources.buckets import (
    BUCKET_COLUMN,
    repartition_by_bucket,
    bucket_pruning_filter,
)
from wardlens.sources.formats import sink_parquet

_LAYOUT_FILE = "_layout.json"


class AppendedTable:
    """An append-only table that is the union of all its revisions."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = str(path)
        self._schema = None

    def latest(self) -> int:
        """Return the latest committed revision number, or -1 if there is none."""
        markers = FileSystems(self._spark).matching(
            join_path(self._folder("*"), SUCCESS_MARKER)
        )
        return max(
            (int(marker.split("/")[-2].partition("=")[2]) for marker in markers),
            default=-1,
        )

    def write(self, revision: int, df: DataFrame) -> None:
        """Write ``df`` as the given revision."""
        sink_parquet(df, self._folder(revision))

    def read(self, revision: int | None = None) -> DataFrame:
        """Read the table as of ``revision``, which defaults to the latest."""
        revision = self.latest() if revision is None else revision
        if revision < 0:
            raise FileNotFoundError(f"Nothing has been stored in {self._path} yet")
        return self._as_of(revision)

    def _as_of(self, revision: int) -> DataFrame:
        return self._scan(range(revision + 1)).drop("revision")

    def _scan(self, revisions: Sequence[int]) -> DataFrame:
        revision_dirs = [self._folder(revision) for revision in revisions]
        self._schema = self._schema or self._spark.read.parquet(revision_dirs[0]).schema
        return (
            self._spark.read.schema(self._schema)
            .option("basePath", self._path)
            .parquet(*revision_dirs)
        )

    def _folder(self, revision: int | str) -> str:
        return join_path(self._path, f"revision={revision}")


class RevisedTable(AppendedTable):
    """A merge-on-read table that returns the latest row for each key.

    Revision 0 is the base and is never rewritten; later revisions are deltas holding only changed rows.
    To limit how many directories a read must merge, by default every 8th revision compacts the previous 7,
    every 64th the previous 63, and so on. Files are sorted by key to enable data skipping.

    Args:
        buckets: partition each revision into this many buckets by the first key column, so ``rows_for``
            can prune them. An existing table keeps the bucket count it was created with.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        merge_every: int = 8,
        buckets: int = 0,
    ):
        super().__init__(spark, path)
        self._keys = list(keys)
        self._merge_every = merge_every
        self._buckets = buckets
        if self.latest() >= 0:
            self._load_layout()

    def write(self, revision: int, df: DataFrame) -> None:
        """Upsert the new and changed rows in ``df``. Keys must be unique and non-null."""
        if revisions_to_compact := self._covering(
            revision - self._span(revision), revision - 1
        ):
            df = df.unionByName(
                self._untouched(self._newest(revisions_to_compact), df).drop(
                    BUCKET_COLUMN
                )
            )
        if not self._buckets:
            super().write(revision, df.sortWithinPartitions(self._keys))
            return
        df = repartition_by_bucket(
            df, self._keys[0], self._buckets
        ).sortWithinPartitions(BUCKET_COLUMN, *self._keys)
        if revision == 0:
            # Save the schema: an empty revision writes no buckets, leaving no files to infer it from.
            layout = {
                "buckets": self._buckets,
                "schema": df.withColumn("revision", lit(0)).schema.jsonValue(),
            }
            FileSystems(self._spark).write_note(
                join_path(self._path, _LAYOUT_FILE), json.dumps(layout)
            )
            self._load_layout()
        sink_parquet(df, self._folder(revision), BUCKET_COLUMN)

    def rows_for(self, keys_df: DataFrame, revision: int) -> DataFrame:
        """Return the rows as of ``revision`` matching ``keys_df`` on the first key column, pruning other buckets."""
        bucket_filter = (
            bucket_pruning_filter(keys_df, self._keys[0], self._buckets)
            if self._buckets
            else "true"
        )
        return semi_join(self._as_of(revision, bucket_filter), keys_df, self._keys[0])

    def _load_layout(self) -> None:
        layout = json.loads(
            FileSystems(self._spark).read_note(join_path(self._path, _LAYOUT_FILE))
            or "{}"
        )
        self._buckets = layout.get("buckets", 0)
        self._schema = StructType.fromJson(layout["schema"]) if layout else None

    def _as_of(self, revision: int, predicate: Column | str = "true") -> DataFrame:
        df = self._scan([0]).filter(predicate).drop("revision")
        if delta_revisions := self._covering(0, revision):
            unchanged_df = self._untouched(
                df, self._scan(delta_revisions).filter(predicate)
            )
            df = self._newest(delta_revisions, predicate).unionByName(unchanged_df)
        return df.drop(BUCKET_COLUMN)

    def _span(self, revision: int) -> int:
        """Return the number of revisions compacted into ``revision``, including itself."""
        span = 1
        while revision > 0 and revision % (span * self._merge_every) == 0:
            span *= self._merge_every
        return span

    def _covering(self, start: int, end: int) -> list[int]:
        """Return the fewest revisions covering all changes from ``start`` (exclusive) to ``end`` (inclusive)."""
        return (
            [end, *self._covering(start, end - self._span(end))] if end > start else []
        )

    def _newest(
        self, revisions: Sequence[int], predicate: Column | str = "true"
    ) -> DataFrame:
        df = self._scan(revisions).filter(predicate)
        if len(revisions) > 1:
            recency_rank = row_number().over(
                Window.partitionBy(self._keys).orderBy(desc("revision"))
            )
            df = df.withColumn("_age", recency_rank).filter("_age = 1")
        return df.drop("_age", "revision")

    def _untouched(self, df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return df.join(updates_df.select(self._keys), self._keys, "left_anti")
