"""Incremental feature blocks that upsert only the admissions affected by each load.

Each block tracks its loads in a ledger that acts as a commit log. The ledger entry is written last and
commits the load: readers only see committed revisions, and a partial load is overwritten on retry.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from wardlens.operators.aggregates import (
    rollup_aggregates,
    merge_mean_std,
    total_aggregates,
)
from wardlens.operators.joins import skew_join, semi_join
from wardlens.operators.reshape import (
    align_columns,
    collect_distinct_values,
    pivot_stats,
    get_pivot_columns,
    unpivot_stats,
)
from wardlens.operators.rows import project_columns
from wardlens.plans import icu, labs
from wardlens.runtime.files import join_path
from wardlens.runtime.scratch import materialize
from wardlens.runtime.session import get_shuffle_partitions, create_small_dataframe
from wardlens.settings import LAB_PANEL
from wardlens.sources.deliveries import get_accepted_rows, parse_lines
from wardlens.sources.revisions import RevisedTable


class IncrementalLabBlock:
    """Lab feature block that stores a count with each mean so new readings can be merged incrementally."""

    _STATISTICS = (*labs.LAB_STATISTICS, "count")

    def __init__(self, spark: SparkSession, folder: str, panel: labs.Panel = LAB_PANEL):
        self._spark = spark
        self._panel = panel
        self._block = RevisedTable(spark, join_path(folder, "block"), ["hadm_id"])
        self._ledger = RevisedTable(
            spark, join_path(folder, "loaded_files"), ["file_name"]
        )

    def start(self, labevents: DataFrame) -> None:
        """Initialize the block from ``labevents`` unless a committed revision already exists."""
        if self._ledger.latest() < 0:
            self._commit(
                0,
                self._stats(labevents),
                create_small_dataframe(self._spark, [], "file_name string"),
            )

    def merge_files(self, lines: DataFrame) -> bool:
        """Merge a batch of complete lab files, skipping any already loaded. Return False if none are new."""
        revision = self._ledger.latest()
        new_files = materialize(
            lines.select("file_name")
            .distinct()
            .join(self.loaded_files(), "file_name", "left_anti")
        )
        if new_files.isEmpty():
            return False
        new_stats = materialize(
            self._stats(
                get_accepted_rows(parse_lines(semi_join(lines, new_files, "file_name")))
            )
        )
        affected_rows = semi_join(self._block.read(revision), new_stats, "hadm_id")
        existing_stats = unpivot_stats(
            affected_rows, "hadm_id", "test_name", self._STATISTICS
        ).filter("count_value > 0")
        merged_stats = merge_mean_std(
            existing_stats.withColumnRenamed("count_value", "n_readings"),
            new_stats,
            ["hadm_id", "test_name"],
        )
        self._commit(revision + 1, merged_stats, new_files)
        return True

    def loaded_files(self) -> DataFrame:
        """Return the ``file_name`` of every merged file."""
        return self._ledger.read()

    def read(self) -> DataFrame:
        """Return the latest committed block, equivalent to running ``build_lab_features`` on all loaded readings."""
        block = self._block.read(self._ledger.latest())
        count_columns = [
            column
            for (_, statistic), column in get_pivot_columns(block, "hadm_id").items()
            if statistic == "count"
        ]
        return project_columns(block, drop=count_columns)

    def _stats(self, readings: DataFrame) -> DataFrame:
        return labs.compute_panel_stats(labs.get_panel_readings(readings, self._panel))

    def _commit(self, revision: int, stats: DataFrame, files: DataFrame) -> None:
        stats_with_counts = stats.withColumn(
            "count_value", col("n_readings").cast("bigint")
        )
        self._block.write(
            revision,
            labs.build_lab_block(stats_with_counts, self._panel, self._STATISTICS),
        )
        self._ledger.write(revision, files)


class IncrementalIcuBlock:
    """ICU feature block for a fixed feature map, stored with the per-stay totals it is derived from."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        icustays: DataFrame,
        feature_map: DataFrame,
    ):
        self._spark = spark
        self._icustays = icustays
        self._feature_map = feature_map
        n_buckets = get_shuffle_partitions(spark)
        self._stays = RevisedTable(
            spark, join_path(folder, "stays"), icu.STAY_FEATURE_KEYS, buckets=n_buckets
        )
        self._block = RevisedTable(spark, join_path(folder, "block"), ["hadm_id"])
        self._ledger = RevisedTable(spark, join_path(folder, "loads"), ["load"])

    def merge(self, load_id: str, chartevents: DataFrame) -> bool:
        """Merge chart readings under ``load_id``. Return False if that load is already committed."""
        if self._revision_of(load_id) is not None:
            return False
        revision = self._ledger.latest() + 1
        readings = icu.get_mapped_readings(
            chartevents.dropna(subset="stay_id"), self._feature_map
        )
        totals = readings.groupBy(icu.STAY_FEATURE_KEYS).agg(
            *total_aggregates("valuenum")
        )
        if revision > 0:
            new_totals = materialize(totals)
            existing_totals = self._stays.rows_for(new_totals, revision - 1).join(
                new_totals, icu.STAY_FEATURE_KEYS, "left_semi"
            )
            totals = (
                new_totals.union(existing_totals.select(new_totals.columns))
                .groupBy(icu.STAY_FEATURE_KEYS)
                .agg(*rollup_aggregates())
            )
        self._stays.write(revision, totals.withColumn("changed_in", lit(revision)))

        get_stay_totals = partial(self._stays.rows_for, revision=revision)
        stats = icu.recompute_admission_stats(
            get_stay_totals, self._changed_in(revision), self._icustays
        )
        # Include all mapped features so the schema stays stable when a feature first appears in a later load.
        feature_names = collect_distinct_values(self._feature_map, "feature_name")
        self._block.write(
            revision,
            pivot_stats(
                stats, "hadm_id", "feature_name", icu.ICU_STATISTICS, feature_names
            ),
        )
        self._ledger.write(
            revision,
            create_small_dataframe(
                self._spark, [(load_id, revision)], "load string, number int"
            ),
        )
        return True

    def read(self) -> DataFrame:
        """Return the latest committed block, equivalent to running ``build_icu_features`` on all loaded readings."""
        revision = self._ledger.latest()
        feature_names = collect_distinct_values(
            self._stays.read(revision), "feature_name"
        )
        feature_columns = [
            f"{feature}_{statistic}"
            for statistic in icu.ICU_STATISTICS
            for feature in feature_names
        ]
        return align_columns(
            self._block.read(revision),
            ["hadm_id", *feature_columns],
            "cast(null as double)",
        )

    def changes(self, load_id: str) -> DataFrame:
        """Return the block as of ``load_id`` in long format, with ``change`` set to inserted, updated or kept."""
        revision = self._revision_of(load_id)
        if revision is None:
            raise ValueError(f"There has been no load named {load_id!r}")
        snapshot = icu.unpivot_icu_block(self._block.read(revision))
        if revision == 0:
            return snapshot.withColumn("change", lit("inserted"))
        join_keys = icu.ADMISSION_FEATURE_KEYS
        previous_keys = icu.unpivot_icu_block(self._block.read(revision - 1)).select(
            *join_keys, lit(True).alias("existed")
        )
        affected_keys = skew_join(
            icu.build_stay_admission_bridge(self._icustays),
            self._changed_in(revision),
            "stay_id",
            "inner",
        )
        affected_keys = affected_keys.select(
            *join_keys, lit(True).alias("touched")
        ).distinct()
        change_type = (
            when(col("existed").isNull(), "inserted")
            .when(col("touched"), "updated")
            .otherwise("kept")
        )
        flagged_df = snapshot.join(previous_keys, join_keys, "left").join(
            affected_keys, join_keys, "left"
        )
        return flagged_df.select(*snapshot.columns, change_type.alias("change"))

    def _changed_in(self, revision: int) -> DataFrame:
        return (
            self._stays.read(revision)
            .filter(col("changed_in") == revision)
            .select(icu.STAY_FEATURE_KEYS)
        )

    def _revision_of(self, load_id: str) -> int | None:
        entry = (
            self._ledger.read().filter(col("load") == load_id).first()
            if self._ledger.latest() >= 0
            else None
        )
        return None if entry is None else entry.number
