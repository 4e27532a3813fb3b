"""Jobs that profile ICU chart events."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.plans import charts
from wardlens.settings import DEFAULTS, Settings
from wardlens.sources.tables import ParquetTables

COVERAGE_THRESHOLDS = (0.1, 0.5, 1, 2, 5, 10, 25)


def item_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the exact count and percentage of stays per charted item, flagging items that meet the threshold."""
    tables = ParquetTables(spark, data_dir)
    return charts.item_coverage(
        tables["chartevents"], tables["icustays"], settings.min_coverage_pct
    )


def approx_item_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate ``item_coverage`` with about 2% error and a shuffle size independent of the number of stays."""
    tables = ParquetTables(spark, data_dir)
    coverage = charts.item_coverage(
        tables["chartevents"], tables["icustays"], settings.min_coverage_pct, 0.02
    )
    return coverage.withColumnsRenamed(
        {"n_stays": "n_stays_estimate", "pct": "pct_estimate"}
    )


def coverage_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items and numeric readings retained at each of ``COVERAGE_THRESHOLDS``."""
    tables = ParquetTables(spark, data_dir)
    return charts.sweep_coverage_thresholds(
        tables["chartevents"], tables["icustays"], COVERAGE_THRESHOLDS
    )


def approx_item_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles per item to expose outliers that distort its features."""
    return charts.compute_item_quantiles(ParquetTables(spark, data_dir)["chartevents"])
