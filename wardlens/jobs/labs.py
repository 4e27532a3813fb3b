"""Jobs that compute features and metrics from lab readings."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators.aggregates import group_mean_std
from wardlens.operators.metrics import approx_roc_auc, roc_auc, roc_curve
from wardlens.plans import first_day, labs
from wardlens.plans.store import FeatureStore
from wardlens.settings import DEFAULTS, Settings
from wardlens.sources.tables import ParquetTables


def lab_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save the lab feature block and return it with snake_case column names such as ``anion_gap_mean``."""
    block = FeatureStore.over_parquet(spark, data_dir, out_dir, settings).labs()
    return block.toDF(*[name.lower().replace(" ", "_") for name in block.columns])


def panel_readings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return valid lab panel readings with their test names."""
    readings = labs.get_panel_readings(
        ParquetTables(spark, data_dir)["labevents"], settings.lab_panel
    )
    return readings.select("hadm_id", "itemid", "test_name", "valuenum")


def lab_item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean and sample standard deviation per admission and test, in long format without imputation."""
    return group_mean_std(
        ParquetTables(spark, data_dir)["labevents"], "hadm_id", "itemid", "valuenum"
    )


def top_lab_items(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the 20 most frequent lab tests, to select a panel or review the configured one."""
    return labs.find_most_frequent_tests(
        ParquetTables(spark, data_dir)["labevents"], 20, settings.lab_panel
    )


def first_day_lab_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute lab panel statistics over the first 24 hours of each admission."""
    tables = ParquetTables(spark, data_dir)
    return first_day.compute_first_day_lab_stats(
        tables["admissions"], tables["labevents"], settings.lab_panel
    )


def lab_test_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mortality ROC AUC of each test's peak reading, as a baseline for the models."""
    return roc_auc(
        _load_peak_readings(spark, data_dir), "label", "score", by=["itemid"]
    )


def lab_test_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each test's full ROC curve, for choosing an alert threshold."""
    return roc_curve(
        _load_peak_readings(spark, data_dir), "label", "score", by=["itemid"]
    )


def approx_lab_test_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``lab_test_auc`` to within 0.01 without sorting the scores."""
    return approx_roc_auc(
        _load_peak_readings(spark, data_dir), "label", "score", by=["itemid"]
    )


def _load_peak_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = ParquetTables(spark, data_dir)
    return labs.compute_peak_readings(tables["admissions"], tables["labevents"])
