"""Jobs that build ICU features from chart events."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators.aggregates import sums_to_means
from wardlens.plans import first_day, icu
from wardlens.plans.store import FeatureStore
from wardlens.runtime.scratch import checkpoint_table
from wardlens.settings import DEFAULTS, Settings


def icu_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Persist the wide ICU feature block and return it unpivoted to one row per admission and feature."""
    return icu.unpivot_icu_block(
        FeatureStore.over_parquet(spark, data_dir, out_dir, settings).icu()
    )


def tagged_chart_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the numeric readings of the selected items with their mapped feature names."""
    store = FeatureStore.over_parquet(spark, data_dir, out_dir, settings)
    readings = icu.get_mapped_readings(store.tables["chartevents"], store.feature_map())
    return readings.select("stay_id", "charttime", "itemid", "feature_name", "valuenum")


def stay_feature_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the mean, minimum and maximum of each feature per ICU stay, for stay-level analysis."""
    store = FeatureStore.over_parquet(spark, data_dir, out_dir, settings)
    stats = sums_to_means(
        icu.compute_stay_feature_totals(
            store.item_totals, store.feature_map(via_totals=True)
        )
    )
    return stats.select(
        *icu.STAY_FEATURE_KEYS,
        "n_readings",
        "n_items",
        "mean_value",
        "min_value",
        "max_value"
    )


def feature_unit_conflicts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find features with mixed units, since merging semantically similar items does not convert units."""
    store = FeatureStore.over_parquet(spark, data_dir, out_dir, settings)
    return icu.find_unit_conflicts(store.tables["chartevents"], store.feature_map())


def first_day_icu_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute ICU features from only the first 24 hours of each admission, for early prediction."""
    store = FeatureStore.over_parquet(spark, data_dir, out_dir, settings)
    admissions, chartevents, icustays = (
        store.tables[name] for name in ("admissions", "chartevents", "icustays")
    )
    return first_day.compute_first_day_icu_stats(
        admissions, chartevents, icustays, store.feature_map()
    )


def rebuild_after_setting_change(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    new_min_coverage_pct: float = 5.0,
) -> DataFrame:
    """Overwrite the persisted feature map and ICU block using a new coverage threshold, and report the changes."""
    old_store = FeatureStore.over_parquet(spark, data_dir, out_dir, settings)
    old_map = checkpoint_table(old_store.run_icu_stage()[0])
    new_store = old_store.with_settings(
        replace(settings, min_coverage_pct=new_min_coverage_pct)
    )
    return icu.compare_feature_maps(old_map, *new_store.run_icu_stage())
