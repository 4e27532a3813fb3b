"""ICU feature block: mean, minimum and maximum per stay and feature, averaged over each admission's stays.

``chartevents`` is by far the largest input, so it is pre-aggregated by stay and item before any join.
The data stays in long format until the final pivot.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct

from wardlens.operators.aggregates import (
    average_by_parent,
    rollup_aggregates,
    sums_to_means,
    total_aggregates,
    filter_valid_readings,
)
from wardlens.operators.joins import skew_join, lookup_join, semi_join
from wardlens.operators.reshape import (
    collect_distinct_values,
    pivot_stats,
    unpivot_stats,
)
from wardlens.operators.rows import drop_nulls
from wardlens.runtime.scratch import materialize

ICU_STATISTICS = ("mean", "min", "max")
STAY_FEATURE_KEYS = ["stay_id", "feature_name"]
ADMISSION_FEATURE_KEYS = ["hadm_id", "feature_name"]


def with_feature_name(df: DataFrame, feature_map: DataFrame) -> DataFrame:
    """Add ``feature_name`` from the feature map, dropping rows for unmapped items."""
    return lookup_join(
        df, drop_nulls(feature_map, ["feature_name"]), "itemid", "feature_name", "inner"
    )


def get_mapped_readings(chartevents: DataFrame, feature_map: DataFrame) -> DataFrame:
    """Return numeric readings for mapped items with their ``feature_name``. Supports streaming DataFrames."""
    return with_feature_name(
        filter_valid_readings(chartevents, [], "valuenum"), feature_map
    )


def compute_stay_item_totals(chartevents: DataFrame) -> DataFrame:
    """Aggregate readings by stay and item. Text-only items are retained because they count toward coverage."""
    return (
        drop_nulls(chartevents, ["stay_id", "itemid"])
        .groupBy("stay_id", "itemid")
        .agg(*total_aggregates("valuenum"))
    )


def compute_stay_feature_totals(
    item_totals: DataFrame, feature_map: DataFrame
) -> DataFrame:
    """Roll up ``compute_stay_item_totals`` output by stay and feature, with the item count as ``n_items``."""
    mapped_totals = with_feature_name(item_totals.filter("n_readings > 0"), feature_map)
    # Each stay has at most one row per item here, and the join to admissions can reuse this partitioning.
    return (
        mapped_totals.repartition("stay_id")
        .groupBy(STAY_FEATURE_KEYS)
        .agg(count("*").alias("n_items"), *rollup_aggregates())
    )


def build_stay_admission_bridge(icustays: DataFrame) -> DataFrame:
    """Build a bridge table of distinct (``stay_id``, ``hadm_id``) pairs, with each pair's row count as ``weight``."""
    return (
        drop_nulls(icustays, ["stay_id", "hadm_id"])
        .groupBy("stay_id", "hadm_id")
        .agg(count("*").alias("weight"))
    )


def average_over_stays(joined_totals: DataFrame) -> DataFrame:
    """Average the per-stay mean, minimum and maximum by admission and feature, without weighting by reading count."""
    stay_stats = sums_to_means(joined_totals).select(
        *ADMISSION_FEATURE_KEYS, "weight", "mean_value", "min_value", "max_value"
    )
    return average_by_parent(stay_stats, ADMISSION_FEATURE_KEYS, "weight")


def compute_admission_stats(stay_totals: DataFrame, icustays: DataFrame) -> DataFrame:
    """Compute ICU features in long format, excluding stays with no admission in ``icustays``."""
    return average_over_stays(
        skew_join(
            build_stay_admission_bridge(icustays), stay_totals, "stay_id", "inner"
        )
    )


def recompute_admission_stats(
    get_stay_totals: Callable[[DataFrame], DataFrame],
    changed_stays: DataFrame,
    icustays: DataFrame,
) -> DataFrame:
    """Recompute statistics for admissions affected by ``changed_stays``, looking up totals with ``get_stay_totals``."""
    affected_stays = semi_join(
        icustays, semi_join(icustays, changed_stays, "stay_id"), "hadm_id"
    )
    return compute_admission_stats(get_stay_totals(affected_stays), affected_stays)


def build_icu_block(
    item_totals: DataFrame, icustays: DataFrame, feature_map: DataFrame
) -> DataFrame:
    """Build the ICU feature block from materialized ``compute_stay_item_totals`` output."""
    stay_totals = compute_stay_feature_totals(item_totals, feature_map)
    feature_names = collect_distinct_values(
        with_feature_name(item_totals.filter("n_readings > 0"), feature_map),
        "feature_name",
    )
    return pivot_stats(
        compute_admission_stats(stay_totals, icustays),
        "hadm_id",
        "feature_name",
        ICU_STATISTICS,
        feature_names,
    )


def build_icu_features(
    chartevents: DataFrame, icustays: DataFrame, feature_map: DataFrame
) -> DataFrame:
    """Build ``<feature>_mean``, ``_min`` and ``_max`` columns per admission with readings. Missing values are null."""
    return build_icu_block(
        materialize(compute_stay_item_totals(chartevents)), icustays, feature_map
    )


def unpivot_icu_block(block: DataFrame) -> DataFrame:
    """Unpivot the ICU block to one row per admission and feature, omitting pairs with no values."""
    return unpivot_stats(block, "hadm_id", "feature_name", ICU_STATISTICS)


def summarize_features(feature_map: DataFrame, block: DataFrame) -> DataFrame:
    """Return item, cluster and admission counts and average statistics for each feature."""
    item_counts = feature_map.groupBy("feature_name").agg(
        count("*").alias("n_items"), count_distinct("cluster").alias("n_clusters")
    )
    avg_exprs = [
        avg(f"{statistic}_value").alias(f"avg_{statistic}")
        for statistic in ICU_STATISTICS
    ]
    feature_stats = (
        unpivot_icu_block(block)
        .groupBy("feature_name")
        .agg(count("*").alias("n_admissions"), *avg_exprs)
    )
    return item_counts.join(feature_stats, "feature_name", "left").fillna(
        0, ["n_admissions"]
    )


def compare_feature_maps(
    old_map: DataFrame, new_map: DataFrame, new_block: DataFrame
) -> DataFrame:
    """Return the old and new feature names for each item in ``old_map``, with the new feature's admission count."""
    admission_counts = (
        unpivot_icu_block(new_block)
        .groupBy("feature_name")
        .agg(count("*").alias("n_admissions"))
    )
    new_map_counts = lookup_join(
        new_map, admission_counts, "feature_name", "n_admissions"
    )
    return (
        old_map.selectExpr("itemid", "feature_name as old_feature_name")
        .join(
            new_map_counts.selectExpr(
                "itemid", "feature_name as new_feature_name", "n_admissions"
            ),
            "itemid",
            "left",
        )
        .fillna(0, ["n_admissions"])
    )


def find_unit_conflicts(chartevents: DataFrame, feature_map: DataFrame) -> DataFrame:
    """Find features with mixed units and report each unit's item count, reading count, share of readings and mean."""
    grouped_readings = filter_valid_readings(
        chartevents, ["itemid", "valueuom"], "valuenum"
    ).groupBy("itemid", "valueuom")
    unit_totals = materialize(
        with_feature_name(
            grouped_readings.agg(*total_aggregates("valuenum")), feature_map
        )
        .groupBy("feature_name", "valueuom")
        .agg(count("*").alias("n_items"), *rollup_aggregates())
    )
    mixed_unit_features = (
        unit_totals.groupBy("feature_name")
        .agg(count("*").alias("n_units"), F.sum("n_readings").alias("all_readings"))
        .filter("n_units > 1")
    )
    return skew_join(
        sums_to_means(unit_totals), mixed_unit_features, "feature_name", "inner"
    ).selectExpr(
        "feature_name",
        "valueuom",
        "n_items",
        "n_readings",
        "n_readings / all_readings as share",
        "mean_value",
    )
