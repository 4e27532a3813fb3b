"""Data profiling of bedside readings per chart item."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    length,
    lit,
    percentile_approx,
    struct,
    to_date,
    try_divide,
    when,
)

from wardlens.functions.scalars import finite_or_null, holds, sum_or_zero
from wardlens.operators.aggregates import (
    count_distinct,
    count_entities_per_item,
    sums_to_means,
    total_aggregates,
    filter_valid_readings,
    with_coverage,
)

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def is_late_entry() -> Column:
    """Return true for readings entered more than 24 hours after they were observed."""
    return holds(col("storetime") > col("charttime") + expr("INTERVAL 24 HOURS"))


def item_coverage(
    chartevents: DataFrame,
    icustays: DataFrame,
    min_pct: float,
    rsd: float | None = None,
) -> DataFrame:
    """Compute the count and percentage of stays with each chart item, and whether the item is ``selected``.

    If ``rsd`` (relative standard deviation) is given, the stay counts are approximate.
    """
    stay_counts = count_entities_per_item(chartevents, "itemid", "stay_id", rsd)
    coverage = with_coverage(
        stay_counts, count_distinct(icustays, "stay_id").scalar(), min_pct
    )
    return coverage.withColumnsRenamed(
        {"n_entities": "n_stays", "total": "total_stays"}
    )


def sweep_coverage_thresholds(
    chartevents: DataFrame, icustays: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    """Count the items and numeric readings retained at each minimum coverage in ``thresholds``."""
    item_counts = (
        chartevents.dropna(subset="itemid")
        .groupBy("itemid")
        .agg(
            F.count_distinct("stay_id").alias("n_entities"),
            count(finite_or_null("valuenum")).alias("numbers"),
        )
    )

    def summarize_threshold(threshold: float) -> Column:
        meets_threshold = col("pct") >= threshold
        n_readings = sum_or_zero(when(meets_threshold, col("numbers")))
        return struct(
            lit(float(threshold)).alias("min_pct"),
            count_if(meets_threshold).alias("n_items"),
            count_if(meets_threshold & (col("numbers") == 0)).alias("n_text_only"),
            n_readings.alias("n_readings"),
            try_divide(n_readings, F.sum("numbers")).alias("reading_share"),
        )

    coverage = with_coverage(
        item_counts, count_distinct(icustays, "stay_id").scalar(), min(thresholds)
    )
    return coverage.agg(
        array(*map(summarize_threshold, thresholds)).alias("rows")
    ).select(inline("rows"))


def compute_item_quantiles(chartevents: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Compute each item's exact count and range, and ``QUANTILES`` with a relative rank error of ``1 / accuracy``."""
    approx_quantiles = percentile_approx("valuenum", list(QUANTILES.values()), accuracy)
    return (
        filter_valid_readings(chartevents, ["itemid"], "valuenum")
        .groupBy("itemid")
        .agg(
            count("*").alias("n_readings"),
            F.min("valuenum").alias("min_value"),
            *[
                approx_quantiles[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ],
            F.max("valuenum").alias("max_value"),
        )
    )


def compute_control_totals(chartevents: DataFrame) -> DataFrame:
    """Compute per-item control totals for reconciling two copies of the chart table."""
    return chartevents.groupBy("itemid").agg(
        count("*").alias("n_rows"),
        count(finite_or_null("valuenum")).alias("n_numbers"),
        F.sum(finite_or_null("valuenum")).alias("sum_valuenum"),
        count("value").alias("n_texts"),
        sum_or_zero(length("value")).alias("n_chars"),
        F.min("charttime").alias("first_charttime"),
        F.max("charttime").alias("last_charttime"),
    )


def compute_daily_stats(chartevents: DataFrame) -> DataFrame:
    """Compute count, mean, range and late entries per stay, item and calendar day. Supports streaming input."""
    daily_totals = (
        filter_valid_readings(
            chartevents, ["stay_id", "itemid", "charttime"], "valuenum"
        )
        .groupBy("stay_id", "itemid", to_date("charttime").alias("chart_date"))
        .agg(*total_aggregates("valuenum"), count_if(is_late_entry()).alias("n_late"))
    )
    return sums_to_means(daily_totals)
