"""Lab feature block: mean and standard deviation of each panel test per admission."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from wardlens.functions.scalars import recode
from wardlens.operators.aggregates import group_mean_std, filter_valid_readings
from wardlens.operators.joins import skew_join
from wardlens.operators.reshape import pivot_stats
from wardlens.operators.rows import filter_in_list, top_k
from wardlens.plans.cohort import get_labelled_cases
from wardlens.settings import LAB_PANEL

Panel = Mapping[int, str]

LAB_STATISTICS = ("mean", "std")


def get_panel_readings(labevents: DataFrame, panel: Panel = LAB_PANEL) -> DataFrame:
    """Return numeric panel readings linked to an admission, with ``test_name`` added."""
    readings = filter_in_list(
        filter_valid_readings(labevents, ["hadm_id"], "valuenum"), "itemid", panel
    )
    return readings.withColumn("test_name", recode("itemid", panel))


def compute_panel_stats(readings: DataFrame) -> DataFrame:
    """Compute the count, mean and standard deviation of ``get_panel_readings`` output per admission and test.

    Groups with a single reading get a standard deviation of 0.
    """
    return group_mean_std(readings, "hadm_id", "test_name", "valuenum").fillna(
        0, ["std_value"]
    )


def build_lab_block(
    stats: DataFrame,
    panel: Panel = LAB_PANEL,
    statistics: Sequence[str] = LAB_STATISTICS,
) -> DataFrame:
    """Pivot ``compute_panel_stats`` output into columns for all panel tests, filling missing tests with zeros."""
    return pivot_stats(
        stats, "hadm_id", "test_name", statistics, sorted(set(panel.values())), fill=0
    )


def build_lab_features(labevents: DataFrame, panel: Panel = LAB_PANEL) -> DataFrame:
    """Build one row per admission with panel readings: all ``<test>_mean`` columns, then all ``<test>_std``."""
    return build_lab_block(
        compute_panel_stats(get_panel_readings(labevents, panel)), panel
    )


def find_most_frequent_tests(
    labevents: DataFrame, k: int, panel: Panel = LAB_PANEL
) -> DataFrame:
    """Return the top ``k`` tests by valid reading count, flagging those in ``panel``."""
    test_counts = (
        filter_valid_readings(labevents, ["hadm_id", "itemid"], "valuenum")
        .groupBy("itemid")
        .agg(
            count("*").alias("n_readings"),
            count_distinct("hadm_id").alias("n_admissions"),
        )
    )
    return top_k(test_counts, "n_readings", k, "itemid").withColumn(
        "in_panel", col("itemid").isin(list(panel))
    )


def compute_peak_readings(admissions: DataFrame, labevents: DataFrame) -> DataFrame:
    """Return ``itemid``, ``label`` and the maximum reading as ``score`` for each labelled case and observed test."""
    peak_readings = (
        filter_valid_readings(labevents, ["hadm_id", "itemid"], "valuenum")
        .groupBy("hadm_id", "itemid")
        .agg(F.max("valuenum").alias("score"))
    )
    return skew_join(get_labelled_cases(admissions), peak_readings, "hadm_id", "inner")
