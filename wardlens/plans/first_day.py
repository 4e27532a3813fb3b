"""Features restricted to the first 24 hours of an admission to prevent target leakage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, to_date

from wardlens.operators.aggregates import total_aggregates
from wardlens.operators.joins import skew_join
from wardlens.operators.reshape import pivot_stats
from wardlens.plans.cohort import filter_identified_admissions
from wardlens.plans.icu import (
    ICU_STATISTICS,
    average_over_stays,
    build_stay_admission_bridge,
    get_mapped_readings,
)
from wardlens.plans.labs import (
    Panel,
    build_lab_block,
    get_panel_readings,
    compute_panel_stats,
)
from wardlens.runtime.scratch import materialize
from wardlens.settings import LAB_PANEL
from wardlens.sources.tables import Tables


def compute_first_day_lab_stats(
    admissions: DataFrame, labevents: DataFrame, panel: Panel = LAB_PANEL
) -> DataFrame:
    """Compute count, mean and standard deviation per admission and panel test over the first 24 hours."""
    readings = get_panel_readings(labevents, panel).select(
        "hadm_id", "charttime", "test_name", "valuenum"
    )
    return compute_panel_stats(
        skew_join(readings, _starts(admissions), "hadm_id", "inner").filter(
            _is_in_first_day()
        )
    )


def compute_first_day_icu_stats(
    admissions: DataFrame,
    chartevents: DataFrame,
    icustays: DataFrame,
    feature_map: DataFrame,
) -> DataFrame:
    """Compute long-format ICU features from each stay's readings in the first 24 hours of its admission.

    The window spans up to two calendar dates. Including the date in the join key excludes readings from
    other dates and reduces skew by distributing very long stays across many tasks.
    """
    start_date = to_date("start")
    stay_windows = skew_join(
        build_stay_admission_bridge(icustays), _starts(admissions), "hadm_id", "inner"
    )
    stay_windows = materialize(
        stay_windows.withColumn("date", explode(array(start_date, start_date + 1)))
    )
    readings = get_mapped_readings(chartevents, feature_map).select(
        "stay_id",
        to_date("charttime").alias("date"),
        "charttime",
        "feature_name",
        "valuenum",
    )
    return average_over_stays(
        skew_join(readings, stay_windows, ["stay_id", "date"], "inner")
        .filter(_is_in_first_day())
        .groupBy("hadm_id", "stay_id", "weight", "feature_name")
        .agg(*total_aggregates("valuenum"))
    )


def build_first_day_blocks(
    tables: Tables, feature_map: DataFrame, panel: Panel = LAB_PANEL
) -> dict[str, DataFrame]:
    """Build the first-day lab and ICU feature blocks. Diagnoses are excluded because they are coded at discharge."""
    lab_stats = compute_first_day_lab_stats(
        tables["admissions"], tables["labevents"], panel
    )
    icu_stats = compute_first_day_icu_stats(
        tables["admissions"], tables["chartevents"], tables["icustays"], feature_map
    )
    return {
        "labs": build_lab_block(lab_stats, panel),
        "icu": pivot_stats(
            materialize(icu_stats), "hadm_id", "feature_name", ICU_STATISTICS
        ),
    }


def _starts(admissions: DataFrame) -> DataFrame:
    valid_admissions = filter_identified_admissions(admissions).filter(
        col("admittime").isNotNull()
    )
    return valid_admissions.groupBy("hadm_id").agg(F.min("admittime").alias("start"))


def _is_in_first_day() -> Column:
    return expr("charttime >= start and charttime < start + INTERVAL 24 HOURS")
