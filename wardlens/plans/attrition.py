"""Row attrition: each raw row is either used in the modelling dataset or dropped for a single reported reason.

Rows are counted per key before joining, so duplicates in other tables cannot inflate the counts.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, expr, lit, when

from wardlens.functions.scalars import holds, is_finite
from wardlens.operators.joins import skew_join
from wardlens.plans.cohort import get_labelled_cases
from wardlens.plans.diagnoses import categorize_diagnoses
from wardlens.plans.icu import build_stay_admission_bridge
from wardlens.plans.labs import Panel
from wardlens.runtime.scratch import materialize
from wardlens.sources.schemas import LABEL_COLUMN
from wardlens.sources.tables import Tables


def compute_row_attrition(
    tables: Tables, feature_map: DataFrame, panel: Panel
) -> DataFrame:
    """Compute ``n_rows`` and their ``share`` of the table per ``table_name`` and ``fate``.

    ``fate`` is the first applicable drop reason, or ``used`` if none applies.
    """
    cases = materialize(
        get_labelled_cases(tables["admissions"])
        .select("hadm_id", lit(True).alias("is_case"))
        .distinct()
    )
    counts_by_table = {
        "admissions": _admission_attrition(tables["admissions"]),
        "labevents": _flag_unmatched_cases(
            _lab_attrition(tables["labevents"], panel), cases
        ),
        "diagnoses_icd": _flag_unmatched_cases(_diagnosis_attrition(tables), cases),
        "chartevents": _chart_attrition(tables, feature_map, cases),
    }
    tagged_counts = [
        counts.select(lit(name).alias("table_name"), "fate", "n_rows")
        for name, counts in counts_by_table.items()
    ]
    grouped = (
        reduce(DataFrame.union, tagged_counts)
        .fillna("used", "fate")
        .groupBy("table_name", "fate")
    )
    share = col("n_rows") / F.sum("n_rows").over(Window.partitionBy("table_name"))
    return grouped.agg(F.sum("n_rows").alias("n_rows")).withColumn("share", share)


def _first_reason(**reasons: Column) -> Column:
    return coalesce(
        *[when(condition, reason) for reason, condition in reasons.items()]
    ).alias("fate")


def _any_null(*columns: str) -> Column:
    return expr(" or ".join(f"{column} is null" for column in columns))


def _count_rows_by(df: DataFrame, *keys: str | Column) -> DataFrame:
    return df.groupBy(*keys).agg(count("*").alias("n_rows"))


def _with_fallback_reason(counts: DataFrame, **reasons: Column) -> DataFrame:
    return counts.withColumn("fate", coalesce("fate", _first_reason(**reasons)))


def _flag_unmatched_cases(counts: DataFrame, cases: DataFrame) -> DataFrame:
    return _with_fallback_reason(
        counts.join(cases, "hadm_id", "left"), no_case=_any_null("is_case")
    )


def _admission_attrition(admissions: DataFrame) -> DataFrame:
    is_unlabelled = ~holds(col(LABEL_COLUMN).isin(0, 1))
    return _count_rows_by(
        admissions,
        _first_reason(
            no_key=_any_null("hadm_id", "subject_id"), no_label=is_unlabelled
        ),
    )


def _lab_attrition(labevents: DataFrame, panel: Panel) -> DataFrame:
    drop_reason = _first_reason(
        no_key=_any_null("hadm_id", "itemid"),
        no_number=~holds(is_finite("valuenum")),
        not_selected=~col("itemid").isin(list(panel)),
    )
    return _count_rows_by(labevents, "hadm_id", drop_reason)


def _diagnosis_attrition(tables: Tables) -> DataFrame:
    categorized_df = categorize_diagnoses(
        tables["diagnoses_icd"], tables["icd10_to_icd9"], tables["icd9_to_ccs"]
    )
    return _count_rows_by(
        categorized_df,
        "hadm_id",
        _first_reason(no_key=_any_null("hadm_id"), unmapped=_any_null("category")),
    )


def _chart_attrition(
    tables: Tables, feature_map: DataFrame, cases: DataFrame
) -> DataFrame:
    drop_reason = _first_reason(
        no_key=_any_null("stay_id", "itemid"),
        no_number=~holds(is_finite("valuenum")),
        not_selected=_any_null("is_selected"),
    )
    readings = tables["chartevents"].select("stay_id", "itemid", "valuenum")
    flagged_readings = skew_join(
        readings, feature_map.selectExpr("itemid", "true as is_selected"), "itemid"
    )
    stay_admissions = skew_join(
        build_stay_admission_bridge(tables["icustays"]), cases, "hadm_id"
    )
    stays = stay_admissions.groupBy("stay_id").agg(
        bool_or(holds(col("is_case"))).alias("is_case")
    )
    counts = _count_rows_by(flagged_readings, "stay_id", drop_reason).join(
        stays, "stay_id", "left"
    )
    return _with_fallback_reason(
        counts, no_admission=_any_null("is_case"), no_case=~col("is_case")
    )
