"""Diagnosis feature block: one flag per admission and diagnosis category."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, try_divide, when

from wardlens.functions.scalars import prefix_code
from wardlens.operators.cooccurrence import compute_cooccurrence
from wardlens.operators.joins import crosswalk_codes
from wardlens.operators.reshape import multi_hot, collect_distinct_values
from wardlens.operators.rows import drop_nulls
from wardlens.plans.cohort import count_outcomes_per_admission

CATEGORY_PREFIX = "CCS_"


def categorize_diagnoses(
    diagnoses: DataFrame, icd10_to_icd9: DataFrame, icd9_to_ccs: DataFrame
) -> DataFrame:
    """Add each diagnosis's ``icd9`` code and ``category`` (null if unmapped). Supports streaming input."""
    mapped_df = crosswalk_codes(
        diagnoses, "icd_code", "icd_version", icd10_to_icd9, icd9_to_ccs
    )
    return mapped_df.withColumn("category", prefix_code("ccs", CATEGORY_PREFIX)).drop(
        "ccs"
    )


def build_diagnosis_features(
    diagnoses: DataFrame, icd10_to_icd9: DataFrame, icd9_to_ccs: DataFrame
) -> DataFrame:
    """Return one row per admission with a mapped diagnosis, with a 0/1 column for each observed category."""
    return multi_hot(
        categorize_diagnoses(diagnoses, icd10_to_icd9, icd9_to_ccs),
        "hadm_id",
        "category",
    )


def get_admission_categories(categorized_df: DataFrame) -> DataFrame:
    """Return the distinct non-null (``hadm_id``, ``category``) pairs."""
    return drop_nulls(categorized_df.select("hadm_id", "category")).dropDuplicates()


def compute_category_cooccurrence(
    diagnoses: DataFrame, icd10_to_icd9: DataFrame, icd9_to_ccs: DataFrame
) -> DataFrame:
    """Compute joint and marginal admission counts and lift for each pair of co-occurring categories."""
    all_categories = [
        CATEGORY_PREFIX + code for code in collect_distinct_values(icd9_to_ccs, "ccs")
    ]
    return compute_cooccurrence(
        categorize_diagnoses(diagnoses, icd10_to_icd9, icd9_to_ccs),
        "hadm_id",
        "category",
        all_categories,
    )


def effective_icd_version() -> Column:
    """Return the ICD version used for mapping: ``9`` if ``icd_version`` is exactly ``9``, otherwise ``10``."""
    return when(col("icd_version") == "9", "9").otherwise("10")


def summarize_unmapped_codes(categorized_df: DataFrame) -> DataFrame:
    """List unmapped codes with the mapping step that failed and their row and admission counts."""
    reason = (
        when(col("icd_code").isNull(), "null_code")
        .when(col("icd9").isNull(), "no_icd9")
        .otherwise("no_category")
    )
    return (
        categorized_df.filter(col("category").isNull())
        .groupBy(
            effective_icd_version().alias("route"), "icd_code", reason.alias("reason")
        )
        .agg(
            count("*").alias("n_rows"), count_distinct("hadm_id").alias("n_admissions")
        )
    )


def compute_category_mortality(
    admissions: DataFrame, categorized_df: DataFrame
) -> DataFrame:
    """Compute each category's labelled case count, prevalence, and the mortality rates with and without it."""
    outcomes = count_outcomes_per_admission(admissions)
    total_cases = outcomes.agg(F.sum("n_cases")).scalar()
    total_deaths = outcomes.agg(F.sum("n_deaths")).scalar()
    n_cases = col("n_cases")
    n_deaths = col("n_deaths")
    return (
        get_admission_categories(categorized_df)
        .join(outcomes, "hadm_id")
        .groupBy("category")
        .agg(F.sum(n_cases).alias("n_cases"), F.sum(n_deaths).alias("n_deaths"))
        .withColumns(
            {
                "prevalence": n_cases / total_cases,
                "mortality_rate": n_deaths / n_cases,
                "rate_without": try_divide(
                    total_deaths - n_deaths, total_cases - n_cases
                ),
            }
        )
    )
