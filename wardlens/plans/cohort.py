"""Build the cohort: admissions with non-null admission and patient ids, enriched with patient demographics."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    pmod,
    struct,
    try_divide,
    year,
)

from wardlens.functions.names import named, require_columns
from wardlens.functions.scalars import holds
from wardlens.operators.joins import enrich_left, lookup_join
from wardlens.operators.rows import dedup_first, drop_nulls
from wardlens.operators.splits import stratified_split
from wardlens.runtime.scratch import materialize
from wardlens.sources.formats import scan_csv_typed, sink_csv
from wardlens.sources.schemas import COHORT_TYPES, LABEL_COLUMN


def build_cohort(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Left join each identified admission to its patient's first record by ``line_no``."""
    deduplicated_patients = dedup_first(patients, ["subject_id"], "line_no").drop(
        "line_no"
    )
    return enrich_left(
        filter_identified_admissions(admissions), deduplicated_patients, "subject_id"
    )


def filter_identified_admissions(admissions: DataFrame) -> DataFrame:
    """Return the admissions that have both an admission id and a patient id."""
    return drop_nulls(admissions, ["hadm_id", "subject_id"])


def get_labelled_cases(admissions: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``hadm_id`` and ``label`` for identified admissions with a known outcome, keeping duplicates."""
    require_columns(admissions, [LABEL_COLUMN], "The admissions table")
    return (
        filter_identified_admissions(admissions)
        .filter(col(LABEL_COLUMN).isin(0, 1))
        .select(*extra_cols, "hadm_id", col(LABEL_COLUMN).alias("label"))
    )


def split_by_patient(admissions: DataFrame, test_size: float, seed: int) -> DataFrame:
    """Assign labelled cases to a patient-level train/test ``split``, stratified by patient mortality."""
    cases = get_labelled_cases(admissions, "subject_id")
    patient_outcomes = materialize(
        cases.groupBy("subject_id").agg(F.max("label").alias("died"))
    )
    patient_splits = materialize(
        stratified_split(patient_outcomes, "subject_id", "died", test_size, seed)
    )
    return lookup_join(cases, patient_splits, "subject_id", "split")


def count_outcomes_per_admission(admissions: DataFrame) -> DataFrame:
    """Aggregate labelled cases, including duplicates, into ``n_cases`` and ``n_deaths`` per ``hadm_id``."""
    grouped_cases = get_labelled_cases(admissions).groupBy("hadm_id")
    return grouped_cases.agg(
        count("*").alias("n_cases"), F.sum("label").alias("n_deaths")
    )


def split_by_date(cohort: DataFrame, cutoff_date: str) -> tuple[DataFrame, DataFrame]:
    """Split into admissions before ``cutoff_date`` and the rest, which includes those with a null ``admittime``."""
    is_before_cutoff = holds(col("admittime") < lit(cutoff_date).cast("timestamp_ntz"))
    return cohort.filter(is_before_cutoff), cohort.filter(~is_before_cutoff)


def deduplicate_patients(patients: DataFrame) -> DataFrame:
    """Keep each patient's first record, adding ``n_rows`` and a ``conflicting`` flag for duplicates that differ."""
    attributes = struct(
        *[
            named(name)
            for name in patients.columns
            if name not in ("line_no", "subject_id")
        ]
    )
    has_conflict = (F.min(attributes) != F.max(attributes)).alias("conflicting")
    return dedup_first(
        patients, ["subject_id"], "line_no", count("*").alias("n_rows"), has_conflict
    )


def write_cohort_loads(
    spark: SparkSession, batches: Iterable[DataFrame], path: str
) -> DataFrame:
    """Overwrite ``path`` with the first batch, append the remaining batches, and read the result back."""
    for index, batch_df in enumerate(batches):
        sink_csv(batch_df, path, "append" if index else "overwrite")
    return read_cohort(spark, path)


def read_cohort(spark: SparkSession, path: str) -> DataFrame:
    """Read a cohort from CSV."""
    return scan_csv_typed(spark, path, COHORT_TYPES, null_tokens=())


def summarize_cohort_by_year(cohort: DataFrame) -> DataFrame:
    """Count rows, admissions, patients, deaths and non-null ages per admission year."""
    return cohort.groupBy(year("admittime").alias("admit_year")).agg(
        count("*").alias("n_rows"),
        count_distinct("hadm_id").alias("n_admissions"),
        count_distinct("subject_id").alias("n_subjects"),
        count_if(col(LABEL_COLUMN) == 1).alias("n_deaths"),
        count("anchor_age").alias("n_with_age"),
    )


def age_band() -> Column:
    """Return the patient's age rounded down to a multiple of ten."""
    return col("anchor_age") - pmod("anchor_age", lit(10))


def summarize_demographics(cohort: DataFrame) -> DataFrame:
    """Compute cohort size and mortality by gender, ten-year age band and admission type."""
    return (
        cohort.groupBy("gender", age_band().alias("age_band"), "admission_type")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("subject_id").alias("n_subjects"),
            count_if(col(LABEL_COLUMN).isin(0, 1)).alias("n_labelled"),
            count_if(col(LABEL_COLUMN) == 1).alias("n_deaths"),
        )
        .withColumn("mortality_rate", try_divide("n_deaths", "n_labelled"))
    )
