"""Jobs that build, summarize and split the cohort of admissions and patients."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators import splits
from wardlens.plans import cohort
from wardlens.plans.store import FeatureStore
from wardlens.settings import DEFAULTS, Settings
from wardlens.sources.tables import ParquetTables


def build_cohort(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Persist and return admissions with non-null ``hadm_id`` and ``subject_id``, joined to patient demographics."""
    return FeatureStore.over_parquet(spark, data_dir, out_dir).cohort()


def first_patient_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate patients, keeping the first row in file order and flagging conflicting duplicates."""
    return cohort.deduplicate_patients(ParquetTables(spark, data_dir)["patients"])


def cohort_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cohort size and mortality by gender, age band and admission type."""
    tables = ParquetTables(spark, data_dir)
    return cohort.summarize_demographics(
        cohort.build_cohort(tables["admissions"], tables["patients"])
    )


def stratified_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the stratified train/test split of labelled admissions used by all models."""
    cases = cohort.get_labelled_cases(ParquetTables(spark, data_dir)["admissions"])
    return splits.stratified_split(
        cases, "hadm_id", "label", settings.test_size, settings.seed
    )


def patient_level_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a train/test split of admissions grouped by patient, so no patient appears in both sets."""
    return cohort.split_by_patient(
        ParquetTables(spark, data_dir)["admissions"], settings.test_size, settings.seed
    )
