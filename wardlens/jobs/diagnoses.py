"""Jobs that categorize and analyze ICD diagnosis codes."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators.reshape import list_flags
from wardlens.plans import diagnoses
from wardlens.plans.store import FeatureStore
from wardlens.sources.tables import ParquetTables, Tables


def diagnosis_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Persist the diagnosis feature block and return each admission's flags and categories as arrays."""
    return list_flags(
        FeatureStore.over_parquet(spark, data_dir, out_dir).diagnoses(), "hadm_id"
    )


def crosswalk_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each diagnosis to its ICD-9 code and CCS category, leaving nulls where no mapping exists."""
    categorized = _categorize_diagnoses(ParquetTables(spark, data_dir))
    return categorized.select(
        "hadm_id", "seq_num", "icd_code", "icd_version", "icd9", "category"
    )


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unmapped codes excluded from the diagnosis features, with the reason and row and admission counts."""
    return diagnoses.summarize_unmapped_codes(
        _categorize_diagnoses(ParquetTables(spark, data_dir))
    )


def category_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prevalence and in-hospital mortality per category in the labelled cohort."""
    tables = ParquetTables(spark, data_dir)
    return diagnoses.compute_category_mortality(
        tables["admissions"], _categorize_diagnoses(tables)
    )


def category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise category co-occurrence within admissions to identify comorbidities and redundant flags."""
    tables = ParquetTables(spark, data_dir)
    return diagnoses.compute_category_cooccurrence(
        tables["diagnoses_icd"], tables["icd10_to_icd9"], tables["icd9_to_ccs"]
    )


def _categorize_diagnoses(tables: Tables) -> DataFrame:
    return diagnoses.categorize_diagnoses(
        tables["diagnoses_icd"], tables["icd10_to_icd9"], tables["icd9_to_ccs"]
    )
