"""Jobs that build and analyze the feature matrix. Each materializes the feature blocks first if needed."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators import aggregates
from wardlens.plans import attrition, layout, matrix, monitoring
from wardlens.plans.cohort import split_by_date
from wardlens.plans.store import FeatureStore
from wardlens.runtime.files import join_path
from wardlens.settings import DEFAULTS, Settings
from wardlens.sources.schemas import LABEL_COLUMN


def feature_matrix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build one model input row per cohort admission, with a feature array in ``feature_catalog`` order."""
    cohort, blocks = FeatureStore.over_parquet(
        spark, data_dir, out_dir, settings
    ).cohort_and_blocks()
    return matrix.with_features(matrix.build_labelled_spine(cohort), blocks)


def feature_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List the feature columns in matrix order, with their sources and their names after resolving collisions."""
    blocks = FeatureStore.over_parquet(spark, data_dir, out_dir, settings).blocks()
    return matrix.catalog_to_dataframe(spark, matrix.build_feature_catalog(blocks))


def dataset_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report the size and mortality rate of the model dataset without training a model."""
    cohort, blocks = FeatureStore.over_parquet(
        spark, data_dir, out_dir, settings
    ).cohort_and_blocks()
    return aggregates.summarize_dataset(
        cohort, "hadm_id", LABEL_COLUMN, len(matrix.build_feature_catalog(blocks))
    )


def block_presence(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report admission counts and mortality rates for each combination of present and missing feature blocks."""
    store = FeatureStore.over_parquet(spark, data_dir, out_dir, settings)
    return matrix.summarize_block_presence(store.tables["admissions"], store.blocks())


def feature_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each feature's missing count, mean and range, grouped by mortality label."""
    return matrix.profile_features(
        *FeatureStore.over_parquet(
            spark, data_dir, out_dir, settings
        ).cohort_and_blocks()
    )


def feature_auc_screen(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each feature's univariate ROC AUC, to identify strong predictors and target leakage."""
    store = FeatureStore.over_parquet(spark, data_dir, out_dir, settings)
    return matrix.compute_univariate_auc(*store.cohort_and_blocks())


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Measure feature drift between historical and new admissions, to decide when to retrain."""
    cohort, blocks = FeatureStore.over_parquet(
        spark, data_dir, out_dir, settings
    ).cohort_and_blocks()
    return monitoring.compute_feature_drift(
        *split_by_date(cohort, settings.history_end), blocks
    )


def row_attrition(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count the raw rows used in the model dataset and the rows dropped for each reason."""
    store = FeatureStore.over_parquet(spark, data_dir, out_dir, settings)
    return attrition.compute_row_attrition(
        store.tables, store.feature_map(), settings.lab_panel
    )


def matrix_with_stored_columns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save the feature layout derived from historical admissions and use it to build rows for new admissions."""
    store = FeatureStore.over_parquet(spark, data_dir, out_dir, settings)
    cohort, blocks = store.cohort_and_blocks()
    history, new_admissions = split_by_date(cohort, settings.history_end)
    layout_path = join_path(store.out_dir, "layout.parquet")
    layout.save_layout(
        spark, layout.derive_feature_layout(history, blocks), layout_path
    )

    stored_layout = layout.load_layout(spark, layout_path)
    spine = layout.with_unseen_count(
        new_admissions.select("hadm_id"), blocks, stored_layout
    )
    return matrix.with_features(
        spine, layout.align_to_layout(blocks, stored_layout)
    ).select("hadm_id", "features", "n_unseen")
