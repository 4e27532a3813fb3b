"""Feature matrix: the label plus lab, diagnosis and ICU features, with one row per admission."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    lit,
    posexplode_outer,
    rint,
    when,
)

from wardlens.functions.names import exact_name, require_columns
from wardlens.operators.joins import join_feature_blocks, resolve_name_collisions
from wardlens.operators.metrics import roc_auc
from wardlens.operators.reshape import pack_columns, get_pivot_columns
from wardlens.operators.rows import fill_missing, project_columns
from wardlens.plans.cohort import get_labelled_cases, count_outcomes_per_admission
from wardlens.runtime.session import create_small_dataframe
from wardlens.sources.schemas import LABEL_COLUMN

# Tree models can separate this sentinel from measured values with a single split.
MISSING_FILL_VALUE = -1

# Maps "labs", "diagnoses" and "icu", in matrix order, to wide DataFrames keyed by hadm_id.
Blocks = Mapping[str, DataFrame]


class Feature(NamedTuple):
    """Metadata for one matrix column. ``source`` is the underlying lab test, diagnosis category or ICU feature."""

    block: str
    source: str
    statistic: str
    name: str

    @property
    def name_in_block(self) -> str:
        """The column name before collisions between blocks are resolved."""
        return (
            self.source
            if self.statistic == "flag"
            else f"{self.source}_{self.statistic}"
        )


def build_feature_catalog(blocks: Blocks) -> list[Feature]:
    """Return metadata for every feature column in ``blocks``, in matrix order."""
    origins = []
    for block, block_df in blocks.items():
        if block == "diagnoses":
            origins += [(block, name, "flag") for name in _feature_names(block_df)]
        else:
            origins += [
                (block, *pivot_key)
                for pivot_key in get_pivot_columns(block_df, "hadm_id")
            ]
    resolved_names = resolve_name_collisions(
        [_feature_names(block_df) for block_df in blocks.values()]
    )
    return [
        Feature(*origin, name)
        for origin, name in zip(origins, resolved_names, strict=True)
    ]


def _feature_names(block_df: DataFrame) -> list[str]:
    return [exact_name(column) for column in block_df.columns if column != "hadm_id"]


def catalog_to_dataframe(spark: SparkSession, catalog: Sequence[Feature]) -> DataFrame:
    """Convert a feature catalog to a DataFrame with a 1-based ``position`` column."""
    rows = [(position, *feature) for position, feature in enumerate(catalog, 1)]
    return create_small_dataframe(
        spark,
        rows,
        "position int, block string, source string, statistic string, name string",
    )


def build_labelled_spine(cohort: DataFrame) -> DataFrame:
    """Select ``hadm_id`` and the label for every cohort row. Other cohort columns must not leak into a model."""
    require_columns(cohort, [LABEL_COLUMN], "The cohort")
    return project_columns(cohort, ["hadm_id", LABEL_COLUMN])


def build_feature_matrix(
    cohort: DataFrame, labs: DataFrame, diagnoses: DataFrame, icu: DataFrame
) -> DataFrame:
    """Build one row per cohort row with ``hadm_id``, the unmodified label and a named column per feature."""
    joined_df = join_feature_blocks(
        build_labelled_spine(cohort), [labs, diagnoses, icu], "hadm_id"
    )
    return fill_missing(
        joined_df, MISSING_FILL_VALUE, exclude=["hadm_id", LABEL_COLUMN]
    )


def with_features(
    spine: DataFrame, blocks: Blocks, fill: int | None = MISSING_FILL_VALUE
) -> DataFrame:
    """Add a ``features`` array to ``spine`` with the same feature values as ``build_feature_matrix``.

    Each block is packed into an array before the join, which halves the cost of shuffling hundreds of columns.
    """
    packed_blocks = [
        pack_columns(block_df, ["hadm_id"], block, fill)
        for block, block_df in blocks.items()
    ]
    fill_value = lit(fill).cast("double")
    block_arrays = [
        coalesce(
            col(block).cast("array<double>"),
            array_repeat(fill_value, len(block_df.columns) - 1),
        )
        for block, block_df in blocks.items()
    ]
    joined_df = join_feature_blocks(spine, packed_blocks, "hadm_id")
    return joined_df.select(*spine.columns, concat(*block_arrays).alias("features"))


def summarize_block_presence(admissions: DataFrame, blocks: Blocks) -> DataFrame:
    """Count labelled cases and deaths for each combination of present and missing feature blocks."""
    outcomes = count_outcomes_per_admission(admissions)
    total_cases = outcomes.agg(F.sum("n_cases")).scalar()
    flag_columns = [f"has_{block}" for block in blocks]
    for flag_column, block_df in zip(flag_columns, blocks.values()):
        outcomes = outcomes.join(
            block_df.select("hadm_id", lit(True).alias(flag_column)), "hadm_id", "left"
        )
    return (
        outcomes.fillna(False, flag_columns)
        .groupBy(flag_columns)
        .agg(F.sum("n_cases").alias("n_cases"), F.sum("n_deaths").alias("n_deaths"))
        .withColumn("share", col("n_cases") / total_cases)
        .withColumn("mortality_rate", col("n_deaths") / col("n_cases"))
    )


def profile_features(cohort: DataFrame, blocks: Blocks) -> DataFrame:
    """Compute null and non-null counts, mean, minimum and maximum per feature and label."""
    profile = (
        explode_features(get_labelled_cases(cohort), blocks)
        .groupBy("index", "label")
        .agg(
            count("value").alias("n_present"),
            count_if(col("value").isNull()).alias("n_missing"),
            avg("value").alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    return join_feature_names(profile, blocks, "inner")


def compute_univariate_auc(cohort: DataFrame, blocks: Blocks) -> DataFrame:
    """Compute each feature's univariate ``auc`` and its direction-independent ``strength``, max(auc, 1 - auc)."""
    feature_values = explode_features(get_labelled_cases(cohort), blocks).withColumn(
        "score", rounded_feature_value()
    )
    auc_df = roc_auc(feature_values, "label", "score", by=["index"])
    strength = greatest("auc", 1 - col("auc"))
    return join_feature_names(
        auc_df.select("index", "auc", strength.alias("strength")), blocks, "left"
    )


def explode_features(spine: DataFrame, blocks: Blocks) -> DataFrame:
    """Explode each ``spine`` row into one row per feature, with its ``index`` and nullable ``value``.

    The result is intended to be aggregated immediately.
    """
    features_df = with_features(spine, blocks, fill=None)
    # A non-outer explode would make Spark evaluate each array a second time to check that it is non-empty.
    return features_df.select(
        *spine.columns, posexplode_outer("features").alias("index", "value")
    )


def rounded_feature_value() -> Column:
    """Fill nulls in ``value`` and round to six decimals so floating-point summation order does not break ties."""
    value = coalesce("value", lit(MISSING_FILL_VALUE))
    return when(value == rint(value), value).otherwise(F.round(value, 6))


def join_feature_names(feature_stats: DataFrame, blocks: Blocks, how: str) -> DataFrame:
    """Join each feature's ``position`` and ``name`` to ``feature_stats`` using its 0-based ``index``."""
    names_df = catalog_to_dataframe(
        feature_stats.sparkSession, build_feature_catalog(blocks)
    ).select("position", "name")
    return names_df.join(feature_stats, col("position") == col("index") + 1, how).drop(
        "index"
    )
