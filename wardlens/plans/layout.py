"""Feature layouts: fixed column lists that keep the schema consistent between training and inference."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from wardlens.operators.joins import skew_join
from wardlens.operators.reshape import (
    align_columns,
    list_flags,
    collect_distinct_values,
)
from wardlens.plans.icu import unpivot_icu_block
from wardlens.plans.matrix import (
    Blocks,
    Feature,
    catalog_to_dataframe,
    build_feature_catalog,
)
from wardlens.sources.formats import scan_parquet, sink_parquet

# Default values, as SQL literals, for layout columns that are missing from a block.
_MISSING_COLUMN_DEFAULTS = {
    "labs": "0D",
    "diagnoses": "0Y",
    "icu": "cast(null as double)",
}


def derive_feature_layout(history: DataFrame, blocks: Blocks) -> list[Feature]:
    """Return all lab features, plus the diagnosis categories and ICU features observed in ``history``."""
    admission_ids = history.select("hadm_id").distinct()
    observed_sources = {
        block: set(
            collect_distinct_values(
                sources.join(admission_ids, "hadm_id", "left_semi"), "source"
            )
        )
        for block, sources in _get_observed_sources(blocks).items()
    }
    catalog = build_feature_catalog(blocks)
    return [
        feature
        for feature in catalog
        if feature.block == "labs" or feature.source in observed_sources[feature.block]
    ]


def save_layout(spark: SparkSession, layout: Sequence[Feature], path: str) -> None:
    """Write a layout to Parquet with one row per feature column."""
    sink_parquet(catalog_to_dataframe(spark, layout), path)


def load_layout(spark: SparkSession, path: str) -> list[Feature]:
    """Load a layout written by ``save_layout``."""
    rows = sorted(
        scan_parquet(spark, path).select("position", *Feature._fields).collect()
    )
    return [Feature(*fields) for _, *fields in rows]


def align_to_layout(blocks: Blocks, layout: Sequence[Feature]) -> Blocks:
    """Align ``blocks`` to ``layout``, dropping extra columns and filling missing ones with defaults."""
    columns_by_block = {}
    for feature in layout:
        columns_by_block.setdefault(feature.block, ["hadm_id"]).append(
            feature.name_in_block
        )
    return {
        block: align_columns(
            blocks[block], columns_by_block[block], _MISSING_COLUMN_DEFAULTS[block]
        )
        for block in columns_by_block
    }


def with_unseen_count(
    spine: DataFrame, blocks: Blocks, layout: Sequence[Feature]
) -> DataFrame:
    """Add ``n_unseen``, the number of each admission's diagnosis categories and ICU features not in ``layout``."""
    unseen_diagnoses, unseen_icu = [
        sources.filter(
            ~col("source").isin(
                list({feature.source for feature in layout if feature.block == block})
            )
        )
        for block, sources in _get_observed_sources(blocks).items()
    ]
    unseen_counts = (
        unseen_diagnoses.union(unseen_icu)
        .groupBy("hadm_id")
        .agg(count("*").cast("int").alias("n_unseen"))
    )
    return skew_join(spine, unseen_counts, "hadm_id").fillna(0, ["n_unseen"])


def _get_observed_sources(blocks: Blocks) -> dict[str, DataFrame]:
    """Return the observed (``hadm_id``, ``source``) pairs for the two blocks with data-dependent schemas."""
    diagnosis_categories = list_flags(blocks["diagnoses"], "hadm_id")
    return {
        "diagnoses": diagnosis_categories.selectExpr(
            "hadm_id", "explode_outer(categories) as source"
        ),
        "icu": unpivot_icu_block(blocks["icu"]).selectExpr(
            "hadm_id", "feature_name as source"
        ),
    }
