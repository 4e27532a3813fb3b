"""Build the feature map by selecting common chart items and clustering synonyms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, explode, lit

from wardlens.functions.scalars import holds, join_text
from wardlens.operators.aggregates import (
    find_frequent_items,
    with_shortest_label,
    shortest_label_agg,
)
from wardlens.operators.clustering import (
    cluster_at_thresholds,
    cluster_by_threshold,
    mean_vectors,
)
from wardlens.operators.embedding import (
    Encoder,
    embed_text,
    model_encoder,
    trigram_encoder,
    word_vector_encoder,
)
from wardlens.operators.joins import (
    skew_join,
    lookup_join,
    semi_join,
    materialize_for_size_estimate,
)
from wardlens.operators.sentence_models import onnx_model, sentence_transformer
from wardlens.operators.similarity import (
    prepare_unit_vectors,
    nearest_points,
    find_similar_pairs,
)
from wardlens.runtime.scratch import materialize
from wardlens.settings import DEFAULTS
from wardlens.sources.tables import Tables, drop_generated_line_no

_DICTIONARY_ORDER = ("line_no", "itemid")


def resolve_encoder(spark: SparkSession, name: str, tables: Tables) -> Encoder:
    """Return the encoder for a ``Settings.encoder`` value."""
    if name == "word_vectors":
        return word_vector_encoder(tables["word_vectors"])
    if name == "trigrams":
        return trigram_encoder()
    if name.startswith("onnx:"):
        return model_encoder(onnx_model(spark, name.removeprefix("onnx:")))
    return model_encoder(sentence_transformer(name))


def with_item_text(d_items: DataFrame) -> DataFrame:
    """Add a ``text`` column containing the label, followed by the category for context."""
    return d_items.withColumn("text", join_text(["label", "category"]))


def embed_items(d_items: DataFrame, encoder: Encoder) -> DataFrame:
    """Add ``text`` and ``embedding`` columns for each item."""
    return embed_text(with_item_text(d_items), "text", encoder)


def find_common_items(
    chartevents: DataFrame, icustays: DataFrame, d_items: DataFrame, min_pct: float
) -> DataFrame:
    """Materialize the ``d_items`` rows for items charted in at least ``min_pct`` percent of stays."""
    return materialize(
        semi_join(
            d_items,
            find_frequent_items(chartevents, icustays, "itemid", "stay_id", min_pct),
            "itemid",
        )
    )


def cluster_items(
    d_items: DataFrame,
    encoder: Encoder,
    merge_distance: float = DEFAULTS.merge_distance,
) -> DataFrame:
    """Cluster items by embedding similarity, adding ``text``, ``cluster``, ``group_size`` and ``feature_name``."""
    clusters = cluster_by_threshold(
        embed_items(d_items, encoder), "itemid", "embedding", merge_distance
    )
    return with_shortest_label(
        with_item_text(d_items).join(clusters, "itemid"),
        "cluster",
        "label",
        _DICTIONARY_ORDER,
    )


def build_item_feature_map(
    chartevents: DataFrame,
    icustays: DataFrame,
    d_items: DataFrame,
    encoder: Encoder,
    min_pct: float = DEFAULTS.min_coverage_pct,
    merge_distance: float = DEFAULTS.merge_distance,
) -> DataFrame:
    """Return the ``d_items`` rows for common items, with ``text``, ``cluster`` and ``feature_name`` added.

    Only ``stay_id`` and ``itemid`` are read from ``chartevents``, so totals per stay and item are also valid input.
    """
    common_items = find_common_items(chartevents, icustays, d_items, min_pct)
    return drop_generated_line_no(
        cluster_items(common_items, encoder, merge_distance)
    ).drop("group_size")


def find_synonym_candidates(
    d_items: DataFrame, encoder: Encoder, merge_distance: float
) -> DataFrame:
    """Return all item pairs closer than ``merge_distance``, with their labels and whether their units match."""
    pairs = materialize_for_size_estimate(
        find_similar_pairs(
            embed_items(d_items, encoder), "itemid", "embedding", merge_distance
        )
    )
    for side in "ab":
        item_details = d_items.select("itemid", "label", "unitname").toDF(
            side, f"label_{side}", f"unit_{side}"
        )
        pairs = skew_join(pairs, item_details, side)
    return pairs.select(
        col("a").alias("itemid_a"),
        col("b").alias("itemid_b"),
        "label_a",
        "label_b",
        "similarity",
        col("unit_a").eqNullSafe(col("unit_b")).alias("same_unit"),
    )


def sweep_merge_distances(
    items: DataFrame, encoder: Encoder, thresholds: Sequence[float]
) -> DataFrame:
    """Cluster ``items`` at each ``threshold`` and report the resulting cluster and feature name counts."""
    assignments = cluster_at_thresholds(
        embed_items(items, encoder), "itemid", "embedding", thresholds
    )
    cluster_stats = (
        assignments.join(items, "itemid")
        .groupBy("threshold", "cluster")
        .agg(
            count("*").alias("size"),
            shortest_label_agg("cluster", "label", _DICTIONARY_ORDER).alias("name"),
        )
        .groupBy("threshold")
        .agg(
            F.sum("size").alias("n_items"),
            count("*").alias("n_clusters"),
            count_if(col("size") == 1).alias("n_single"),
            count_distinct("name").alias("n_names"),
            F.max("size").alias("largest"),
        )
    )
    thresholds_df = items.sparkSession.range(1).select(
        explode(lit(list(thresholds))).alias("threshold")
    )
    return thresholds_df.join(cluster_stats, "threshold", "left").fillna(0)


def find_nearest_features(
    d_items: DataFrame, feature_map: DataFrame, encoder: Encoder, merge_distance: float
) -> DataFrame:
    """For each unmapped item, find the cluster whose members have the highest mean similarity to it."""
    item_vectors = prepare_unit_vectors(
        embed_items(d_items, encoder), "itemid", "embedding"
    )
    assignments = feature_map.select(col("itemid").alias("id"), "cluster")
    unmapped_vectors = item_vectors.join(assignments, "id", "left_anti")
    mapped_vectors = item_vectors.dropna(subset="vector").join(assignments, "id")
    centroids = materialize(
        mean_vectors(
            mapped_vectors.selectExpr("cluster as id", "vector", "1 as weight")
        )
    )

    nearest_clusters = materialize(
        nearest_points(unmapped_vectors.dropna(subset="vector"), centroids)
    ).withColumnRenamed("nearest", "cluster")
    cluster_names = feature_map.groupBy("cluster").agg(
        F.min("feature_name").alias("feature_name")
    )
    return unmapped_vectors.join(
        lookup_join(nearest_clusters, cluster_names, "cluster", "feature_name"),
        "id",
        "left",
    ).select(
        col("id").alias("itemid"),
        "cluster",
        "feature_name",
        "similarity",
        holds(col("distance") < merge_distance).alias("within_threshold"),
    )
