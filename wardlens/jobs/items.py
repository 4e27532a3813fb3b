"""Jobs that compare and cluster chart items by semantic similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, count, rint, when

from wardlens.operators.clustering import cluster_by_threshold
from wardlens.operators.embedding import Encoder, word_vector_encoder
from wardlens.operators.joins import skew_join
from wardlens.operators.sentence_models import DEFAULT_MODEL
from wardlens.operators.similarity import find_approx_similar_pairs
from wardlens.plans import items
from wardlens.plans.store import FeatureStore
from wardlens.settings import DEFAULTS, Settings
from wardlens.sources.tables import ParquetTables

MERGE_DISTANCES = (0.05, 0.15, 0.25, 0.35, 0.45)
PRETRAINED_SETTINGS = Settings(encoder=DEFAULT_MODEL)


def item_feature_map(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Cluster commonly charted items by semantic similarity, name each cluster and save the feature map."""
    feature_map = FeatureStore.over_parquet(
        spark, data_dir, out_dir, settings
    ).feature_map()
    return feature_map.select(
        "itemid", "label", "category", "text", "cluster", "feature_name"
    )


def embed_item_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each item's description as the L2-normalized sum of its word vectors."""
    tables = ParquetTables(spark, data_dir)
    embeddings = items.embed_items(
        tables["d_items"], word_vector_encoder(tables["word_vectors"])
    )
    return embeddings.select("itemid", "text", "n_known", "embedding").fillna(
        0, ["n_known"]
    )


def embed_with_pretrained_model(
    spark: SparkSession, data_dir: str, settings: Settings = PRETRAINED_SETTINGS
) -> DataFrame:
    """Embed each item's description as a unit vector using ``settings.encoder``."""
    return items.embed_items(
        *_load_items_and_encoder(spark, data_dir, settings.encoder)
    ).select("itemid", "text", "embedding")


def similar_item_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find all item pairs within the merge distance, as synonym candidates for clinical review."""
    return items.find_synonym_candidates(
        *_load_items_and_encoder(spark, data_dir, settings.encoder),
        settings.merge_distance
    )


def approx_similar_items(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find similar item pairs by approximate search when comparing all pairs is too costly. May miss a few."""
    embeddings = items.embed_items(
        *_load_items_and_encoder(spark, data_dir, settings.encoder)
    )
    pairs = find_approx_similar_pairs(
        embeddings, "itemid", "embedding", settings.merge_distance, seed=settings.seed
    )
    return pairs.toDF("itemid_a", "itemid_b", "similarity")


def cluster_all_items(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster all dictionary items, regardless of coverage, and name each cluster."""
    clustered = items.cluster_items(
        *_load_items_and_encoder(spark, data_dir, settings.encoder),
        settings.merge_distance
    )
    return clustered.selectExpr(
        "itemid", "cluster", "group_size as cluster_size", "feature_name"
    )


def cluster_embeddings(
    spark: SparkSession, data_dir: str, threshold: float = 0.6, width: int = 64
) -> DataFrame:
    """Cluster precomputed embeddings. Vectors whose dimension is not ``width`` become singleton clusters."""
    vectors = ParquetTables(spark, data_dir)["embeddings"]
    vectors = vectors.withColumn(
        "embedding", when(array_size("embedding") == width, col("embedding"))
    )
    assignments = cluster_by_threshold(vectors, "vec_id", "embedding", threshold)
    cluster_sizes = assignments.groupBy("cluster").agg(count("*").alias("cluster_size"))
    return skew_join(assignments, cluster_sizes, "cluster").select(
        "vec_id", "cluster", "cluster_size"
    )


def cluster_threshold_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the ICU features produced at each of ``MERGE_DISTANCES``, to tune the threshold for an encoder."""
    tables = ParquetTables(spark, data_dir)
    common_items = items.find_common_items(
        tables["chartevents"],
        tables["icustays"],
        tables["d_items"],
        settings.min_coverage_pct,
    )
    sweep = items.sweep_merge_distances(
        common_items,
        items.resolve_encoder(spark, settings.encoder, tables),
        MERGE_DISTANCES,
    )
    return sweep.select(
        rint(col("threshold") * 100).cast("int").alias("threshold_pct"), "*"
    ).drop("threshold")


def rare_item_nearest_feature(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Match each unmapped item to its nearest feature, to extend the feature map without reclustering."""
    store = FeatureStore.over_parquet(spark, data_dir, out_dir, settings)
    return items.find_nearest_features(
        store.tables["d_items"],
        store.feature_map(),
        store.encoder,
        settings.merge_distance,
    )


def _load_items_and_encoder(
    spark: SparkSession, data_dir: str, encoder: str
) -> tuple[DataFrame, Encoder]:
    tables = ParquetTables(spark, data_dir)
    return tables["d_items"], items.resolve_encoder(spark, encoder, tables)
