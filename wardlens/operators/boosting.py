"""Gradient-boosted tree classifiers as MLlib models. DataFrames have a 0/1 ``label`` and a ``features`` vector."""

import threading
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, posexplode, size

from wardlens.functions.names import require_columns
from wardlens.operators import kernels
from wardlens.operators.content_order import stored_in_order
from wardlens.operators.reshape import pack_columns, string_array_literal
from wardlens.operators.sparse_boosting import BinnedRows, bin_rows, fit_sparse
from wardlens.runtime.files import join_path
from wardlens.runtime.scratch import scratch_path, materialize
from wardlens.settings import DEFAULTS

# Up to this many cells, the faster job startup of MLlib's built-in fit outweighs its read and shuffle cost.
_MAX_DENSE_CELLS = 5_000_000
# ``fit_sparse`` keeps the aggregates for a whole tree level in one task; deeper trees would not fit in memory.
_MAX_SPARSE_DEPTH = 8


class TrainingSet:
    """Materialized rows from ``prepare_training_set``, reusable across model fits, including concurrent ones."""

    def __init__(self, df: DataFrame, n_rows: int, width: int):
        self.rows = df
        self.n_rows = n_rows
        self.width = width
        self._binned, self._binning = {}, threading.Lock()

    def __iter__(self) -> Iterator:
        return iter((self.rows, self.n_rows, self.width))

    def binned(self, bins: int, seed: int) -> BinnedRows:
        """Return the binned rows for ``fit_sparse``, cached per ``bins`` and ``seed``."""
        with self._binning:
            if (bins, seed) not in self._binned:
                self._binned[bins, seed] = bin_rows(*self, bins, seed)
            return self._binned[bins, seed]


def prepare_training_set(train: DataFrame, stored: bool = False) -> TrainingSet:
    """Materialize ``label`` and ``features`` so that training is reproducible across clusters and after failures.

    MLlib samples each partition to choose bin edges, and matches rows to their checkpointed residuals
    by position, so its input is ordered deterministically by value. A large dataset is not
    shuffled, since ``fit_sparse`` is order-independent. It is also not copied if ``stored`` is true, meaning it is
    read from files that do not change during training.
    """
    if not (n_rows := train.count()):
        raise ValueError("There are no labelled rows to train on")
    (n_features,) = train.select(size(vector_to_array("features"))).first()
    df = train.select("label", "features")
    if n_rows * n_features <= _MAX_DENSE_CELLS:
        df = stored_in_order(df, n_rows * n_features)
    elif not stored:
        materialized = materialize(
            df.withColumn("features", vector_to_array("features"))
        )
        df = materialized.withColumn("features", array_to_vector("features"))
    return TrainingSet(df, n_rows, n_features)


def assemble_features(
    matrix: DataFrame, key: str, label: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Keep ``key``, ``label`` and the ``carry`` columns, and assemble the rest in order into a ``features`` vector."""
    require_columns(matrix, [key, label], "The feature matrix")
    packed = pack_columns(matrix, [key, label, *carry], "features").withColumnRenamed(
        label, "label"
    )
    return packed.withColumn(
        "features", array_to_vector(col("features").cast("array<double>"))
    )


def train_gbt_leaf_budget(
    train: DataFrame | TrainingSet,
    trees: int = DEFAULTS.trees,
    rate: float = DEFAULTS.learning_rate,
    seed: int = DEFAULTS.seed,
    bins: int = DEFAULTS.bins,
) -> GBTClassificationModel:
    """Train a GBT classifier with a maximum depth of 5 (up to 32 leaves) and at least 20 training rows per leaf."""
    tree_params = {"maxDepth": 5, "minInstancesPerNode": 20}
    return _fit(
        train, maxIter=trees, stepSize=rate, seed=seed, maxBins=bins, **tree_params
    )


def train_gbt_depthwise(
    train: DataFrame | TrainingSet,
    trees: int = DEFAULTS.trees,
    rate: float = DEFAULTS.learning_rate,
    seed: int = DEFAULTS.seed,
    bins: int = DEFAULTS.bins,
    max_depth: int = 6,
) -> GBTClassificationModel:
    """Train a GBT classifier whose trees are limited only by ``max_depth``."""
    return _fit(
        train, maxIter=trees, stepSize=rate, seed=seed, maxBins=bins, maxDepth=max_depth
    )


def _fit(train: DataFrame | TrainingSet, **params) -> GBTClassificationModel:
    train = train if isinstance(train, TrainingSet) else prepare_training_set(train)
    df = train.rows
    n_cells = train.n_rows * train.width
    if n_cells > _MAX_DENSE_CELLS:
        if 0 < params["maxDepth"] <= _MAX_SPARSE_DEPTH:
            return fit_sparse(
                *train, params, train.binned(params["maxBins"], params["seed"])
            )
        df = stored_in_order(df, n_cells)
    return GBTClassifier(lossType="logistic", checkpointInterval=10, **params).fit(df)


def predict_proba(model: GBTClassificationModel, df: DataFrame) -> DataFrame:
    """Replace ``features`` with ``score``, the predicted probability of label 1."""
    scored = model.transform(df).withColumn("score", vector_to_array("probability")[1])
    return scored.select(*df.drop("features").columns, "score")


def compute_split_importance(
    spark: SparkSession, model: GBTClassificationModel, names: Sequence[str]
) -> DataFrame:
    """Return each feature's 1-based ``position``, ``name`` and ``splits``, the number of nodes that split on it.

    MLlib's built-in importance is gain-based, so split counts are read from the saved model's node table.
    """
    split_counts = (
        _load_tree_nodes(spark, model)
        .filter("left >= 0")
        .groupBy(col("feature").alias("index"))
        .count()
    )
    features = spark.range(1).select(
        posexplode(string_array_literal(names)).alias("index", "name")
    )
    return features.join(split_counts, "index", "left").select(
        (col("index") + 1).alias("position"),
        "name",
        coalesce("count", lit(0)).alias("splits"),
    )


def explain_scores(model: GBTClassificationModel, df: DataFrame) -> DataFrame:
    """Run ``predict_proba`` and decompose each score's log odds into ``base`` and per-feature ``contributions``.

    A node's value is its tree's mean output over the training rows that reach it. ``base`` is the sum of the
    root values, and each split on the decision path attributes the change in value to the split feature.
    """
    nodes = (
        _load_tree_nodes(df.sparkSession, model)
        .toArrow()
        .sort_by([("tree", "ascending"), ("node", "ascending")])
    )
    compute_contributions = partial(kernels.path_credits, nodes=nodes)

    @arrow_udf("array<double>")
    def contributions_udf(features: pa.Array) -> pa.Array:
        return compute_contributions(features)

    base_value = float(nodes["value"].to_numpy()[nodes["node"].to_numpy() == 0].sum())
    explained = df.withColumns(
        {
            "base": lit(base_value),
            "contributions": contributions_udf(vector_to_array("features")),
        }
    )
    return predict_proba(model, explained)


def _load_tree_nodes(spark: SparkSession, model: GBTClassificationModel) -> DataFrame:
    """Load the nodes of every tree. ``value`` is in log odds, which are twice MLlib's margin."""
    model_path = scratch_path(spark, "model")
    model.write().session(spark).save(model_path)
    weights = ", ".join(f"{weight!r}D" for weight in model.treeWeights)
    return spark.read.parquet(join_path(model_path, "data")).selectExpr(
        "treeID as tree",
        "nodeData.id as node",
        "nodeData.leftChild as left",
        "nodeData.rightChild as right",
        "nodeData.split.featureIndex as feature",
        "get(nodeData.split.leftCategoriesOrThreshold, 0) as threshold",
        f"2 * array({weights})[treeID] * nodeData.prediction as value",
    )


def log_loss_by_tree(model: GBTClassificationModel, df: DataFrame) -> list[float]:
    """Compute the mean log loss on ``df`` after each boosting iteration, in one pass."""
    eval_data = df.select(col("label").cast("double"), "features")
    # MLlib's logistic loss is twice the negative log-likelihood.
    return [loss / 2 for loss in model.evaluateEachIteration(eval_data)]
