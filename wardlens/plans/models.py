"""Train and evaluate the two mortality models, and persist one for scoring new admissions."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wardlens.operators.boosting import (
    TrainingSet,
    explain_scores,
    prepare_training_set,
    predict_proba,
    compute_split_importance,
    train_gbt_depthwise,
    train_gbt_leaf_budget,
)
from wardlens.operators.metrics import roc_auc
from wardlens.operators.rows import top_k
from wardlens.operators.splits import stratified_split
from wardlens.plans.cohort import filter_identified_admissions, get_labelled_cases
from wardlens.plans.layout import (
    align_to_layout,
    derive_feature_layout,
    load_layout,
    save_layout,
)
from wardlens.plans.matrix import Blocks, Feature, build_feature_catalog, with_features
from wardlens.runtime.files import FileSystems, join_path
from wardlens.runtime.scratch import materialize
from wardlens.runtime.session import run_concurrently
from wardlens.settings import DEFAULTS, Settings
from wardlens.sources.schemas import LABEL_COLUMN

_MODEL_SETTINGS_FILE = "_settings.json"


def with_feature_vectors(cases: DataFrame, blocks: Blocks) -> DataFrame:
    """Add each admission's ``features`` as an MLlib vector."""
    return with_features(cases, blocks).withColumn(
        "features", array_to_vector("features")
    )


def materialize_training_rows(cases: DataFrame, blocks: Blocks) -> DataFrame:
    """Materialize ``cases`` with their features so counts and labels can be read without loading the vectors."""
    return materialize(with_features(materialize(cases), blocks)).withColumn(
        "features", array_to_vector("features")
    )


@dataclass(frozen=True)
class Dataset:
    """Labelled admissions (``hadm_id``, ``label``, ``split``, ``features``) and their feature catalog."""

    rows: DataFrame
    catalog: Sequence[Feature]

    @classmethod
    def of(
        cls, cohort: DataFrame, blocks: Blocks, settings: Settings = DEFAULTS
    ) -> "Dataset":
        """Build a dataset, running the stratified split on just the ID and label columns before joining features."""
        cases = stratified_split(
            get_labelled_cases(cohort),
            "hadm_id",
            "label",
            settings.test_size,
            settings.seed,
        )
        return cls(
            materialize_training_rows(cases, blocks), build_feature_catalog(blocks)
        )

    @property
    def train(self) -> DataFrame:
        """The training split."""
        return self.rows.filter("split = 'train'")

    @cached_property
    def training_set(self) -> TrainingSet:
        """The training split, prepared for fitting. Reuses ``materialize_training_rows`` output without copying it."""
        return prepare_training_set(self.train, stored=True)

    @property
    def test(self) -> DataFrame:
        """The held-out test split."""
        return self.rows.filter("split = 'test'")


def fit_leaf_budget(
    train: DataFrame | TrainingSet, settings: Settings = DEFAULTS
) -> GBTClassificationModel:
    """Fit the leaf-budget GBT mortality model."""
    return train_gbt_leaf_budget(
        train, settings.trees, settings.learning_rate, settings.seed, settings.bins
    )


def fit_depth_limit(
    train: DataFrame | TrainingSet, settings: Settings = DEFAULTS, max_depth: int = 6
) -> GBTClassificationModel:
    """Fit the depth-limited GBT mortality model."""
    return train_gbt_depthwise(
        train,
        settings.trees,
        settings.learning_rate,
        settings.seed,
        settings.bins,
        max_depth,
    )


def evaluate_auc(model: GBTClassificationModel, df: DataFrame) -> float | None:
    """Return the model's exact ROC AUC on ``df``, or None if either class is missing."""
    return roc_auc(predict_proba(model, df), "label", "score").first().auc


def rank_features(
    spark: SparkSession, model: GBTClassificationModel, catalog: Sequence[Feature]
) -> DataFrame:
    """Rank all features by split count, breaking ties by position, and include the model's ``total_splits``."""
    split_counts = compute_split_importance(
        spark, model, [feature.name for feature in catalog]
    )
    ranked_df = top_k(split_counts, "splits", len(catalog), "position")
    total_splits = F.sum("splits").over(Window.partitionBy())
    return ranked_df.select(
        "position", "name", "splits", total_splits.alias("total_splits"), "rank"
    )


def train_and_evaluate(
    cohort: DataFrame, blocks: Blocks, settings: Settings = DEFAULTS, top_n: int = 5
) -> DataFrame:
    """Train and evaluate both models on the same train/test split.

    Return the leaf-budget model's ``top_n`` features, with dataset statistics and each model's test AUC.
    """
    spark = cohort.sparkSession
    dataset = Dataset.of(cohort, blocks, settings)
    fit_tasks = [
        partial(fit, dataset.training_set, settings)
        for fit in (fit_leaf_budget, fit_depth_limit)
    ]
    leaf_budget_model, depth_limit_model = run_concurrently(spark, fit_tasks)
    n_rows, positive_rate, n_test = dataset.rows.selectExpr(
        "count(*)", "avg(label)", "count_if(split = 'test')"
    ).first()
    return (
        rank_features(spark, leaf_budget_model, dataset.catalog)
        .filter(col("rank") <= top_n)
        .select(
            "rank",
            col("name").alias("feature"),
            "splits",
            lit(n_rows).cast("bigint").alias("n_rows"),
            lit(len(dataset.catalog)).alias("n_features"),
            lit(positive_rate).alias("positive_rate"),
            lit(n_test).cast("bigint").alias("n_test"),
            lit(evaluate_auc(leaf_budget_model, dataset.test))
            .cast("double")
            .alias("auc_leaf_budget"),
            lit(evaluate_auc(depth_limit_model, dataset.test))
            .cast("double")
            .alias("auc_depth_limit"),
        )
    )


@dataclass(frozen=True)
class RiskModel:
    """A fitted GBT model and the feature layout it expects."""

    trees: GBTClassificationModel
    layout: Sequence[Feature]

    def __post_init__(self):
        if self.trees.numFeatures != len(self.layout):
            raise ValueError(
                f"The trees take {self.trees.numFeatures} features, the layout has {len(self.layout)}"
            )

    @classmethod
    def fit(
        cls, history: DataFrame, blocks: Blocks, settings: Settings = DEFAULTS
    ) -> "RiskModel":
        """Train on all labelled admissions in ``history``, using a feature layout derived from ``history`` only."""
        layout = derive_feature_layout(history, blocks)
        train = materialize_training_rows(
            get_labelled_cases(history), align_to_layout(blocks, layout)
        )
        return cls(
            fit_leaf_budget(prepare_training_set(train, stored=True), settings), layout
        )

    def save(
        self, spark: SparkSession, path: str, training_config: Mapping | None = None
    ) -> None:
        """Save the model, layout and training config under ``path``, overwriting any existing model."""
        fs = FileSystems(spark)
        settings_path = join_path(path, _MODEL_SETTINGS_FILE)
        fs.write_note(settings_path, "")
        self.trees.write().overwrite().save(join_path(path, "trees"))
        save_layout(spark, self.layout, join_path(path, "layout"))
        fs.write_note(settings_path, json.dumps(training_config or {}))

    @staticmethod
    def changes_since_saved(
        spark: SparkSession, path: str, training_config: Mapping
    ) -> list[str] | None:
        """Return the ``training_config`` keys whose values differ from the saved ones, or None if no complete save exists."""
        if not (
            settings_json := FileSystems(spark).read_note(
                join_path(path, _MODEL_SETTINGS_FILE)
            )
        ):
            return None
        saved_config = json.loads(settings_json)
        return [
            key
            for key, value in json.loads(json.dumps(training_config)).items()
            if saved_config.get(key) != value
        ]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RiskModel":
        """Load a model written by ``save``."""
        gbt_model = GBTClassificationModel.load(join_path(path, "trees"))
        return cls(gbt_model, load_layout(spark, join_path(path, "layout")))

    def score(
        self, admissions: DataFrame, blocks: Blocks, carry: Sequence[str] = ()
    ) -> DataFrame:
        """Predict mortality probability as ``score``, passing through ``hadm_id``, ``label`` and the ``carry`` columns."""
        cases = filter_identified_admissions(admissions).select(
            "hadm_id", col(LABEL_COLUMN).alias("label"), *carry
        )
        return predict_proba(
            self.trees,
            with_feature_vectors(cases, align_to_layout(blocks, self.layout)),
        )

    def explain(self, admissions: DataFrame, blocks: Blocks) -> DataFrame:
        """Return ``hadm_id`` and ``score``, with the log odds decomposed into ``base`` and ``contributions`` in layout order."""
        features_df = with_feature_vectors(
            filter_identified_admissions(admissions).select("hadm_id"),
            align_to_layout(blocks, self.layout),
        )
        return explain_scores(self.trees, features_df).select(
            "hadm_id", "score", "base", "contributions"
        )
