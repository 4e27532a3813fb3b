"""Jobs that train and evaluate the mortality models. Each materializes the feature blocks first if needed."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators.boosting import predict_proba
from wardlens.operators.metrics import calibration
from wardlens.plans import experiments, models, monitoring
from wardlens.plans.cohort import split_by_date
from wardlens.plans.first_day import build_first_day_blocks
from wardlens.plans.matrix import Blocks
from wardlens.plans.models import Dataset, RiskModel, fit_depth_limit, fit_leaf_budget
from wardlens.plans.store import FeatureStore
from wardlens.runtime.files import join_path
from wardlens.settings import DEFAULTS, Settings
from wardlens.sources.formats import scan_parquet, sink_parquet


def train_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train both models and report dataset size, test metrics and the top five features by split count."""
    return models.train_and_evaluate(
        *_load_cohort_and_blocks(spark, data_dir, out_dir, settings), settings
    )


def train_leaf_budget_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train the leaf-limited model and score every labelled admission."""
    dataset = Dataset.of(
        *_load_cohort_and_blocks(spark, data_dir, out_dir, settings), settings
    )
    return predict_proba(fit_leaf_budget(dataset.training_set, settings), dataset.rows)


def train_depth_limit_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train the depth-limited model and score every labelled admission."""
    dataset = Dataset.of(
        *_load_cohort_and_blocks(spark, data_dir, out_dir, settings), settings
    )
    return predict_proba(fit_depth_limit(dataset.training_set, settings), dataset.rows)


def split_importance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank all features by split count in the leaf-limited model."""
    dataset = Dataset.of(
        *_load_cohort_and_blocks(spark, data_dir, out_dir, settings), settings
    )
    return models.rank_features(
        spark, fit_leaf_budget(dataset.training_set, settings), dataset.catalog
    )


def risk_calibration(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare predicted and observed mortality by risk decile for the leaf-limited model on the test set."""
    dataset = Dataset.of(
        *_load_cohort_and_blocks(spark, data_dir, out_dir, settings), settings
    )
    predictions = predict_proba(
        fit_leaf_budget(dataset.training_set, settings), dataset.test
    )
    return calibration(predictions, "hadm_id", "label", "score").withColumnRenamed(
        "n_positive", "n_deaths"
    )


def score_new_admissions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score new admissions and write the results, first training and saving a model on historical data if needed."""
    store = FeatureStore.over_parquet(spark, data_dir, out_dir, settings)
    model, new_admissions, blocks = _load_or_train_history_model(store)
    scores_path = join_path(store.out_dir, "scores.parquet")
    sink_parquet(model.score(new_admissions, blocks), scores_path)
    return scan_parquet(spark, scores_path)


def subgroup_performance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Evaluate the saved model on new admissions by gender, age band, admission type and insurance."""
    store = FeatureStore.over_parquet(spark, data_dir, out_dir, settings)
    return monitoring.evaluate_subgroups(*_load_or_train_history_model(store))


def explain_risk_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the saved model's score and per-feature log-odds contributions for each new admission."""
    model, new_admissions, blocks = _load_or_train_history_model(
        FeatureStore.over_parquet(spark, data_dir, out_dir, settings)
    )
    return model.explain(new_admissions, blocks)


def first_day_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train and score on each admission's first 24 hours only, so leakage from later data cannot inflate test metrics."""
    store = FeatureStore.over_parquet(spark, data_dir, out_dir, settings)
    blocks = build_first_day_blocks(
        store.tables, store.feature_map(), settings.lab_panel
    )
    dataset = Dataset.of(store.tables["admissions"], blocks, settings)
    return predict_proba(fit_leaf_budget(dataset.training_set, settings), dataset.rows)


def cross_validated_auc(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute out-of-fold scores for every admission, to assess sensitivity to the train/test split."""
    return experiments.cross_validate(
        *_load_cohort_and_blocks(spark, data_dir, out_dir, settings), settings
    )


def block_ablation_auc(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare test performance using lab, diagnosis or ICU features alone, and all features combined."""
    return experiments.ablate_blocks(
        *_load_cohort_and_blocks(spark, data_dir, out_dir, settings), settings
    )


def tune_boosting(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Tune tree depth and learning rate on the validation set, and test only the best configuration."""
    return experiments.tune_hyperparameters(
        *_load_cohort_and_blocks(spark, data_dir, out_dir, settings), settings
    )


def log_loss_by_round(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the depth-limited model's training and test log loss per boosting round, to tune the tree count."""
    return experiments.compute_learning_curve(
        *_load_cohort_and_blocks(spark, data_dir, out_dir, settings), settings
    )


def _load_or_train_history_model(
    store: FeatureStore,
) -> tuple[RiskModel, DataFrame, Blocks]:
    """Load the model trained on historical admissions and return it with the new admissions and feature blocks.

    The model is trained and saved only if the output directory has no model matching the current settings.
    """
    cohort, blocks = store.cohort_and_blocks()
    history, new_admissions = split_by_date(cohort, store.settings.history_end)
    model_path = join_path(store.out_dir, "history_model")
    model_settings = store.model_settings()
    if RiskModel.changes_since_saved(store.spark, model_path, model_settings) != []:
        RiskModel.fit(history, blocks, store.settings).save(
            store.spark, model_path, model_settings
        )
    return RiskModel.load(store.spark, model_path), new_admissions, blocks


def _load_cohort_and_blocks(
    spark: SparkSession, data_dir: str, out_dir: str | None, settings: Settings
) -> tuple[DataFrame, Blocks]:
    return FeatureStore.over_parquet(
        spark, data_dir, out_dir, settings
    ).cohort_and_blocks()
