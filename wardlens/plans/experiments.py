"""Experiments that assess the reliability of the models' test metrics. Independent fits run concurrently."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import product

from pyspark.ml.feature import VectorSlicer
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from wardlens.operators.boosting import (
    prepare_training_set,
    log_loss_by_tree,
    predict_proba,
)
from wardlens.operators.metrics import roc_auc
from wardlens.operators.splits import stratified_folds, stratified_split
from wardlens.plans.cohort import get_labelled_cases
from wardlens.plans.matrix import Blocks
from wardlens.plans.models import (
    Dataset,
    evaluate_auc,
    fit_depth_limit,
    fit_leaf_budget,
    materialize_training_rows,
)
from wardlens.runtime.scratch import checkpoint_table
from wardlens.runtime.session import run_concurrently, create_small_dataframe
from wardlens.settings import DEFAULTS, Settings


def cross_validate(
    cohort: DataFrame, blocks: Blocks, settings: Settings = DEFAULTS, n_folds: int = 5
) -> DataFrame:
    """Return each labelled admission's ``fold``, out-of-fold ``score`` and ``fold_auc``."""
    cases = stratified_folds(
        get_labelled_cases(cohort), "hadm_id", "label", n_folds, settings.seed
    )
    features_df = materialize_training_rows(cases, blocks)

    def score_fold(fold: int) -> DataFrame:
        is_held_out = col("fold") == fold
        return checkpoint_table(
            predict_proba(
                fit_leaf_budget(features_df.filter(~is_held_out), settings),
                features_df.filter(is_held_out),
            )
        )

    fold_predictions = run_concurrently(
        cohort.sparkSession,
        [partial(score_fold, fold) for fold in range(1, n_folds + 1)],
    )
    scored_df = reduce(DataFrame.union, fold_predictions)
    auc_by_fold = roc_auc(scored_df, "label", "score", by=["fold"]).selectExpr(
        "fold", "auc as fold_auc"
    )
    return scored_df.join(broadcast(auc_by_fold), "fold").select(
        *scored_df.columns, "fold_auc"
    )


def ablate_blocks(
    cohort: DataFrame, blocks: Blocks, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the leaf-budget model's test AUC for each feature block alone and for ``all``, on the same split."""
    dataset = Dataset.of(cohort, blocks, settings)
    n_train = dataset.train.count()
    n_test = dataset.test.count()

    def evaluate_block(block: str) -> tuple:
        indices = [
            index
            for index, feature in enumerate(dataset.catalog)
            if block in (feature.block, "all")
        ]
        auc = None
        if indices:
            slicer = VectorSlicer(
                inputCol="all_features", outputCol="features", indices=indices
            )
            sliced_df = slicer.transform(
                dataset.rows.withColumnRenamed("features", "all_features")
            ).drop("all_features")
            block_dataset = Dataset(
                sliced_df, [dataset.catalog[index] for index in indices]
            )
            auc = evaluate_auc(
                fit_leaf_budget(block_dataset.training_set, settings),
                block_dataset.test,
            )
        return block, len(indices), n_train, n_test, auc

    spark = cohort.sparkSession
    results = run_concurrently(
        spark, [partial(evaluate_block, block) for block in (*blocks, "all")]
    )
    return create_small_dataframe(
        spark,
        results,
        "block string, n_features int, n_train bigint, n_test bigint, auc double",
    )


def tune_hyperparameters(
    cohort: DataFrame,
    blocks: Blocks,
    settings: Settings = DEFAULTS,
    max_depths: Sequence[int] = (3, 6),
    learning_rates: Sequence[float] = (0.05, 0.1),
) -> DataFrame:
    """Grid search the depth-limited model on a validation split, scoring only the best model on the test set."""
    split_cases = partial(
        stratified_split,
        key="hadm_id",
        label="label",
        test_size=settings.test_size,
        seed=settings.seed,
    )
    outer_split = checkpoint_table(split_cases(get_labelled_cases(cohort)))
    inner_split = split_cases(
        outer_split.filter("split = 'train'").drop("split")
    ).replace({"train": "fit", "test": "validation"})
    features_df = materialize_training_rows(
        inner_split.union(outer_split.filter("split = 'test'")), blocks
    )
    fit_df, validation_df, test_df = (
        features_df.filter(col("split") == split_name)
        for split_name in ("fit", "validation", "test")
    )
    training_set = prepare_training_set(fit_df, stored=True)

    def run_trial(max_depth: int, learning_rate: float) -> tuple:
        model = fit_depth_limit(
            training_set, replace(settings, learning_rate=learning_rate), max_depth
        )
        return model, evaluate_auc(model, validation_df)

    spark = cohort.sparkSession
    param_grid = sorted(product(max_depths, learning_rates))
    trials = dict(
        zip(
            param_grid,
            run_concurrently(
                spark, [partial(run_trial, *params) for params in param_grid]
            ),
        )
    )
    best_params = max(param_grid, key=lambda params: trials[params][1] or 0)
    split_sizes = fit_df.count(), validation_df.count()
    return create_small_dataframe(
        spark,
        [
            (
                *params,
                *split_sizes,
                auc,
                params == best_params,
                evaluate_auc(model, test_df) if params == best_params else None,
            )
            for params, (model, auc) in trials.items()
        ],
        "max_depth int, learning_rate double, n_fit bigint, n_validation bigint, validation_auc double, "
        "chosen boolean, test_auc double",
    )


def compute_learning_curve(
    cohort: DataFrame, blocks: Blocks, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the depth-limited model's train and test log loss after each tree and flag the ``best`` tree count."""
    dataset = Dataset.of(cohort, blocks, settings)
    model = fit_depth_limit(dataset.training_set, settings)
    train_losses = log_loss_by_tree(model, dataset.train)
    test_losses = log_loss_by_tree(model, dataset.test)
    split_sizes = dataset.train.count(), dataset.test.count()
    best_n_trees = test_losses.index(min(test_losses)) + 1
    return create_small_dataframe(
        cohort.sparkSession,
        [
            (n_trees, *split_sizes, *losses, n_trees == best_n_trees)
            for n_trees, losses in enumerate(zip(train_losses, test_losses), 1)
        ],
        "n_trees int, n_train bigint, n_test bigint, train_loss double, test_loss double, best boolean",
    )
