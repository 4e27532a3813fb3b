"""Test models on held-out rows of a synthetic cohort with a known signal, which needs only a few trees to learn."""

import math
import re
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor, wait
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.support import assert_rows_equal, get_data_dir, to_sorted_rows, run_sql
from wardlens.jobs import cohort as cohort_jobs
from wardlens.jobs import matrix_sql
from wardlens.jobs import models as model_jobs
from wardlens.operators.boosting import (
    explain_scores,
    prepare_training_set,
    log_loss_by_tree,
    predict_proba,
)
from wardlens.plans import experiments
from wardlens.plans.models import (
    Dataset,
    RiskModel,
    fit_leaf_budget,
    rank_features,
    train_and_evaluate,
)
from wardlens.settings import Settings

SETTINGS = Settings(trees=4)


@pytest.fixture(scope="module")
def study(table):
    """Return a cohort and feature blocks where only high urea and one diagnosis predict mortality."""
    rng = np.random.default_rng(0)
    urea, noise, pulse = rng.normal(size=(3, 1500)).tolist()
    sepsis = (rng.random(1500) < 0.2).astype(int).tolist()
    labels = [
        int(level + 1.5 * flag + rng.normal(scale=0.3) > 1.2)
        for level, flag in zip(urea, sepsis)
    ]
    admissions = [(n, n, label) for n, label in enumerate(labels)] + [
        (1, 1, None),
        (2, 2, 7),
        (3, 3, labels[3]),
    ]
    blocks = {
        "labs": table(
            "hadm_id bigint, BUN_mean double, BUN_std double",
            *zip(range(1500), urea, noise),
        ),
        "diagnoses": table(
            "hadm_id bigint, CCS_2 tinyint, CCS_3 tinyint",
            *zip(range(1500), sepsis, [0] * 1500),
        ),
        "icu": table(
            "hadm_id bigint, HR_mean double", *zip(range(500), pulse)
        ).selectExpr("*", "HR_mean as HR_min", "HR_mean as HR_max"),
    }
    return (
        table(
            "subject_id bigint, hadm_id bigint, hospital_expire_flag int", *admissions
        ),
        blocks,
    )


@pytest.fixture(scope="module")
def data(study) -> Dataset:
    return Dataset.of(*study, SETTINGS)


@pytest.fixture(scope="module")
def model(data):
    return fit_leaf_budget(data.train, SETTINGS)


def pairwise_auc(rows: list) -> float:
    positives, negatives = (
        np.array([row.score for row in rows if row.label == label]) for label in (1, 0)
    )
    return float((np.sign(positives[:, None] - negatives).mean() + 1) / 2)


def test_both_models_learn_synthetic_signal(study, data, model):
    report = sorted(train_and_evaluate(*study, SETTINGS).collect())
    top_row = report[0]
    assert [row.rank for row in report] == [1, 2, 3, 4, 5]
    assert (top_row.feature, top_row.n_rows, top_row.n_features, top_row.n_test) == (
        "BUN_mean",
        1501,
        7,
        301,
    )
    assert min(top_row.auc_leaf_budget, top_row.auc_depth_limit) > 0.93
    assert top_row.auc_leaf_budget == pytest.approx(
        pairwise_auc(predict_proba(model, data.test).collect())
    )


def test_split_counts_match_model_debug_string(spark, data, model):
    expected = Counter(
        int(index) + 1
        for index in re.findall(r"If \(feature (\d+) ", model.toDebugString)
    )
    ranked = sorted(
        rank_features(spark, model, data.catalog).collect(), key=lambda row: row.rank
    )
    assert {row.position: row.splits for row in ranked} == {
        position: expected[position] for position in range(1, 8)
    }
    assert [row.position for row in ranked] == sorted(
        range(1, 8), key=lambda position: -expected[position]
    )
    assert {row.total_splits for row in ranked} == {expected.total()}


def test_trees_respect_max_leaves_and_min_leaf_size(data, model):
    leaf_ids = np.array(
        [
            row.leaf
            for row in model.copy().setLeafCol("leaf").transform(data.train).collect()
        ]
    )
    for tree_leaf_ids in leaf_ids.T:
        assert (
            len(Counter(tree_leaf_ids)) <= 32
            and min(Counter(tree_leaf_ids).values()) >= 20
        )


def test_final_log_loss_matches_predictions(data, model):
    rows = predict_proba(model, data.test).collect()
    expected = np.mean(
        [-math.log(row.score if row.label else 1 - row.score) for row in rows]
    )
    assert log_loss_by_tree(model, data.test)[-1] == pytest.approx(expected)


def test_model_is_independent_of_test_rows_and_partitioning(study, data, model):
    cohort_df, blocks = study
    test_only_ids = {row.hadm_id for row in data.test.collect()} - {
        row.hadm_id for row in data.train.collect()
    }
    new_bun = when(col("hadm_id").isin(test_only_ids), 99.0).otherwise(col("BUN_mean"))
    perturbed = Dataset.of(
        cohort_df.repartition(3),
        {**blocks, "labs": blocks["labs"].withColumn("BUN_mean", new_bun)},
    )
    assert_rows_equal(
        predict_proba(fit_leaf_budget(perturbed.train, SETTINGS), data.rows),
        predict_proba(model, data.rows),
    )


def test_training_on_large_dataset_is_independent_of_partitioning(spark, configure):
    features = [
        xxhash64(expr("if(id % 3 = 0, 0, id)"), lit(n)) / 2.0**63 for n in range(40)
    ]
    label = (features[0] + features[1] * features[2] > 0.3).cast("int")
    df = spark.range(90_000).select(
        label.alias("label"), array_to_vector(array(features)).alias("features")
    )
    scores = []
    for n_partitions in (4, 7):
        configure("spark.sql.shuffle.partitions", n_partitions)
        training_set = prepare_training_set(df.repartition(n_partitions))
        sizes = [
            size
            for _, size in training_set.rows.groupBy(spark_partition_id())
            .count()
            .collect()
        ]
        assert len(sizes) == 4 and sum(sizes) == 90_000 and max(sizes) < 23_250
        scores.append(
            predict_proba(
                fit_leaf_budget(training_set, Settings(trees=2)), df
            ).toArrow()["score"]
        )
    assert np.allclose(*scores, rtol=0, atol=1e-12)


def test_contributions_sum_to_log_odds_and_identify_predictive_features(data, model):
    rows = explain_scores(model, data.train).collect()
    contributions = np.array([row.contributions for row in rows])
    scores = np.array([row.score for row in rows])
    log_odds = np.log(scores / (1 - scores))
    assert np.allclose([row.base for row in rows], log_odds.mean())
    assert np.allclose(
        rows[0].base + contributions.sum(axis=1), log_odds
    ) and np.allclose(contributions.mean(axis=0), 0)
    assert (
        np.abs(contributions).sum(axis=0).argsort()[-2:].tolist() == [2, 0]
        and not contributions[:, 3].any()
    )


def test_training_recovers_from_lost_cached_partitions(spark, data):
    """Simulate executor loss by repeatedly evicting all cached RDDs during training."""
    settings = Settings(trees=13)
    context = spark.sparkContext._jsc
    with ThreadPoolExecutor(max_workers=1) as pool:
        fit_future = pool.submit(fit_leaf_budget, data.train, settings)
        while wait([fit_future], timeout=0.2).not_done:
            for rdd_id in context.getPersistentRDDs():
                context.env().blockManager().master().removeRdd(rdd_id, True)
    baseline_model = fit_leaf_budget(data.train, settings)
    assert_rows_equal(
        predict_proba(fit_future.result(), data.test),
        predict_proba(baseline_model, data.test),
    )


def test_training_rejects_empty_dataset(data):
    with pytest.raises(ValueError, match="no labelled rows"):
        fit_leaf_budget(data.train.limit(0), SETTINGS)


def test_loaded_model_scores_are_unchanged_by_new_feature_columns(
    spark, study, tmp_path
):
    cohort_df, blocks = study
    fitted_model = RiskModel.fit(cohort_df.filter("hadm_id >= 300"), blocks, SETTINGS)
    assert "CCS_3" not in [feature.name for feature in fitted_model.layout]
    fitted_model.save(spark, tmp_path)
    holdout_df = cohort_df.filter("hadm_id < 300")
    extended_blocks = {
        **blocks,
        "diagnoses": blocks["diagnoses"].select(
            lit(1).cast("tinyint").alias("CCS_1"), "*"
        ),
    }
    scores = (
        RiskModel.load(spark, tmp_path).score(holdout_df, extended_blocks).collect()
    )
    assert_rows_equal(scores, fitted_model.score(holdout_df, blocks))
    assert len(scores) == 303 and pairwise_auc(scores) > 0.93


def test_cross_validation_scores_every_row_out_of_fold(study):
    predictions = experiments.cross_validate(*study, SETTINGS).collect()
    assert len(predictions) == 1501
    for fold in range(1, 6):
        fold_rows = [row for row in predictions if row.fold == fold]
        assert (
            fold_rows[0].fold_auc == pytest.approx(pairwise_auc(fold_rows))
            and fold_rows[0].fold_auc > 0.93
        )


def test_ablation_identifies_predictive_blocks(study):
    results = {
        row.block: row for row in experiments.ablate_blocks(*study, SETTINGS).collect()
    }
    assert {block: row.n_features for block, row in results.items()} == {
        "labs": 2,
        "diagnoses": 2,
        "icu": 3,
        "all": 7,
    }
    assert (
        results["all"].auc
        > results["labs"].auc
        > results["diagnoses"].auc
        > 0.6
        > results["icu"].auc
    )


def test_tuning_evaluates_only_best_trial_on_test_set(study):
    trials = experiments.tune_hyperparameters(*study, SETTINGS).collect()
    best = min(
        trials,
        key=lambda trial: (-trial.validation_auc, trial.max_depth, trial.learning_rate),
    )
    assert [
        trial for trial in trials if trial.chosen or trial.test_auc is not None
    ] == [best]
    assert (len(trials), best.n_fit, best.n_validation) == (
        4,
        960,
        240,
    ) and best.test_auc > 0.9


def test_training_loss_decreases_with_each_tree(study):
    curve = sorted(experiments.compute_learning_curve(*study, SETTINGS).collect())
    assert [row.n_trees for row in sorted(curve, key=lambda row: -row.train_loss)] == [
        1,
        2,
        3,
        4,
    ]
    assert [row for row in curve if row.best] == [
        min(curve, key=lambda row: row.test_loss)
    ]


@pytest.fixture(scope="module")
def run_job(spark, tmp_path_factory):
    out_dir = str(tmp_path_factory.mktemp("outputs"))
    return lambda job: job(spark, get_data_dir("sf0.01"), out_dir, SETTINGS)


@pytest.mark.parametrize(
    "job",
    [
        model_jobs.train_leaf_budget_model,
        model_jobs.train_depth_limit_model,
        model_jobs.first_day_model,
    ],
)
def test_scoring_jobs_use_same_train_test_split(spark, run_job, job):
    predictions = run_job(job).collect()
    assert_rows_equal(
        [row[:3] for row in predictions],
        cohort_jobs.stratified_split(spark, get_data_dir("sf0.01")),
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_calibration_job_covers_all_test_rows(spark, run_job):
    deciles = sorted(run_job(model_jobs.risk_calibration).collect())
    test_rows = to_sorted_rows(
        cohort_jobs.stratified_split(spark, get_data_dir("sf0.01")).filter(
            "split = 'test'"
        )
    )
    assert sum(row.n_rows for row in deciles) == len(test_rows)
    assert sum(row.n_deaths for row in deciles) == sum(
        label for _, label, _ in test_rows
    )
    assert all(
        lower.max_score <= upper.min_score for lower, upper in zip(deciles, deciles[1:])
    )


@pytest.fixture(scope="module")
def catalog() -> list[dict]:
    return run_sql(matrix_sql.FEATURE_CATALOG, get_data_dir("sf0.01")).to_pylist()


@pytest.fixture(scope="module")
def sides(spark) -> Counter:
    return Counter(
        row.split
        for row in cohort_jobs.stratified_split(spark, get_data_dir("sf0.01")).collect()
    )


def test_report_lists_top_ranked_features(run_job, catalog, sides):
    ranked = sorted(
        run_job(model_jobs.split_importance).collect(), key=lambda row: row.rank
    )
    assert_rows_equal(
        [row[:2] for row in ranked],
        [(feature["position"], feature["name"]) for feature in catalog],
    )
    assert (
        sum(row.splits for row in ranked)
        == ranked[0].total_splits
        <= 31 * SETTINGS.trees
    )
    report_df = run_job(model_jobs.train_and_evaluate)
    expected = [
        (row.rank, row.name, row.splits, sides.total(), len(catalog), sides["test"])
        for row in ranked[:5]
    ]
    assert_rows_equal(
        report_df.select("rank", "feature", "splits", "n_rows", "n_features", "n_test"),
        expected,
    )


def test_ablation_job_uses_every_column_of_each_block(run_job, catalog, sides):
    feature_counts = Counter(feature["block"] for feature in catalog) + Counter(
        all=len(catalog)
    )
    results_df = (
        run_job(model_jobs.block_ablation_auc).filter("auc between 0 and 1").drop("auc")
    )
    assert_rows_equal(
        results_df,
        [(*entry, sides["train"], sides["test"]) for entry in feature_counts.items()],
    )


def test_tuning_job_splits_training_rows_into_fit_and_validation(run_job, sides):
    trials = run_job(model_jobs.tune_boosting).collect()
    assert_rows_equal(
        [trial[:2] for trial in trials], [(3, 0.05), (3, 0.1), (6, 0.05), (6, 0.1)]
    )
    assert {trial.n_fit + trial.n_validation for trial in trials} == {sides["train"]}


def test_log_loss_job_reports_every_boosting_round(run_job, sides):
    curve = sorted(
        run_job(model_jobs.log_loss_by_round).collect(), key=lambda row: -row.train_loss
    )
    assert [row[:3] for row in curve] == [
        (index + 1, sides["train"], sides["test"]) for index in range(SETTINGS.trees)
    ]


def test_cross_validation_job_reports_auc_per_fold(run_job, sides):
    predictions = run_job(model_jobs.cross_validated_auc).collect()
    assert len(predictions) == sides.total()
    for fold, auc in {(row.fold, row.fold_auc) for row in predictions}:
        assert auc == pytest.approx(
            pairwise_auc([row for row in predictions if row.fold == fold])
        )


def test_first_day_model_ignores_later_readings(spark, run_job, tmp_path):
    data_dir = Path(get_data_dir("sf0.01"))
    admissions_df, stays_df = (
        spark.read.parquet(str(data_dir / f"{name}.parquet"))
        for name in ("admissions", "icustays")
    )
    lookups = {
        "labevents": ("hadm_id", admissions_df),
        "chartevents": ("stay_id", admissions_df.join(stays_df, "hadm_id")),
    }
    for path in data_dir.glob("*.parquet"):
        if path.stem not in lookups:
            (tmp_path / path.name).symlink_to(path)
            continue
        join_key, lookup_df = lookups[path.stem]
        latest_admittime_df = lookup_df.groupBy(join_key).agg(
            F.max("admittime").alias("at")
        )
        readings_df = spark.read.parquet(str(path)).join(
            latest_admittime_df, join_key, "left"
        )
        perturbed_value = expr(
            "if(charttime >= at + interval 24 hours, 3 * valuenum + 1000, valuenum)"
        )
        readings_df.withColumn("valuenum", perturbed_value).drop("at").write.parquet(
            str(tmp_path / path.name)
        )
    assert_rows_equal(
        model_jobs.first_day_model(spark, tmp_path, settings=SETTINGS),
        run_job(model_jobs.first_day_model),
    )


def test_subgroup_metrics_and_explanations_use_saved_model(spark, run_job, monkeypatch):
    predictions = run_job(model_jobs.score_new_admissions).collect()
    monkeypatch.delattr(RiskModel, "fit")
    explanations = run_job(model_jobs.explain_risk_scores).collect()
    assert_rows_equal(
        [row[:2] for row in explanations],
        [(row.hadm_id, row.score) for row in predictions],
    )
    assert all(
        row.score
        == pytest.approx(1 / (1 + math.exp(-row.base - sum(row.contributions))))
        for row in explanations
    )

    predictions_by_key = {row[:2]: row for row in predictions}
    groups = defaultdict(list)
    cohort_df = cohort_jobs.build_cohort(spark, get_data_dir("sf0.01")).filter(
        "hospital_expire_flag in (0, 1)"
    )
    for admission in cohort_df.filter(
        "admittime is null or year(admittime) >= 2024"
    ).collect():
        age_band = (
            None
            if admission.anchor_age is None
            else str(admission.anchor_age // 10 * 10)
        )
        attributes = {
            name: admission[name] for name in ("gender", "admission_type", "insurance")
        }
        for group in {"all": "all", "age_band": age_band, **attributes}.items():
            groups[group].append(
                predictions_by_key[admission.hadm_id, admission.hospital_expire_flag]
            )
    expected = []
    for group, rows in groups.items():
        deaths = sum(row.label for row in rows)
        mean_score = float(np.mean([row.score for row in rows]))
        auc = pairwise_auc(rows) if 0 < deaths < len(rows) else None
        expected.append(
            (*group, len(rows), deaths, deaths / len(rows), mean_score, auc)
        )
    assert_rows_equal(run_job(model_jobs.subgroup_performance), expected)


def test_all_new_admissions_are_scored(spark, run_job):
    cohort_df = cohort_jobs.build_cohort(spark, get_data_dir("sf0.01"))
    expected_df = cohort_df.filter(
        "admittime is null or year(admittime) >= 2024"
    ).select("hadm_id", "hospital_expire_flag")
    assert_rows_equal(
        run_job(model_jobs.score_new_admissions)
        .filter("score between 0 and 1")
        .drop("score"),
        expected_df,
    )
