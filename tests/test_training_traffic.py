"""Tests for shuffle and storage behavior when training on large tables, using synthetic data."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, expr, lit, rint, when, xxhash64

from wardlens.jobs import models, streams
from wardlens.operators import boosting
from wardlens.operators.boosting import (
    prepare_training_set,
    predict_proba,
    train_gbt_depthwise,
)

TRAINING_JOBS = [
    models.tune_boosting,
    models.train_and_evaluate,
    models.block_ablation_auc,
    models.train_depth_limit_model,
    models.log_loss_by_round,
    streams.stream_risk_scores,
    models.split_importance,
    models.risk_calibration,
    models.train_leaf_budget_model,
    models.subgroup_performance,
    models.explain_risk_scores,
    models.score_new_admissions,
    models.first_day_model,
]


class FitIntercepted(Exception):
    """Raised to abort a job once it passes its training data to the fit function."""


@pytest.fixture(scope="module")
def rows(spark):
    """Return data several times the binning sample size: a third identical rows, a third with a few duplicates each."""
    source_id = expr("case id % 3 when 0 then 0 when 1 then id % 5000 else id end")
    a, b, c, noise = (xxhash64(source_id, lit(n)) / 2.0**63 for n in range(4))
    features = array(a, when(c > 0.4, b).otherwise(-1), rint(2 * c), *[lit(0.0)] * 12)
    label = (a * a + b * c + noise > 0.6).cast("int").alias("label")
    return spark.range(45_000).select(
        label, array_to_vector(features).alias("features")
    )


@pytest.fixture(scope="module")
def out_dir(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("features"))


@pytest.fixture
def every_table_is_large(monkeypatch) -> None:
    monkeypatch.setattr(boosting, "_MAX_DENSE_CELLS", 0)


def predict_scores(model, df) -> np.ndarray:
    return predict_proba(model, df).toArrow()["score"].to_numpy()


@pytest.mark.parametrize("job", TRAINING_JOBS)
def test_job_trains_directly_on_persisted_data(
    spark, awkward_folder, out_dir, every_table_is_large, monkeypatch, job
):
    input_files = []

    def capture_input_files(df, *_):
        input_files.append(df.inputFiles())
        raise FitIntercepted

    monkeypatch.setattr(boosting, "fit_sparse", capture_input_files)
    with pytest.raises(FitIntercepted):
        job(spark, awkward_folder, out_dir)
    assert all(
        files and "hadm_id" in spark.read.parquet(*files).columns
        for files in input_files
    )


@pytest.mark.parametrize("depth", [3, 9])
def test_training_on_unsorted_rows_matches_mllib_on_sorted_rows(
    rows, monkeypatch, depth
):
    expected = GBTClassifier(
        maxIter=2, stepSize=0.1, seed=42, maxBins=40, maxDepth=depth
    ).fit(prepare_training_set(rows).rows)
    monkeypatch.setattr(boosting, "_MAX_DENSE_CELLS", 0)
    for num_partitions in (1, 5):
        model = train_gbt_depthwise(
            rows.repartition(num_partitions), 2, 0.1, 42, 40, depth
        )
        assert np.allclose(
            predict_scores(model, rows),
            predict_scores(expected, rows),
            rtol=0,
            atol=1e-9,
        )
