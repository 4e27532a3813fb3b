"""Test the sparse boosting trainer for large tables against MLlib's implementation. All test data is synthetic."""

import gc

import numpy as np
import pytest
from pyspark.core import rdd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import array, array_repeat, concat, lit, rint, when, xxhash64
from wardlens.operators.boosting import (
    prepare_training_set,
    train_gbt_depthwise,
    train_gbt_leaf_budget,
)

PARAMETERS = {
    "maxIter": 7,
    "stepSize": 0.1,
    "seed": 42,
    "maxBins": 40,
    "maxDepth": 3,
    "minInstancesPerNode": 20,
}


@pytest.fixture(scope="module")
def train(spark):
    """Return more rows than the bin-edge sample, with missing values and binary, discrete and constant features."""
    a, b, c, d, noise = (xxhash64("id", lit(n)) / 2.0**63 for n in range(5))
    features = [
        lit(0.0),
        a,
        when(c > 0.4, b).otherwise(-1),
        (d > 0.7).cast("double"),
        rint(2 * c),
        lit(3.0),
    ]
    label = (a * a + b * c + d + noise > 0.8).cast("int").alias("label")
    return prepare_training_set(
        spark.range(15_000).select(
            label, array_to_vector(array(features)).alias("features")
        )
    )


def test_large_tables_bypass_mllib_dense_fit(train, monkeypatch):
    padded_features = concat(vector_to_array("features"), array_repeat(lit(0.0), 330))
    large_train = prepare_training_set(
        train.rows.withColumn("features", array_to_vector(padded_features))
    )
    monkeypatch.setattr(GBTClassifier, "fit", None)
    assert [
        fit(large_train, trees=1).trees[0].depth
        for fit in (train_gbt_leaf_budget, train_gbt_depthwise)
    ] == [5, 6]
