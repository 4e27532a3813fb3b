import numpy as np
from pyspark.sql.functions import avg, col

from tests.support import assert_rows_equal, get_data_dir, get_physical_plan
from wardlens.llm import jobs
from wardlens.llm.decision_lists import Threshold, first_matching_rule, learn_rules
from wardlens.llm.quality import fit_quality_rules, apply_quality_rules


def test_recovers_ground_truth_rules_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = dict(zip("abcd", rng.random((4, 6000))))
    true_labels = (features["a"] > 0.8) | (
        (features["b"] <= 0.3) & (features["c"] > 0.6)
    )
    rules = learn_rules(features, true_labels ^ (rng.random(6000) < 0.03))
    predictions = np.any(
        [
            np.all([condition.holds(features) for condition in rule], axis=0)
            for rule in rules
        ],
        axis=0,
    )
    assert np.mean(predictions == true_labels) > 0.99
    assert len(rules) <= 4 and sum(map(len, rules)) <= 8


def test_learns_no_rules_from_noise_or_single_class():
    rng = np.random.default_rng(0)
    features = {"a": rng.random(3000), "constant": np.ones(3000)}
    for target in (rng.random(3000) < 0.2, np.zeros(3000, bool), np.ones(3000, bool)):
        assert learn_rules(features, target) == []


def test_returns_first_matching_rule(table):
    rules = [
        (Threshold("a", True, 1.0), Threshold("b", False, 2.0)),
        (Threshold("a", True, 0.5),),
    ]
    rows = [
        (2.0, 2.0, "a > 1 and b <= 2"),
        (2.0, 3.0, "a > 0.5"),
        (1.0, 0.0, "a > 0.5"),
        (0.5, 0.0, None),
    ]
    rule_col = first_matching_rule(rules, {"a": col("a"), "b": col("b")})
    assert_rows_equal(
        table("a double, b double, rule string", *rows).withColumn("rule", rule_col),
        rows,
    )


def test_rules_from_bounded_sample_generalize_to_held_out_documents(spark):
    docs, labels_df = (
        jobs.read_table(spark, get_data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    predictions_df = apply_quality_rules(
        docs, fit_quality_rules(docs, labels_df.filter("doc_id % 2 = 0"), max_rows=1000)
    )
    assert "Exchange" not in get_physical_plan(predictions_df)
    held_out_df = predictions_df.join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    ).filter("not base_failed")
    pass_rate_by_label = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rate_by_label[1] > 0.99 and pass_rate_by_label[0] < 0.05
