import math
import random
import statistics
from collections import Counter
from itertools import combinations

import pytest

from tests.support import assert_rows_equal
from wardlens.operators import aggregates, reshape, rows
from wardlens.operators.cooccurrence import compute_cooccurrence

READINGS_SCHEMA = "entity int, name string, value double"


def test_dedup_first_keeps_entire_first_row_regardless_of_partitioning(table):
    people_df = table(
        "id int, line int, age int",
        (1, 5, 71),
        (1, 2, None),
        (None, 4, 1),
        (None, 3, 2),
    )
    assert_rows_equal(
        rows.dedup_first(people_df.repartition(3), ["id"], "line"),
        [(1, 2, None), (None, 3, 2)],
    )


def test_nan_counts_as_missing(table):
    df = table("id int, x double, y tinyint", (None, math.nan, None), (1, 2.0, 3)).toDF(
        "id", "a.b", "${c}"
    )
    assert_rows_equal(
        rows.fill_missing(df, -1, exclude=["id"]), [(None, -1.0, -1), (1, 2.0, 3)]
    )
    assert_rows_equal(rows.drop_nulls(df, ["a.b"]), [(1, 2.0, 3)])


def test_top_k_breaks_ties(table):
    scores_df = table("name string, score int", ("c", 5), ("b", 5), ("a", 1), ("d", 9))
    assert_rows_equal(
        rows.top_k(scores_df, "score", 2, "name"), [(1, "d", 9), (2, "b", 5)]
    )


def test_stddev_of_identical_readings_is_exactly_zero(table):
    events_df = table(
        READINGS_SCHEMA,
        *[(1, "a", 0.1)] * 47,
        (1, "b", 2.0),
        (1, "b", math.inf),
        (None, "b", 1.0),
    )
    stats_df = aggregates.group_mean_std(
        events_df.repartition(5), "entity", "name", "value"
    )
    assert sorted(stats_df.collect()) == [
        (1, "a", 47, 0.1, 0.0),
        (1, "b", 1, 2.0, None),
    ]


def test_merged_statistics_match_full_recompute(table):
    first_batch = {
        "large": [1e9 + 1, 1e9 + 2],
        "equal": [0.1] * 3,
        "single": [4.0],
        "pair": [1.0],
    }
    second_batch = {
        "large": [1e9 + 6],
        "equal": [0.1] * 4,
        "new": [1.0, 3.0],
        "pair": [2.0],
    }

    def compute_stats(readings: dict):
        events_df = table(
            READINGS_SCHEMA,
            *[
                (1, name, value)
                for name, values in readings.items()
                for value in values
            ],
        )
        return aggregates.group_mean_std(events_df, "entity", "name", "value")

    combined = {
        name: first_batch.get(name, []) + second_batch.get(name, [])
        for name in first_batch | second_batch
    }
    assert_rows_equal(
        aggregates.merge_mean_std(
            compute_stats(first_batch), compute_stats(second_batch), ["entity", "name"]
        ),
        [
            (
                1,
                name,
                len(values),
                statistics.mean(values),
                statistics.stdev(values) if values[1:] else None,
            )
            for name, values in combined.items()
        ],
    )


def test_frequent_items_threshold_is_inclusive(spark, table):
    events_df = table(
        "item string, stay bigint", ("a", 1), ("a", 2), ("b", 1), ("b", 1), ("b", None)
    )
    stays_df = spark.range(200).toDF("stay")
    assert_rows_equal(
        aggregates.find_frequent_items(events_df, stays_df, "item", "stay", 1.0),
        [("a", 2, 1.0)],
    )
    assert aggregates.find_frequent_items(
        events_df, stays_df.limit(0), "item", "stay", 1.0
    ).isEmpty()


def test_average_by_parent_skips_null_values_and_null_keys(table):
    stays_df = table(
        "parent int, n int, x double",
        (1, 3, 1.0),
        (1, 1, 5.0),
        (1, 9, None),
        (None, 1, 7.0),
        (2, 1, None),
    )
    assert_rows_equal(
        aggregates.average_by_parent(stays_df, ["parent"], "n"), [(1, 2.0), (2, None)]
    )
    assert_rows_equal(
        aggregates.average_by_parent(stays_df.drop("n"), ["parent"]),
        [(1, 3.0), (2, None)],
    )


def test_shortest_label_counts_code_points_and_breaks_ties_by_order(table):
    labels = [
        (1, "Pulse"),
        (1, None),
        (1, "PR"),
        (1, "HR"),
        (2, None),
        (3, "ab"),
        (3, "𝛥"),
    ]
    items_df = table(
        "cluster int, label string, line int",
        *[(*item, line) for line, item in enumerate(labels)],
    )
    result_df = aggregates.with_shortest_label(items_df, "cluster", "label", ["line"])
    assert_rows_equal(
        result_df.select("group_size", "feature_name").distinct(),
        [(4, "PR"), (1, "item_2"), (2, "𝛥")],
    )


@pytest.mark.parametrize("kinds", [["min"], ["min", "max"]])
def test_pivot_and_unpivot_round_trip_with_arbitrary_names(table, kinds):
    names = ["pH", "PH", "a.b", "`", "", "x_min", "n#2", "${env:HOME}", "'\\\n𝛥"]
    long_rows = [
        (n % 3, name, *[n + i / 2 for i in range(len(kinds))])
        for n, name in enumerate(names)
    ]
    stats_df = table(
        "id int, name string, " + ", ".join(f"{kind}_value double" for kind in kinds),
        *long_rows,
    )
    wide_df = reshape.pivot_stats(stats_df, "id", "name", kinds)
    assert list(reshape.get_pivot_columns(wide_df, "id")) == [
        (name, kind) for kind in kinds for name in sorted(names)
    ]
    assert_rows_equal(reshape.unpivot_stats(wide_df, "id", "name", kinds), long_rows)


def test_exceeding_pivot_max_values_raises(spark, configure):
    configure("spark.sql.pivotMaxValues", 5)
    with pytest.raises(ValueError, match="over 5 values"):
        reshape.collect_distinct_values(spark.range(6), "id")


@pytest.fixture(scope="module")
def held() -> dict[int, list[str]]:
    rng = random.Random(0)
    categories = [f"c{i}" for i in range(128)]
    return {0: sorted(categories)} | {
        entity: sorted(rng.sample(categories, 9)) for entity in range(1, 60)
    }


@pytest.fixture(scope="module")
def memberships(table, held):
    pairs = [
        (entity, category)
        for entity, categories in held.items()
        for category in categories
    ]
    return table(
        "id int, category string", *pairs, *pairs[::3], (None, "orphan"), (99, None)
    )


def test_multi_hot_flags_span_multiple_bitmask_words(memberships, held):
    flags_df = reshape.list_flags(
        reshape.multi_hot(memberships, "id", "category"), "id"
    )
    assert_rows_equal(
        flags_df,
        [
            (entity, [int(name in categories) for name in held[0]], categories)
            for entity, categories in held.items()
        ],
    )


def test_cooccurrence_matches_brute_force_pair_counts(as_if_large, memberships, held):
    category_counts = Counter(
        category for categories in held.values() for category in categories
    )
    pair_counts = Counter(
        pair for categories in held.values() for pair in combinations(categories, 2)
    )
    assert_rows_equal(
        compute_cooccurrence(memberships, "id", "category"),
        [
            (
                a,
                b,
                n,
                category_counts[a],
                category_counts[b],
                n * len(held) / (category_counts[a] * category_counts[b]),
            )
            for (a, b), n in pair_counts.items()
        ],
    )
