import random

import pytest
from hypothesis import settings
from pyspark.sql.functions import spark_partition_id
from wardlens.operators.ordering import with_duplicate_index, with_row_index


@pytest.fixture(scope="module")
def cases(table):
    """Return 1003 labelled rows, a third of which are duplicates of one row."""
    return table(
        "id bigint, label int",
        *[(n, int(n % 7 == 0)) for n in range(670)],
        *[(5, 0)] * 333
    )


@pytest.fixture(scope="module")
def scores() -> list[tuple]:
    rng = random.Random(0)
    labels = [int(rng.random() < 0.3) for _ in range(900)]
    continuous = [("smooth", label, rng.gauss(label, 1)) for label in labels]
    tied = [("tied", label, float(rng.randrange(3) + label)) for label in labels]
    return [
        *continuous,
        *tied,
        ("few", 1, 1e300),
        ("few", 0, 1e300),
        ("few", 0, -1e300),
        ("few", 0, 0.0),
    ]


def pairwise_auc(scores: list[tuple], group: str) -> tuple:
    positives, negatives = (
        [s for g, label, s in scores if (g, label) == (group, target)]
        for target in (1, 0)
    )
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return (
        group,
        len(positives),
        len(negatives),
        u_statistic / (len(positives) * len(negatives)),
    )


def test_duplicates_are_indexed_across_multiple_partitions(as_if_large, cases):
    indexed_rows = (
        with_duplicate_index(cases, copies_per_run=10)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(row.copy for row in indexed_rows if row.id == 5) == list(range(334))
    assert len({row.task for row in indexed_rows if row.id == 5}) > 4


def test_row_index_is_ordered_and_contiguous(as_if_large, cases):
    sorted_rows = sorted(
        with_row_index(cases, [], ["id"]).collect(), key=lambda row: row.row_index
    )
    assert [row.row_index for row in sorted_rows] == list(range(1003))
    assert [row.id for row in sorted_rows] == sorted(row.id for row in cases.collect())
