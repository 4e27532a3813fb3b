import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, spark_partition_id

from tests.support import assert_rows_equal, get_physical_plan
from wardlens.operators import joins
from wardlens.runtime.scratch import checkpoint_table


@pytest.fixture
def skewed_facts(spark):
    """Return a fact table where a third of the rows are duplicates with key 0 and another third have a null key."""
    key = expr("case id % 3 when 0 then 0 when 1 then id % 500 end")
    return spark.range(0, 9000, numPartitions=16).select(key.alias("key"))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, skewed_facts, how):
    lookup_df = spark.range(600).selectExpr(
        "cast(id % 300 as int) as key", "id as value"
    )
    joined_df = joins.skew_join(skewed_facts, lookup_df, "key", how, rows_per_task=100)
    assert "_salt" in get_physical_plan(joined_df)
    assert_rows_equal(joined_df, skewed_facts.join(lookup_df, "key", how))


def test_hot_keys_are_distributed_across_partitions(spark, as_if_large, skewed_facts):
    joined_df = joins.skew_join(
        skewed_facts, spark.range(300).toDF("key"), "key", rows_per_task=100
    )
    partition_counts_df = joined_df.groupBy("key", spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < 1500


def test_hot_key_in_single_input_partition_is_redistributed(
    spark, as_if_large, skewed_facts
):
    facts_df = skewed_facts.repartition("key")
    joined_df = joins.skew_join(
        facts_df, spark.range(300).toDF("key"), "key", rows_per_task=100
    )
    assert (
        joined_df.groupBy("key", spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 1500
    )


def test_salts_are_independent_of_row_order_within_partitions(spark):
    df = spark.range(0, 200, numPartitions=2).selectExpr(
        "id", "map(id, 1) as extra", "7 as _salt"
    )
    assert_rows_equal(
        joins._assign_salts(checkpoint_table(df.sortWithinPartitions(desc("id")))),
        joins._assign_salts(df),
    )


def test_only_small_lookups_are_broadcast(spark, configure, skewed_facts):
    configure("spark.sql.autoBroadcastJoinThreshold", 1000)
    assert "BroadcastHashJoin" in get_physical_plan(
        joins.skew_join(skewed_facts, spark.range(10).toDF("key"), "key")
    )
    assert "Broadcast" not in get_physical_plan(
        joins.skew_join(skewed_facts, spark.range(5000).toDF("key"), "key")
    )


def test_join_feature_blocks_resolves_exact_and_case_insensitive_name_collisions(table):
    labs_df = table("id int, WBC_mean int, pH_mean int", (1, 2, 3))
    icu_df = table("WBC_mean int, PH_mean int, id int", (4, 5, 1))
    joined_df = joins.join_feature_blocks(
        table("id int", (1,), (1,), (2,)), [labs_df, icu_df], "id"
    )
    assert joined_df.columns == [
        "id",
        "WBC_mean_x",
        "pH_mean",
        "WBC_mean_y",
        "PH_mean#2",
    ]
    assert_rows_equal(
        joined_df, [(1, 2, 3, 4, 5), (1, 2, 3, 4, 5), (2, None, None, None, None)]
    )


def test_enrich_left_preserves_rows_and_column_order(table):
    joined_df = joins.enrich_left(
        table("a int, id int", (7, 1), (8, None)), table("id int, a int", (1, 9)), "id"
    )
    assert joined_df.columns == ["a_x", "id", "a_y"]
    assert_rows_equal(joined_df, [(7, 1, 9), (8, None, None)])


def test_semi_join_does_not_fan_out_on_duplicate_keys(table):
    assert_rows_equal(
        joins.semi_join(
            table("id int", (1,), (1,), (2,)), table("id int", (1,), (1,)), "id"
        ),
        [(1,), (1,)],
    )


def test_rekey_assigns_null_key_to_unmatched_rows(table):
    stays_df = table("stay int, x int", (1, 5), (2, 6))
    bridge_df = table("stay int, admission int", (1, 100))
    assert_rows_equal(
        joins.rekey(stays_df, bridge_df, "stay", "admission"), [(5, 100), (6, None)]
    )


def test_crosswalk_skips_conversion_only_on_exact_version_match(table):
    codes_df = table(
        "code string, version string",
        ("V10", "9"),
        ("V10", "9.0"),
        ("V10", None),
        ("v10", "10"),
    )
    crosswalk_df = table("icd10 string, icd9 string", ("V10", "E826"))
    categories_df = table("icd9 string, ccs string", ("V10", "1"), ("E826", "2"))
    assert_rows_equal(
        joins.crosswalk_codes(
            codes_df, "code", "version", crosswalk_df, categories_df
        ).drop("code"),
        [
            ("9", "V10", "1"),
            ("9.0", "E826", "2"),
            (None, "E826", "2"),
            ("10", None, None),
        ],
    )
    with pytest.raises(ValueError, match="icd10 'V10' more than once"):
        joins.crosswalk_codes(
            codes_df, "code", "version", crosswalk_df.union(crosswalk_df), categories_df
        )
    with pytest.raises(ValueError, match="grouping lists icd9"):
        joins.crosswalk_codes(
            codes_df,
            "code",
            "version",
            crosswalk_df,
            categories_df.union(categories_df),
        )
