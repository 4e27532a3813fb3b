"""Equi-joins that keep partitions balanced when join keys are skewed."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)

from wardlens.functions.names import column_names, exact_name, named
from wardlens.runtime.scratch import materialize
from wardlens.runtime.session import get_shuffle_partitions, create_small_dataframe

ROWS_PER_TASK = 200_000
WIDE_ROWS_PER_TASK = 20_000
_SAMPLED_ROWS_PER_TASK = 200
_BYTES_PER_KEY = 16


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate for ``table`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, which is reliable for materialized tables but far too high after a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def materialize_for_size_estimate(df: DataFrame) -> DataFrame:
    """Materialize ``df`` if it appears too large to broadcast, since Spark can overestimate derived tables."""
    return df if fits_broadcast(df) else materialize(df)


def skew_join(
    facts: DataFrame,
    lookups: DataFrame | Sequence[DataFrame],
    keys: str | Sequence[str],
    how: str = "left",
    may_broadcast: bool = True,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join ``facts``, whose keys may be skewed, to one or more lookup tables with few rows per key.

    Lookups within the session's broadcast threshold are broadcast, so ``facts`` is not shuffled. Otherwise
    a key with more than ``rows_per_task`` fact rows is salted across several tasks and its lookup rows are
    replicated. Adaptive query execution cannot do this when an aggregation feeds or follows the join.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        may_broadcast: set to False when Spark underestimates the size, as for wide sparse tables or vectors.
    """
    lookups = [lookups] if isinstance(lookups, DataFrame) else list(lookups)
    keys = [keys] if isinstance(keys, str) else list(keys)
    broadcast_flags = [may_broadcast and fits_broadcast(lookup) for lookup in lookups]
    hot_keys = (
        None
        if all(broadcast_flags) or facts.isStreaming
        else _hot_keys(facts, keys, rows_per_task)
    )
    if hot_keys is not None:
        facts = _assign_salts(_with_salt_counts(facts, hot_keys, keys))
    for lookup, should_broadcast in zip(lookups, broadcast_flags):
        if should_broadcast:
            facts = facts.join(broadcast(lookup), keys, how)
            continue
        if hot_keys is not None:
            all_salts = explode(sequence(lit(0), col("_salt") - 1))
            lookup = _with_salt_counts(lookup, hot_keys, keys).withColumn(
                "_salt", all_salts
            )
        if not may_broadcast:
            lookup = lookup.hint("merge")
        facts = facts.join(lookup, keys if hot_keys is None else [*keys, "_salt"], how)
    return facts.drop("_salt")


def _hot_keys(
    facts: DataFrame, keys: list[str], rows_per_task: int
) -> DataFrame | None:
    """Return the hot keys and their salt counts, limited to as many keys as there are shuffle partitions.

    Sampling affects only how work is distributed, never the join result.
    """
    key_rows = facts.select(
        [named(key).alias(f"_hot{index}") for index, key in enumerate(keys)]
    )
    if estimate_size_bytes(key_rows) <= rows_per_task * _BYTES_PER_KEY:
        return None
    n_partitions = get_shuffle_partitions(facts.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / rows_per_task)
    frequent_keys = (
        key_rows.sample(fraction, seed=0)
        .groupBy(key_rows.columns)
        .agg((count("*") / fraction / rows_per_task).alias("tasks"))
        .filter("tasks > 1")
        .orderBy(desc("tasks"))
        .take(n_partitions)
    )
    if not frequent_keys:
        return None
    salt_counts = [
        (*key, min(math.ceil(n_tasks), n_partitions)) for *key, n_tasks in frequent_keys
    ]
    return create_small_dataframe(
        facts.sparkSession, salt_counts, key_rows.withColumn("_salt", lit(1)).schema
    )


def _with_salt_counts(df: DataFrame, hot_keys: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``_salt`` with the number of salt buckets for each row's key."""
    hot_key_cols = hot_keys.columns[:-1]
    join_condition = [
        named(key).eqNullSafe(col(hot_key_col))
        for key, hot_key_col in zip(keys, hot_key_cols)
    ]
    joined = df.join(broadcast(hot_keys), join_condition, "left").drop(*hot_key_cols)
    return joined.withColumn("_salt", coalesce("_salt", lit(1)))


def _assign_salts(facts: DataFrame) -> DataFrame:
    """Replace the salt count in ``_salt`` with a salt assigned round-robin within each partition.

    Rows are first sorted by content hash, so a retried task assigns the same salts regardless of input
    order. Round-robin also spreads out duplicate rows, which a hash-based salt would keep together.
    """
    hash_cols = [
        to_json(named(name)) if "map<" in dtype else named(name)
        for name, dtype in facts.dtypes
    ]
    sorted_facts = facts.sortWithinPartitions(
        when(col("_salt") > 1, xxhash64(*hash_cols))
    )
    round_robin_index = monotonically_increasing_id() + spark_partition_id()
    return sorted_facts.withColumn(
        "_salt", (round_robin_index % col("_salt")).cast("int")
    )


def resolve_name_collisions(name_lists: Sequence[Sequence[str]]) -> list[str]:
    """Concatenate lists of names. On a collision, suffix the earlier name with ``_x`` and the later with ``_y``."""
    names = []
    for new_names in name_lists:
        collisions = set(names) & set(new_names)
        names = [name + "_x" if name in collisions else name for name in names]
        names += [name + "_y" if name in collisions else name for name in new_names]
    return names


def _rename_colliding_columns(dfs: Sequence[DataFrame], key: str) -> list[DataFrame]:
    names = resolve_name_collisions(
        [[exact_name(name) for name in df.columns if name != key] for df in dfs]
    )
    columns = iter(column_names(names))
    return [
        df.toDF(*[key if name == key else next(columns) for name in df.columns])
        for df in dfs
    ]


def join_feature_blocks(
    spine: DataFrame, blocks: Sequence[DataFrame], key: str
) -> DataFrame:
    """Left-join ``blocks`` in order onto ``spine``, shuffling each table once.

    The join key comes first. Other columns keep their order and are renamed only on a name collision.
    """
    spine, *blocks = _rename_colliding_columns([spine, *blocks], key)
    return skew_join(
        spine, blocks, key, may_broadcast=False, rows_per_task=WIDE_ROWS_PER_TASK
    )


def enrich_left(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Left-join ``dimension`` to ``facts``, appending its columns with nulls for unmatched keys."""
    facts, dimension = _rename_colliding_columns([facts, dimension], key)
    dimension_cols = [name for name in dimension.columns if name != key]
    return skew_join(facts, dimension, key).select(
        *map(named, facts.columns + dimension_cols)
    )


def semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key appears at least once in ``keys_df``.

    For a large ``df``, the distinct keys are materialized first. If they can be broadcast, ``df`` is not
    shuffled. Either way, a min/max filter lets the scan skip data outside the key range.
    """
    keys = keys_df.select(named(key)).distinct()
    if not fits_broadcast(df):
        keys = materialize(keys)
        df = df.filter(
            named(key).between(*keys.agg(F.min(named(key)), F.max(named(key))).first())
        )
    return skew_join(df, keys, key, "left_semi")


def lookup_join(
    df: DataFrame, mapping: DataFrame, key: str, value: str, how: str = "left"
) -> DataFrame:
    """Add the ``value`` column from ``mapping``, joined on ``key``. ``how="inner"`` drops unmatched rows."""
    return skew_join(df, mapping.select(named(key), named(value)), key, how)


def rekey(df: DataFrame, bridge: DataFrame, old_key: str, new_key: str) -> DataFrame:
    """Replace ``old_key`` with ``new_key``, giving one row per match in ``bridge`` or a null key if unmatched."""
    return lookup_join(df, bridge, old_key, new_key).drop(old_key)


def require_unique(df: DataFrame, key: str, table_name: str) -> None:
    """Raise ``ValueError`` on duplicate non-null keys, which would cause join fan-out."""
    duplicate = (
        df.groupBy(named(key))
        .count()
        .filter(named(key).isNotNull() & (col("count") > 1))
        .first()
    )
    if duplicate is not None:
        raise ValueError(f"{table_name} lists {key} {duplicate[0]!r} more than once")


def crosswalk_codes(
    df: DataFrame, code: str, version: str, bridge: DataFrame, groups: DataFrame
) -> DataFrame:
    """Add each row's ``icd9`` code and ``ccs`` group, with nulls where a lookup has no match.

    Codes whose version is exactly ``"9"`` are looked up directly in ``groups`` (icd9, ccs). Others are first
    mapped through ``bridge`` (icd10, icd9). Mapping rows with nulls are ignored; duplicate keys raise an error.
    """
    bridge = bridge.select("icd10", "icd9").dropna()
    groups = groups.select("icd9", "ccs").dropna()
    require_unique(bridge, "icd10", "The code bridge")
    require_unique(groups, "icd9", "The code grouping")
    icd10_to_icd9 = bridge.select(col("icd10").alias(code), "icd9")
    icd9 = when(named(version) == "9", named(code)).otherwise(col("icd9"))
    standardized = lookup_join(df, icd10_to_icd9, code, "icd9").withColumn("icd9", icd9)
    return lookup_join(standardized, groups, "icd9", "ccs").select(
        *map(named, df.columns), "icd9", "ccs"
    )
