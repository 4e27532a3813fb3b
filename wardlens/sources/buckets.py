"""Tables partitioned by a hash of their key, so key lookups can use partition pruning."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from wardlens.functions.names import named
from wardlens.operators.joins import estimate_size_bytes, semi_join
from wardlens.runtime.scratch import scratch_path

BUCKET_COLUMN = "key_bucket"
BUCKET_BYTES = 2**27

_MAX_BUCKETS = 2**16


def repartition_by_bucket(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Add ``BUCKET_COLUMN`` and rebalance by it. Oversized buckets may be split across tasks."""
    return df.withColumn(BUCKET_COLUMN, _bucket_id(key, num_buckets)).hint(
        "rebalance", BUCKET_COLUMN
    )


def bucket_pruning_filter(keys_df: DataFrame, key: str, num_buckets: int) -> Column:
    """Return a partition filter that selects only the buckets the keys in ``keys_df`` hash to."""
    bucket_rows = keys_df.select(_bucket_id(key, num_buckets)).distinct().collect()
    return col(BUCKET_COLUMN).isin([bucket for (bucket,) in bucket_rows])


def _bucket_id(key: str, num_buckets: int) -> Column:
    return pmod(F.hash(named(key).cast("string")), lit(num_buckets))


class RepeatedLookup:
    """A static table that a stream queries for a few keys in each micro-batch.

    The first lookup scans the table. Later lookups use a bucketed copy, unless the table fits in one bucket.
    """

    def __init__(self, df: DataFrame, key: str, bucket_bytes: int = BUCKET_BYTES):
        self._table, self._key = df, key
        self._buckets = min(
            _MAX_BUCKETS, math.ceil(estimate_size_bytes(df) / bucket_bytes)
        )
        self._path = scratch_path(df.sparkSession, "lookup")
        self._was_used = False
        self._copy: DataFrame | None = None

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key appears in ``keys_df``."""
        if self._buckets <= 1 or not self._was_used:
            self._was_used = True
            return semi_join(self._table, keys_df, self._key)
        if self._copy is None:
            bucketed_df = repartition_by_bucket(self._table, self._key, self._buckets)
            bucketed_df.write.parquet(
                self._path, mode="overwrite", partitionBy=BUCKET_COLUMN
            )
            self._copy = bucketed_df.sparkSession.read.schema(
                bucketed_df.schema
            ).parquet(self._path)
        pruned_df = self._copy.filter(
            bucket_pruning_filter(keys_df, self._key, self._buckets)
        )
        return semi_join(pruned_df.drop(BUCKET_COLUMN), keys_df, self._key)
