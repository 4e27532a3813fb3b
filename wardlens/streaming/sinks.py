"""Streaming sinks that write to tables with exactly-once semantics.

A query's checkpoint (offsets and state) shares an output directory with its table, so restarting the query
on that directory resumes where it stopped.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardlens.runtime.files import join_path
from wardlens.runtime.scratch import cached, scratch_scope
from wardlens.runtime.session import STREAM_DEFAULTS, with_options
from wardlens.sources.revisions import AppendedTable, RevisedTable


@dataclass(frozen=True)
class StreamingTable:
    """A streaming query that is ready to start, with a ``read`` function that returns its output so far."""

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the output table."""
        self._start(availableNow=True).awaitTermination()
        return self.read()

    def follow(self, every: str = "1 minute") -> StreamingQuery:
        """Process new data at the trigger interval ``every`` until the returned query is stopped."""
        return self._start(processingTime=every)

    def _start(self, **trigger_options) -> StreamingQuery:
        missing_defaults = {
            name: value
            for name, value in STREAM_DEFAULTS.items()
            if self.spark.conf.get(name, None) is None
        }
        # A query copies the session config when it starts, so the defaults only need to be set temporarily.
        with with_options(self.spark, missing_defaults):
            return self.writer.trigger(**trigger_options).start(
                checkpointLocation=join_path(self.folder, "progress")
            )


def create_append_sink(stream_df: DataFrame, output_dir: str) -> StreamingTable:
    """Create a sink that appends each micro-batch to a Parquet table."""
    table = AppendedTable(stream_df.sparkSession, join_path(output_dir, "table"))
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: table.write(batch_id, batch_df)
    )
    return StreamingTable(stream_df.sparkSession, output_dir, writer, table.read)


def create_upsert_sink(
    aggregated_df: DataFrame, keys: Sequence[str], output_dir: str
) -> StreamingTable:
    """Create a sink that upserts a streaming aggregation by key. Each micro-batch writes only the changed rows."""
    table = RevisedTable(
        aggregated_df.sparkSession, join_path(output_dir, "table"), keys
    )
    writer = create_batch_writer(
        aggregated_df, lambda updates_df, batch_id: table.write(batch_id, updates_df)
    )
    return StreamingTable(aggregated_df.sparkSession, output_dir, writer, table.read)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation combines them
    map-side before the shuffle. A row is new if its earliest and latest batch timestamps are equal.
    """
    timestamped_df = stream_df.withColumn("_batch_time", current_timestamp())
    flagged_df = timestamped_df.groupBy(stream_df.columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_new")
    )
    return flagged_df.filter("_new").drop("_new")


def create_batch_writer(
    stream_df: DataFrame, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Create a writer that calls ``write_batch`` with each micro-batch's new or changed rows and its batch id.

    The rows are cached, so ``write_batch`` may read them repeatedly. The last batch is replayed after a
    failure, so ``write_batch`` must write to a location keyed by batch id to be idempotent.
    """

    def write_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession), cached(batch_df):
            write_batch(batch_df, batch_id)

    return stream_df.writeStream.outputMode("update").foreachBatch(write_cached_batch)
