"""Streaming versions of the batch plans. Each table always matches the batch result for the data ingested so far.

Hospital records can arrive weeks late and must still be included, so no watermarks are used. State holds
only a few aggregates per key, never the raw readings.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from wardlens.operators.aggregates import (
    count_distinct,
    total_aggregates,
    with_coverage,
)
from wardlens.operators.rows import drop_nulls
from wardlens.plans.charts import compute_daily_stats
from wardlens.plans.cohort import build_cohort, read_cohort
from wardlens.plans.diagnoses import categorize_diagnoses
from wardlens.plans.icu import (
    ADMISSION_FEATURE_KEYS,
    STAY_FEATURE_KEYS,
    compute_admission_stats,
    get_mapped_readings,
)
from wardlens.plans.labs import Panel, get_panel_readings, compute_panel_stats
from wardlens.plans.matrix import Blocks
from wardlens.plans.models import RiskModel
from wardlens.runtime.files import join_path
from wardlens.runtime.scratch import cached, scratch_scope, materialize
from wardlens.runtime.session import get_shuffle_partitions
from wardlens.settings import DEFAULTS, LAB_PANEL
from wardlens.sources.buckets import RepeatedLookup
from wardlens.sources.deliveries import (
    get_accepted_rows,
    load_batch_lines,
    summarize_delivery,
    parse_lines,
    get_rejected_rows,
)
from wardlens.sources.formats import sink_csv
from wardlens.sources.revisions import AppendedTable, RevisedTable
from wardlens.streaming.sinks import (
    StreamingTable,
    create_append_sink,
    create_batch_writer,
    deduplicate_stream,
    create_upsert_sink,
)


def live_cohort(
    admissions_df: DataFrame, patients_df: DataFrame, output_dir: str
) -> StreamingTable:
    """Enrich incoming admissions with patient demographics and append them to a cohort stored as CSV."""
    path = join_path(output_dir, "table")
    patient_lookup = RepeatedLookup(patients_df, "subject_id")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink_csv(
            build_cohort(batch_df, patient_lookup.rows_for(batch_df)),
            join_path(path, f"batch-{batch_id}"),
        )

    read_table = partial(
        read_cohort, admissions_df.sparkSession, join_path(path, "batch-*")
    )
    return StreamingTable(
        admissions_df.sparkSession,
        output_dir,
        create_batch_writer(admissions_df, write_batch),
        read_table,
    )


def live_risk_scores(
    admissions_df: DataFrame, model: RiskModel, feature_blocks: Blocks, output_dir: str
) -> StreamingTable:
    """Append a risk score for each incoming admission. Each micro-batch looks up only the feature rows it needs."""
    table = AppendedTable(admissions_df.sparkSession, join_path(output_dir, "table"))
    lookups = {
        name: RepeatedLookup(block_df, "hadm_id")
        for name, block_df in feature_blocks.items()
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_features = {
            name: lookup.rows_for(batch_df) for name, lookup in lookups.items()
        }
        table.write(batch_id, model.score(batch_df, batch_features))

    return StreamingTable(
        admissions_df.sparkSession,
        output_dir,
        create_batch_writer(admissions_df, write_batch),
        table.read,
    )


def stream_lab_deliveries(deliveries_df: DataFrame, output_dir: str) -> StreamingTable:
    """Route the lines of incoming lab files to the ``readings`` and ``quarantine`` tables in ``output_dir``.

    ``deliveries_df`` is a stream from ``deliveries.stream_file_paths``, or a stream of lines in which no file
    spans multiple micro-batches. Reading the result returns a per-file summary of both tables.
    """
    readings_table = AppendedTable(
        deliveries_df.sparkSession, join_path(output_dir, "readings")
    )
    quarantine_table = AppendedTable(
        deliveries_df.sparkSession, join_path(output_dir, "quarantine")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession), cached(
            parse_lines(load_batch_lines(batch_df))
        ) as parsed_df:
            readings_table.write(batch_id, get_accepted_rows(parsed_df))
            quarantine_table.write(batch_id, get_rejected_rows(parsed_df))

    def read_summary() -> DataFrame:
        return summarize_delivery(readings_table.read(), quarantine_table.read())

    return StreamingTable(
        deliveries_df.sparkSession,
        output_dir,
        deliveries_df.writeStream.foreachBatch(write_batch),
        read_summary,
    )


def live_lab_stats(
    labevents_df: DataFrame, output_dir: str, panel: Panel = LAB_PANEL
) -> StreamingTable:
    """Maintain the count, mean and standard deviation per admission and panel test."""
    return create_upsert_sink(
        compute_panel_stats(get_panel_readings(labevents_df, panel)),
        ["hadm_id", "test_name"],
        output_dir,
    )


def live_diagnosis_flags(
    diagnoses_df: DataFrame,
    crosswalk_df: DataFrame,
    ccs_map_df: DataFrame,
    output_dir: str,
) -> StreamingTable:
    """Append each diagnosis category the first time it is coded for an admission."""
    flags_df = drop_nulls(
        categorize_diagnoses(diagnoses_df, crosswalk_df, ccs_map_df).select(
            "hadm_id", "category"
        )
    )
    return create_append_sink(deduplicate_stream(flags_df), output_dir)


def live_item_coverage(
    chartevents_df: DataFrame,
    icustays_df: DataFrame,
    output_dir: str,
    min_pct: float = DEFAULTS.min_coverage_pct,
) -> StreamingTable:
    """Maintain the exact count and percentage of stays per item, and whether it passes the ``min_pct`` threshold."""
    (total_stays,) = count_distinct(icustays_df, "stay_id").first()
    table = RevisedTable(
        chartevents_df.sparkSession, join_path(output_dir, "table"), ["itemid"]
    )

    def write_batch(new_pairs_df: DataFrame, batch_id: int) -> None:
        counts_df = new_pairs_df.select("itemid", lit(1).alias("n_stays"))
        if batch_id > 0:
            counts_df = counts_df.union(
                table.read(batch_id - 1).select(counts_df.columns)
            )
        counts_df = counts_df.groupBy("itemid").agg(
            F.sum("n_stays").alias("n_entities")
        )
        coverage_df = with_coverage(counts_df, lit(total_stays), min_pct).drop("total")
        table.write(batch_id, coverage_df.withColumnRenamed("n_entities", "n_stays"))

    pairs_df = deduplicate_stream(
        drop_nulls(chartevents_df.select("itemid", "stay_id"))
    )
    return StreamingTable(
        chartevents_df.sparkSession,
        output_dir,
        create_batch_writer(pairs_df, write_batch),
        table.read,
    )


def live_daily_chart_stats(
    chartevents_df: DataFrame, output_dir: str
) -> StreamingTable:
    """Maintain statistics per stay, item and day. Late-arriving events update the row for their event date."""
    return create_upsert_sink(
        compute_daily_stats(chartevents_df),
        ["stay_id", "itemid", "chart_date"],
        output_dir,
    )


def live_icu_features(
    chartevents_df: DataFrame,
    icustays_df: DataFrame,
    feature_map_df: DataFrame,
    output_dir: str,
) -> StreamingTable:
    """Maintain the ICU features in long format.

    The stream keeps running totals per stay. A second aggregation to average across stays cannot be chained
    in the same query, so each micro-batch upserts the totals and recomputes the affected admissions. Totals
    and stays are looked up with bucket pruning, so a small batch scans little of either.
    """
    spark = chartevents_df.sparkSession
    totals_table = RevisedTable(
        spark,
        join_path(output_dir, "stays"),
        STAY_FEATURE_KEYS,
        buckets=get_shuffle_partitions(spark),
    )
    features_table = RevisedTable(
        spark, join_path(output_dir, "table"), ADMISSION_FEATURE_KEYS
    )
    stay_admissions_df = drop_nulls(icustays_df.select("stay_id", "hadm_id"))
    stay_lookup = RepeatedLookup(stay_admissions_df, "stay_id")
    admission_lookup = RepeatedLookup(stay_admissions_df, "hadm_id")

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        totals_table.write(batch_id, updates_df)
        affected_stays_df = materialize(
            admission_lookup.rows_for(stay_lookup.rows_for(updates_df))
        )
        features_table.write(
            batch_id,
            compute_admission_stats(
                totals_table.rows_for(affected_stays_df, batch_id), affected_stays_df
            ),
        )

    readings_df = get_mapped_readings(
        drop_nulls(chartevents_df, ["stay_id"]), feature_map_df
    )
    totals_df = readings_df.groupBy(STAY_FEATURE_KEYS).agg(
        *total_aggregates("valuenum")
    )
    return StreamingTable(
        spark,
        output_dir,
        create_batch_writer(totals_df, write_batch),
        features_table.read,
    )
