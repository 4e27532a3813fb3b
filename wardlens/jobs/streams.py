"""Streaming jobs that use the files of an input table as their source.

Each job processes the files that have arrived since its last run with the same ``out_dir``, and returns the
stored table. To run continuously, call ``follow`` on the feeds in ``wardlens.streaming.feeds`` instead.
"""

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators.joins import lookup_join
from wardlens.plans.cohort import filter_identified_admissions
from wardlens.plans.models import Dataset, RiskModel, fit_leaf_budget
from wardlens.plans.store import FeatureStore
from wardlens.runtime.files import join_path
from wardlens.runtime.scratch import output_path
from wardlens.settings import DEFAULTS, Settings
from wardlens.sources.tables import ParquetTables
from wardlens.streaming import feeds


def stream_lab_csv_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest lab files into a typed table, quarantine rejected rows and return a per-file summary."""
    # A batch size limit could split a delivered file across micro-batches.
    lines = ParquetTables(spark, data_dir).stream("lab_csv_lines", max_batch_bytes=None)
    return feeds.stream_lab_deliveries(
        lines, output_path(spark, out_dir, "live_lab_files")
    ).catch_up()


def stream_cohort(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich incoming admissions with demographics and append them to the stored cohort."""
    tables = ParquetTables(spark, data_dir)
    sink_dir = output_path(spark, out_dir, "live_cohort")
    return feeds.live_cohort(
        tables.stream("admissions"), tables["patients"], sink_dir
    ).catch_up()


def stream_lab_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally update each admission's lab panel means and standard deviations."""
    labevents = ParquetTables(spark, data_dir).stream("labevents")
    sink_dir = output_path(spark, out_dir, "live_labs")
    return feeds.live_lab_stats(labevents, sink_dir, settings.lab_panel).catch_up()


def stream_diagnosis_flags(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Map incoming diagnoses to categories and store them, deduplicated by admission and category."""
    tables = ParquetTables(spark, data_dir)
    sink_dir = output_path(spark, out_dir, "live_diagnoses")
    crosswalks = tables["icd10_to_icd9"], tables["icd9_to_ccs"]
    return feeds.live_diagnosis_flags(
        tables.stream("diagnoses_icd"), *crosswalks, sink_dir
    ).catch_up()


def stream_item_coverage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally update each item's exact stay coverage, to detect items that cross the threshold."""
    tables = ParquetTables(spark, data_dir)
    sink_dir = output_path(spark, out_dir, "live_coverage")
    chartevents = tables.stream("chartevents")
    return feeds.live_item_coverage(
        chartevents, tables["icustays"], sink_dir, settings.min_coverage_pct
    ).catch_up()


def stream_daily_chart_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update daily statistics per stay and item, correcting past days for late-arriving data."""
    chartevents = ParquetTables(spark, data_dir).stream("chartevents")
    return feeds.live_daily_chart_stats(
        chartevents, output_path(spark, out_dir, "live_daily_charts")
    ).catch_up()


def stream_icu_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally update each admission's ICU features using the stored feature map."""
    tables = ParquetTables(spark, data_dir)
    store = FeatureStore(spark, tables, out_dir, settings)
    chartevents = tables.stream("chartevents")
    sink_dir = join_path(store.out_dir, "live_icu")
    return feeds.live_icu_features(
        chartevents, tables["icustays"], store.feature_map(), sink_dir
    ).catch_up()


def stream_risk_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score incoming admissions with the saved leaf-budget model, training it first if none exists.

    ``batch_score`` is the same model's batch prediction, included to expose any stream/batch mismatch.
    A model saved with different settings is rejected, since stored and new scores would not be comparable.
    """
    tables = ParquetTables(spark, data_dir)
    store = FeatureStore(spark, tables, out_dir, settings)
    cohort, blocks = store.cohort_and_blocks()
    model_path = join_path(store.out_dir, "model")
    model_settings = store.model_settings()
    changed_settings = RiskModel.changes_since_saved(spark, model_path, model_settings)
    if changed_settings:
        raise ValueError(
            f"The model in {model_path} was made with other {', '.join(changed_settings)}; use a new folder"
        )
    if changed_settings is None:
        dataset = Dataset.of(cohort, blocks, settings)
        RiskModel(
            fit_leaf_budget(dataset.training_set, settings), dataset.catalog
        ).save(spark, model_path, model_settings)

    model = RiskModel.load(spark, model_path)
    score_feed = feeds.live_risk_scores(
        tables.stream("admissions"),
        model,
        blocks,
        join_path(store.out_dir, "live_scores"),
    )
    batch_scores = model.score(
        filter_identified_admissions(tables["admissions"]).dropDuplicates(["hadm_id"]),
        blocks,
    )
    return lookup_join(
        score_feed.catch_up(),
        batch_scores.withColumnRenamed("score", "batch_score"),
        "hadm_id",
        "batch_score",
    )
