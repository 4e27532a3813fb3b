"""Common queries on the hospital tables, each built around one operator. They double as usage examples."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, xxhash64

from wardlens.functions.scalars import (
    to_binary_flag,
    finite_or_null,
    join_text,
    prefix_code,
    recode,
)
from wardlens.operators import aggregates, joins, reshape, rows
from wardlens.operators.boosting import assemble_features
from wardlens.operators.clustering import cluster_by_threshold
from wardlens.operators.embedding import embed_text, trigram_encoder
from wardlens.operators.metrics import roc_auc
from wardlens.plans.charts import compute_daily_stats
from wardlens.plans.cohort import build_cohort
from wardlens.plans.diagnoses import effective_icd_version
from wardlens.plans.icu import compute_stay_item_totals
from wardlens.plans.matrix import build_feature_matrix
from wardlens.plans.store import FeatureStore
from wardlens.runtime.files import join_path
from wardlens.runtime.scratch import output_path
from wardlens.settings import LAB_PANEL
from wardlens.sources.formats import (
    scan_csv_typed,
    scan_parquet,
    sink_csv,
    sink_parquet,
)
from wardlens.sources.outputs import materialize_once
from wardlens.sources.schemas import COLUMN_TYPES, LABEL_COLUMN
from wardlens.sources.tables import ParquetTables

ELECTROLYTES = ("Bicarbonate", "Chloride", "Potassium", "Sodium")


def abnormal_lab_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lab readings flagged as abnormal, using predicate pushdown and column pruning."""
    labevents = scan_parquet(spark, join_path(data_dir, "labevents.parquet"))
    return labevents.filter(col("flag") == "abnormal").select(
        "labevent_id", "hadm_id", "itemid", "value"
    )


def stored_stay_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return chart totals per stay and item, a much smaller input for most ICU studies."""
    path = output_path(spark, out_dir, "stay_totals.parquet")
    sink_parquet(
        compute_stay_item_totals(ParquetTables(spark, data_dir)["chartevents"]), path
    )
    return scan_parquet(spark, path)


def exported_dictionary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the item dictionary as CSV, for use in a spreadsheet, and read it back."""
    path = output_path(spark, out_dir, "dictionary.csv")
    sink_csv(ParquetTables(spark, data_dir)["d_items"], path)
    return scan_csv_typed(spark, path, COLUMN_TYPES["d_items"], null_tokens=())


def stored_daily_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return chart statistics per stay, item and day, computing them only if missing from ``out_dir``."""
    path = output_path(spark, out_dir, "daily_charts.parquet")
    return materialize_once(
        spark,
        path,
        lambda: compute_daily_stats(ParquetTables(spark, data_dir)["chartevents"]),
    ).table


def admissions_without_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admissions without the label and the columns that leak it."""
    leakage_columns = [LABEL_COLUMN, "dischtime", "deathtime", "discharge_location"]
    return rows.project_columns(
        ParquetTables(spark, data_dir)["admissions"], drop=leakage_columns
    )


def complete_lab_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lab readings that have an admission id, an item id and a numeric value."""
    return rows.drop_nulls(
        ParquetTables(spark, data_dir)["labevents"].select(
            "hadm_id", "itemid", "valuenum"
        )
    )


def panel_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw results of all panel tests, including those not linked to an admission."""
    events = ParquetTables(spark, data_dir)["labevents"].select(
        "labevent_id", "subject_id", "itemid", "value"
    )
    return rows.filter_in_list(events, "itemid", LAB_PANEL)


def filled_normal_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's normal range, filling missing bounds with -1."""
    ranges = ParquetTables(spark, data_dir)["d_items"].select(
        "itemid", "lownormalvalue", "highnormalvalue"
    )
    return rows.fill_missing(ranges, -1, exclude=["itemid"])


def first_item_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the item dictionary by label, keeping the first row."""
    return rows.dedup_first(
        ParquetTables(spark, data_dir)["d_items"], ["label"], "line_no"
    )


def busiest_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stays with the most chart readings."""
    by_stay = (
        ParquetTables(spark, data_dir)["chartevents"]
        .dropna(subset="stay_id")
        .groupBy("stay_id")
    )
    return rows.top_k(
        by_stay.agg(count("*").alias("n_readings")), "n_readings", 10, "stay_id"
    )


def stays_with_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join ICU stays to patient demographics."""
    tables = ParquetTables(spark, data_dir)
    patients = rows.dedup_first(tables["patients"], ["subject_id"], "line_no").drop(
        "line_no"
    )
    return joins.enrich_left(tables["icustays"], patients, "subject_id")


def charted_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dictionary rows of items with at least one chart event."""
    tables = ParquetTables(spark, data_dir)
    return joins.semi_join(tables["d_items"], tables["chartevents"], "itemid")


def readings_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item, stay and time of every chart reading, with the item's dictionary category."""
    tables = ParquetTables(spark, data_dir)
    readings = tables["chartevents"].select("itemid", "stay_id", "charttime")
    return joins.lookup_join(readings, tables["d_items"], "itemid", "category")


def warnings_by_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monitor warnings per charted stay, keyed by the stay's admission id in ``icustays``.

    Each stay is counted once. A stay linked to several admissions is assigned to the smallest ``hadm_id``.
    """
    tables = ParquetTables(spark, data_dir)
    chartevents = rows.drop_nulls(tables["chartevents"], ["stay_id"])
    warning_counts = chartevents.groupBy("stay_id").agg(
        count_if(col("warning") == 1).alias("n_warnings")
    )
    stay_to_admission = (
        tables["icustays"].groupBy("stay_id").agg(F.min("hadm_id").alias("hadm_id"))
    )
    return joins.rekey(warning_counts, stay_to_admission, "stay_id", "hadm_id")


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lab readings, diagnoses and stays for every admission row, with null where there are none."""
    tables = ParquetTables(spark, data_dir)
    counts = [
        tables[name].groupBy("hadm_id").agg(count("*").alias(f"n_{name}"))
        for name in ("labevents", "diagnoses_icd", "icustays")
    ]
    return joins.join_feature_blocks(
        tables["admissions"].select("hadm_id", LABEL_COLUMN), counts, "hadm_id"
    )


def chart_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and sample standard deviation of every chart item per stay."""
    return aggregates.group_mean_std(
        ParquetTables(spark, data_dir)["chartevents"], "stay_id", "itemid", "valuenum"
    )


def lab_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, minimum and maximum of every lab test per admission."""
    return aggregates.group_mean_min_max(
        ParquetTables(spark, data_dir)["labevents"], "hadm_id", "itemid", "valuenum"
    )


def number_of_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct ICU stays."""
    return aggregates.count_distinct(
        ParquetTables(spark, data_dir)["icustays"], "stay_id"
    )


def admissions_per_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct admissions per diagnosis code. Identical ICD-9 and ICD-10 codes are counted separately."""
    diagnoses = rows.drop_nulls(
        ParquetTables(spark, data_dir)["diagnoses_icd"], ["icd_code"]
    )
    diagnoses = diagnoses.withColumn(
        "code", struct(effective_icd_version().alias("route"), "icd_code")
    )
    return aggregates.count_entities_per_item(diagnoses, "code", "hadm_id").select(
        "code.*", "n_entities"
    )


def common_lab_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lab tests taken in at least one percent of admissions."""
    tables = ParquetTables(spark, data_dir)
    return aggregates.find_frequent_items(
        tables["labevents"], tables["admissions"], "itemid", "hadm_id", 1.0
    )


def mean_stay_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean ICU length of stay per admission, in days."""
    stays = ParquetTables(spark, data_dir)["icustays"].select(
        "hadm_id", finite_or_null("los").alias("los")
    )
    return aggregates.average_by_parent(stays, ["hadm_id"])


def category_short_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each categorized item with its category's size and shortest label."""
    items = ParquetTables(spark, data_dir)["d_items"].select(
        "itemid", "category", "label", "line_no"
    )
    return aggregates.with_shortest_label(
        items.dropna(subset="category"), "category", "label", ["line_no", "itemid"]
    )


def electrolyte_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum of each electrolyte for every admission with a lab reading."""
    ranges = lab_ranges(spark, data_dir).withColumn(
        "test_name", recode("itemid", LAB_PANEL)
    )
    return reshape.pivot_stats(
        ranges, "hadm_id", "test_name", ["min", "max"], ELECTROLYTES
    )


def electrolytes_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-hot encode the electrolyte tests ordered for every admission with a panel test."""
    return reshape.multi_hot(
        named_lab_events(spark, data_dir), "hadm_id", "test_name", ELECTROLYTES
    )


def named_lab_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every lab event with its panel test name, or null for tests outside the panel."""
    test_name = recode("itemid", LAB_PANEL).alias("test_name")
    return ParquetTables(spark, data_dir)["labevents"].select(
        "labevent_id", "hadm_id", test_name
    )


def item_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each item's label, category and unit into a description."""
    description = join_text(["label", "category", "unitname"], " | ").alias(
        "description"
    )
    return ParquetTables(spark, data_dir)["d_items"].select("itemid", description)


def versioned_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every diagnosis with its effective code system, ``ICD-9`` or ``ICD-10``."""
    code_system = prefix_code(effective_icd_version(), "ICD-").alias("code_system")
    return ParquetTables(spark, data_dir)["diagnoses_icd"].select(
        "hadm_id", code_system, "icd_code"
    )


def stays_with_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each charted stay had at least one monitor warning."""
    by_stay = (
        ParquetTables(spark, data_dir)["chartevents"]
        .dropna(subset="stay_id")
        .groupBy("stay_id")
    )
    return by_stay.agg(to_binary_flag(F.sum("warning")).alias("had_warning"))


def spelling_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each item's label using character trigrams, which requires no model weights."""
    return embed_text(
        ParquetTables(spark, data_dir)["d_items"].select("itemid", "label"),
        "label",
        trigram_encoder(),
    )


def word_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster synonyms by word embedding, using each cluster's first word in sort order as ``headword``."""
    words = ParquetTables(spark, data_dir)["word_vectors"].withColumn(
        "word_id", xxhash64("word")
    )
    members = words.join(cluster_by_threshold(words, "word_id", "embedding"), "word_id")
    headwords = members.groupBy("cluster").agg(F.min("word").alias("headword"))
    return joins.lookup_join(members, headwords, "cluster", "headword").select(
        "word", "headword"
    )


def model_inputs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the feature matrix as arrays, excluding diagnosis flags because they are coded only at discharge."""
    cohort, blocks = FeatureStore.over_parquet(
        spark, data_dir, out_dir
    ).cohort_and_blocks()
    matrix = rows.project_columns(
        build_feature_matrix(cohort, **blocks), drop=blocks["diagnoses"].columns[1:]
    )
    return assemble_features(matrix, "hadm_id", LABEL_COLUMN).withColumn(
        "features", vector_to_array("features")
    )


def age_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of patient age as the sole predictor of in-hospital mortality."""
    tables = ParquetTables(spark, data_dir)
    return roc_auc(
        build_cohort(tables["admissions"], tables["patients"]),
        LABEL_COLUMN,
        "anchor_age",
    )
