"""Five-stage pipeline that converts raw documents to token IDs for training.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last return the ``documents`` columns. Null texts are filtered out by the first stage
and treated as empty strings by the others. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from wardlens.llm import decontamination, jobs, language, repeats, simhash
from wardlens.runtime.scratch import materialize_and_release_shuffle

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the documents' labels and drop texts with no identified language."""
    return language.filter_identified_languages(
        docs.select(COLUMNS), language.fit_language_model(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs.select(COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document and drop documents whose words are all removed."""
    has_removals = col("n_removed") > 0
    deduped_df = repeats.remove_repeats(docs.select(COLUMNS)).filter(
        ~has_removals | (col("n_removed") < col("n_words"))
    )
    return deduped_df.withColumn(
        "n_chars", when(has_removals, length("text")).otherwise(col("n_chars"))
    ).select(COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark."""
    return decontamination.drop_contaminated(
        docs.select(COLUMNS), jobs.read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed token IDs, with digests of the IDs and of the decoded bytes."""
    return jobs.round_trip_digests(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_release_shuffle(stage(spark, docs, sf_dir))
    return docs
