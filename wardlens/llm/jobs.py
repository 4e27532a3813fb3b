"""Corpus jobs over a folder of Parquet tables: ``documents``, ``pages``, ``benchmark`` and ``labels``.

Each job returns a result for every input row. Large values are reported as digests so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lower,
    lpad,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    trim,
)

from wardlens.llm import (
    byte_bpe,
    decontamination,
    extraction,
    language,
    quality,
    repeats,
    simhash,
    token_files,
)
from wardlens.llm.batches import sanitize_text
from wardlens.llm.token_counts import count_tokens
from wardlens.llm.url_filter import Rule, classify_urls, extract_path
from wardlens.runtime.files import join_path
from wardlens.runtime.scratch import output_path

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
BPE_RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_language_model(docs: DataFrame) -> language.LanguageModel:
    """Train a language identification model on three quarters of ``docs``, holding out the rest for evaluation."""
    return language.fit_language_model(docs.filter(~_is_held_out()))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language and score, and whether it was held out from training."""
    docs = read_table(spark, folder, "documents")
    predictions = language.identify_language(docs, train_language_model(docs))
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text, its length in code points and the path it was extracted from."""
    extracted = extraction.extract_main_text(read_table(spark, folder, "pages"))
    return extracted.select(
        "page_id",
        "url",
        "text",
        length("text").cast("bigint").alias("n_chars"),
        "content_path",
    )


def token_counts(
    spark: SparkSession,
    folder: str,
    tokenizer: str = "piece_bpe_32k.model",
    limit: int = 4096,
) -> DataFrame:
    """Return each document's size in UTF-8 bytes and in tokens, and whether it exceeds ``limit`` tokens."""
    docs_with_counts = count_tokens(read_table(spark, folder, "documents"), tokenizer)
    n_bytes = octet_length(sanitize_text()).cast("bigint")
    return docs_with_counts.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked using ``URL_RULES``, falling back to its host's path templates.

    Each URL path ends with the id of the page's document. The page inherits that document's quality
    label, if it has one.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    doc_id = regexp_extract(
        extract_path("url"), r"/([0-9]+)(?:\.\w+|/)?\z", 1
    ).try_cast("bigint")
    labelled_urls = pages.select("url", doc_id.alias("doc_id")).join(
        read_table(spark, folder, "labels").select(
            "doc_id", (col("quality") == 1).alias("good")
        ),
        "doc_id",
    )
    return classify_urls(pages, labelled_urls, URL_RULES).drop("url")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    docs = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word windows seen in earlier documents, and return word counts and a digest of the remaining text."""
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    deduplicated = repeats.remove_repeats(read_table(spark, folder, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, whether it is kept, and the learned rule that rejects it, if any."""
    docs = read_table(spark, folder, "documents")
    results = quality.apply_quality_rules(
        docs, quality.fit_quality_rules(docs, read_table(spark, folder, "labels"))
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select("doc_id", *metric_cols, "base_failed", "kept", "rejected_by")


def stored_tokens(
    spark: SparkSession,
    folder: str,
    tokenizer: str = "word_bpe_49k.json",
    end_id: int = 2,
    out_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files in ``out_dir``, then read them back and summarise each document."""
    path = output_path(spark, out_dir, "tokens")
    token_files.write_tokens(
        read_table(spark, folder, "documents"), path, tokenizer, end_id
    )
    stored_docs = token_files.read_tokens(spark, path)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def round_trip_digests(docs: DataFrame, rank_file: str = BPE_RANK_FILE) -> DataFrame:
    """Return each document's byte-level BPE token ids, token count, and digests of the ids and decoded text."""
    round_tripped = byte_bpe.encode_and_decode(
        docs, byte_bpe.BytePairCodec.open(rank_file)
    )
    digests = [
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]
    return round_tripped.select("doc_id", "n_tokens", *digests, "token_ids")


def byte_pair_round_trip(
    spark: SparkSession, folder: str, rank_file: str = BPE_RANK_FILE
) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of the token ids and decoded text."""
    return round_trip_digests(read_table(spark, folder, "documents"), rank_file).drop(
        "token_ids"
    )
