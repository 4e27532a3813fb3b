"""Quality filtering using two fixed rules and a decision list learned from labelled documents.

Words are delimited by ASCII whitespace. All counts are exact.
"""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, xxhash64

from wardlens.llm.batches import with_batch_columns, sanitize_text
from wardlens.llm.decision_lists import Rule, first_matching_rule, learn_rules
from wardlens.llm.words import (
    Words,
    ranges_to_mask,
    is_first_occurrence,
    reduce_sliding_windows,
    pair_ids,
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3
_SHORT_WORD_BYTES = 3
_COUNT_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words "
    "n_lines n_distinct_words n_short_words n_capitals n_digits n_punctuation"
).split()
# Ratio features available to the rules, as (numerator, denominator) columns.
_RATIOS = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "word_length": ("word_chars", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "line_length": ("n_words", "n_lines"),
}


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add per-document counts and a ``base_failed`` flag for text that is too short or too repetitive.

    The counts include ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``),
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in any
    trigram that occurs more than once in the text). All counts are 0 for null text.
    """
    counts_df = with_batch_columns(
        docs,
        _compute_text_counts,
        [sanitize_text()],
        ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS),
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    return counts_df.withColumn(
        "base_failed",
        (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words),
    )


def _compute_text_counts(texts: pa.Array) -> list[np.ndarray]:
    words, lines = Words(texts), Words(texts, b"\n")
    word_byte_lengths = words.ends - words.begins
    whitespace_counts = pc.binary_length(texts).to_numpy() - words.total(
        word_byte_lengths
    )
    has_word = np.searchsorted(words.begins, lines.begins) < np.searchsorted(
        words.begins, lines.ends
    )
    doc_word_ids = pair_ids(words.rows, words.ids)
    starts = words.windows(_REPEAT_WINDOW)
    window_ids = reduce_sliding_windows(doc_word_ids, _REPEAT_WINDOW, pair_ids)[starts]
    starts = starts[np.bincount(window_ids)[window_ids] > 1]
    counts = {
        "n_words": words.counts,
        "word_chars": pc.utf8_length(texts).to_numpy() - whitespace_counts,
        "n_symbols": words.count_bytes(_SYMBOLS),
        "n_dup_lines": lines.total(
            has_word & ~is_first_occurrence(pair_ids(lines.rows, lines.ids))
        ),
        "n_repeat_words": words.total(
            ranges_to_mask(starts, starts + _REPEAT_WINDOW, len(words))
        ),
        "n_lines": lines.total(has_word),
        "n_distinct_words": words.total(is_first_occurrence(doc_word_ids)),
        "n_short_words": words.total(word_byte_lengths <= _SHORT_WORD_BYTES),
        "n_capitals": words.count_bytes(string.ascii_uppercase.encode()),
        "n_digits": words.count_bytes(string.digits.encode()),
        "n_punctuation": words.count_bytes(string.punctuation.encode()),
    }
    return [counts[name] for name in _COUNT_COLUMNS]


def _build_rule_features() -> dict[str, Column]:
    ratios = {
        name: col(numerator) / greatest(denominator, lit(1))
        for name, (numerator, denominator) in _RATIOS.items()
    }
    return {**ratios, "n_words": col("n_words").cast("double")}


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, max_rows: int = 50_000, **options
) -> list[Rule]:
    """Learn rejection rules from ``labels`` (doc_id, quality) for documents that pass the fixed rules.

    Quality is 0 for bad and 1 for good; nulls and other values are ignored. If an id has multiple labels,
    the lowest is used. No rules are learned unless both classes are present.

    Args:
        max_rows: maximum number of training documents, sampled by a hash of their id.
        options: passed through to ``learn_rules``.
    """
    sample_hash = xxhash64("doc_id")
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    sampled_labels = (
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(sample_hash)
        .limit(max_rows)
    )
    examples = add_text_statistics(
        docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    )
    feature_columns = [
        column.alias(name) for name, column in _build_rule_features().items()
    ]
    examples = (
        examples.filter("not base_failed")
        .select(sample_hash.alias("draw"), "quality", *feature_columns)
        .distinct()
    )
    sample = examples.orderBy(examples.columns).limit(max_rows).toArrow()
    features = {name: sample[name].to_numpy() for name in _build_rule_features()}
    return learn_rules(features, sample["quality"].to_numpy() == 0, **options)


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``add_text_statistics`` columns, ``rejected_by`` (the first matching learned rule) and ``kept``.

    A document is kept if it passes the fixed rules and matches no learned rule. Requires no shuffle.
    """
    evaluated_df = add_text_statistics(docs).withColumn(
        "rejected_by", first_matching_rule(rules, _build_rule_features())
    )
    return evaluated_df.withColumn(
        "kept", ~col("base_failed") & col("rejected_by").isNull()
    )
