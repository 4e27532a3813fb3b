"""Near-duplicate document detection using SimHash.

Words are delimited by ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in more
than half of the XXH64 hashes of the text's shingles. Documents are linked if their fingerprints are within
a small Hamming distance, and each connected component forms one group. Fingerprints are deduplicated before
the search, so many exact duplicates cost no more than a single document.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, xxhash64

from wardlens.llm.batches import (
    with_batch_columns,
    restore_columns,
    stash_columns,
    sanitize_text,
)
from wardlens.llm.pivots import find_close_pairs
from wardlens.llm.words import Words, concat_bytes
from wardlens.operators.components import connected_components
from wardlens.operators.joins import skew_join, materialize_for_size_estimate
from wardlens.runtime.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def add_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the 64-bit SimHash ``fingerprint``. Shingle words are joined by one space, and every occurrence counts.

    Text shorter than ``shingle_words`` is treated as a single shingle. Blank or null text has fingerprint 0.
    """
    return with_batch_columns(
        docs,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        [sanitize_text()],
        "fingerprint bigint",
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    words = Words(pc.ascii_lower(texts))
    short_doc_starts = words.firsts[:-1][
        (words.counts > 0) & (words.counts < shingle_words)
    ]
    starts = np.append(words.windows(shingle_words), short_doc_starts)
    rows = words.rows[starts]
    joined_words, offsets = concat_bytes(words.values, b" ")
    ends = offsets[np.minimum(starts + shingle_words, words.firsts[rows + 1])] - 1
    digest = xxhash.xxh64_intdigest
    hashes = (
        digest(joined_words[begin:end], _SEED)
        for begin, end in zip(memoryview(offsets[starts]), memoryview(ends))
    )
    hash_bytes = np.fromiter(hashes, "<u8", len(starts)).view(np.uint8).reshape(-1, 8)
    byte_histograms = [
        np.bincount(rows << 8 | byte, minlength=len(texts) << 8).reshape(-1, 256)
        for byte in hash_bytes.T
    ]
    set_bit_counts = np.hstack(
        [histogram @ _BYTE_TO_BITS for histogram in byte_histograms]
    )
    majority_bits = 2 * set_bit_counts > byte_histograms[0].sum(axis=1, keepdims=True)
    return [np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()]


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the row's connected component.

    Ids can be of any orderable type. Null ids are linked normally, but a component's id is null only if all its ids are.
    """
    fingerprints = materialize(fingerprints.select("doc_id", "fingerprint"))
    components = connected_components(
        materialize(find_close_pairs(fingerprints, max_distance)), is_stored=True
    )
    members = skew_join(
        fingerprints,
        materialize_for_size_estimate(components.toDF("fingerprint", "root")),
        "fingerprint",
    )
    members = materialize(members.withColumn("root", coalesce("root", "fingerprint")))
    groups = members.groupBy("root").agg(
        F.min("doc_id").alias("leader"), count("*").alias("size")
    )
    joined = skew_join(
        members, materialize(groups.filter("size > 1").drop("size")), "root"
    )
    return joined.select(
        "doc_id", "fingerprint", coalesce("leader", "doc_id").alias("component_id")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, without shuffling the text."""
    return group_fingerprints(
        add_fingerprints(docs.select("doc_id", "text"), shingle_words), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group, with its columns unchanged.

    Null ids sort last. Ties are broken by a hash of the text, and only one copy of a duplicate row is kept.
    """
    sort_key = struct(
        col("doc_id").isNull().alias("last"), "doc_id", xxhash64("text").alias("digest")
    )
    keyed_docs = stash_columns(docs, doc_id=sort_key, text=col("text"))
    groups = near_duplicate_groups(keyed_docs, shingle_words, max_distance)
    duplicate_ids = materialize(
        groups.filter("doc_id != component_id").select("doc_id")
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    distinct_docs = (
        keyed_docs.drop("text").withColumn("copy", row_number).filter("copy = 1")
    )
    return restore_columns(
        distinct_docs.join(duplicate_ids, "doc_id", "left_anti"), docs
    )
