"""Find and remove benchmark passages in training documents.

The benchmark's word windows (n-grams) are indexed in a broadcast hash set, so the corpus is scanned
without a shuffle. Every hash match is verified word by word. Words are runs of ASCII letters, ASCII digits
and non-ASCII characters, with A-Z lowercased.
"""

import math
from collections.abc import Iterator
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    col,
    concat_ws,
    count,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from wardlens.llm.batches import (
    with_batch_columns,
    restore_columns,
    stash_columns,
    sanitize_text,
)
from wardlens.llm.words import (
    SPANS_TYPE,
    Words,
    ranges_to_mask,
    expand_ranges,
    to_list_array,
    mix,
    reduce_sliding_windows,
    pair_ids,
)
from wardlens.runtime.scratch import materialize

WINDOW_WORDS = 10
BENCHMARK_BYTES_PER_PASS = 2**24

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_CONTAMINATION_SCHEMA = (
    f"n_words bigint, n_hit bigint, hit_spans {SPANS_TYPE}, item_ids array<string>"
)
_LOW_32_BITS_MASK = 2**32 - 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    bytes_per_pass: int = BENCHMARK_BYTES_PER_PASS,
) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (words inside matched benchmark windows), ``hit_spans`` and ``item_ids``.

    A window is ``window`` consecutive words of an item, or the whole item if shorter. Items without words have no
    windows. ``item_ids`` holds the distinct matched ids as sorted strings; items with a null id match but are not listed.

    Args:
        benchmark: a DataFrame with ``item_id`` and ``text``.
        bytes_per_pass: maximum bytes of benchmark text to broadcast at once; the hash set is about twelve times
            that size. A larger benchmark is checked in several passes, with the same result.
    """
    sc = docs.sparkSession.sparkContext
    working_df = stash_columns(
        docs, text=col("text"), hit_spans=lit(None).cast(SPANS_TYPE), item_ids=array()
    )
    for pass_index, items in enumerate(_split_benchmark(benchmark, bytes_per_pass)):
        scan = partial(_scan, sc.broadcast(_build_window_index(items, window)))
        working_df = (materialize(working_df) if pass_index else working_df).withColumn(
            "earlier_ids", col("item_ids")
        )
        working_df = with_batch_columns(
            working_df, scan, [sanitize_text(), col("hit_spans")], _CONTAMINATION_SCHEMA
        )
        working_df = working_df.withColumn(
            "item_ids",
            sort_array(array_compact(array_union("earlier_ids", "item_ids"))),
        )
    return restore_columns(
        working_df, docs, "n_words", "n_hit", "hit_spans", "item_ids"
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the documents with no ``find_contamination`` matches, leaving their columns unchanged."""
    annotated_df = find_contamination(
        stash_columns(docs, text=col("text")), benchmark, **options
    )
    return restore_columns(annotated_df.filter("n_hit = 0"), docs)


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Remove the words matched by ``find_contamination`` from ``text``, keeping all rows. Null text becomes empty."""
    annotated_df = find_contamination(
        stash_columns(docs, text=col("text")), benchmark, **options
    )
    return restore_columns(
        with_batch_columns(
            annotated_df,
            _remove_spans,
            [sanitize_text(), col("hit_spans")],
            "text string",
        ),
        docs,
        "text",
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> list[pa.Array]:
    words = Words(texts, _SEPARATORS)
    return [words.without(words.marks(spans))]


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition the distinct items until each partition measures at most ``max_bytes`` or has a single item."""

    def partition_items(items: DataFrame, depth: int) -> Iterator[pa.Table]:
        n_items, total_bytes = items.agg(
            count("*"), F.sum(octet_length(concat_ws(" ", "item_id", "text")))
        ).first()
        if n_items <= 1 or total_bytes <= max_bytes:
            yield items.toArrow()
            return
        n_partitions = math.ceil(1.25 * total_bytes / max_bytes)
        for partition_id in range(n_partitions):
            yield from partition_items(
                items.filter(
                    pmod(xxhash64(lit(depth), "item_id", "text"), n_partitions)
                    == partition_id
                ),
                depth + 1,
            )

    return partition_items(
        benchmark.select(
            col("item_id").cast("string"), sanitize_text().alias("text")
        ).distinct(),
        0,
    )


def _build_window_index(items: pa.Table, window: int) -> SimpleNamespace:
    """Build an index of the items' words and ids, with one hash set of windows per window length."""
    words = Words(pc.ascii_lower(items["text"].combine_chunks()), _SEPARATORS)
    lengths = np.minimum(words.counts, window)
    word_hashes = words.hashes()
    hash_sets = {}
    for length in np.unique(lengths[lengths > 0]).tolist():
        starts = words.windows(length)
        hash_sets[length] = _build_hash_set(
            words, word_hashes, starts[lengths[words.rows[starts]] == length], length
        )
    return SimpleNamespace(
        words=words.values, item_ids=items["item_id"].combine_chunks(), sets=hash_sets
    )


def _build_hash_set(
    words: Words, word_hashes: np.ndarray, starts: np.ndarray, length: int
) -> SimpleNamespace:
    """Build a chained hash table in flat arrays, with one entry per distinct window.

    Bucket ``b`` holds entries ``buckets[b]`` up to ``buckets[b + 1]``. Each entry stores its hash, the start of
    one occurrence, and the items that contain it, listed in ``items`` starting at ``item_offsets[entry]``.
    """
    window_keys = reduce_sliding_windows(words.ids, length, pair_ids)[starts]
    _, first_indices, window_ids = np.unique(
        window_keys, return_index=True, return_inverse=True
    )
    hashes = reduce_sliding_windows(word_hashes, length, mix)[starts[first_indices]]
    order = np.argsort(hashes)
    bucket_bits = len(hashes).bit_length() + 1
    entry_item_pairs = np.unique(
        np.argsort(order)[window_ids] << 32 | words.rows[starts]
    )
    return SimpleNamespace(
        shift=64 - bucket_bits,
        buckets=np.searchsorted(
            hashes[order] >> 64 - bucket_bits,
            np.arange(2**bucket_bits + 1, dtype=np.uint64),
        ).astype(np.int32),
        hashes=hashes[order],
        starts=starts[first_indices][order].astype(np.int32),
        item_offsets=np.searchsorted(
            entry_item_pairs >> 32, np.arange(len(hashes) + 1)
        ).astype(np.int32),
        items=(entry_item_pairs & _LOW_32_BITS_MASK).astype(np.int32),
    )


def _scan(shared: Broadcast, texts: pa.Array, earlier_spans: pa.Array) -> tuple:
    index = shared.value
    words = Words(pc.ascii_lower(texts), _SEPARATORS)
    hit_mask = words.marks(earlier_spans)
    word_hashes = words.hashes()
    doc_item_pairs = [np.zeros(0, np.int64)]
    for length, hash_set in index.sets.items():
        starts, entries = _look_up(
            hash_set,
            words.windows(length),
            reduce_sliding_windows(word_hashes, length, mix),
        )
        for offset in range(length):
            is_match = pc.equal(
                words.values.take(starts + offset),
                index.words.take(hash_set.starts[entries] + offset),
            )
            is_match = is_match.to_numpy(zero_copy_only=False)
            starts = starts[is_match]
            entries = entries[is_match]
        hit_mask |= ranges_to_mask(starts, starts + length, len(words))
        doc_entry_pairs = np.unique(words.rows[starts] << 32 | entries)
        pair_indices, item_positions = expand_ranges(
            *[
                hash_set.item_offsets[(doc_entry_pairs & _LOW_32_BITS_MASK) + bound]
                for bound in (0, 1)
            ]
        )
        doc_item_pairs.append(
            doc_entry_pairs[pair_indices] & ~_LOW_32_BITS_MASK
            | hash_set.items[item_positions]
        )
    doc_item_pairs = np.unique(np.concatenate(doc_item_pairs))
    item_ids = to_list_array(
        index.item_ids.take(doc_item_pairs & _LOW_32_BITS_MASK),
        np.searchsorted(doc_item_pairs >> 32, np.arange(len(texts) + 1)),
    )
    return words.counts, words.total(hit_mask), words.spans(hit_mask), item_ids


def _look_up(
    hash_set: SimpleNamespace, starts: np.ndarray, window_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Probe the hash set and return the window start and entry index of every hash match."""
    hashes = window_hashes[starts]
    buckets = (hashes >> hash_set.shift).view(np.int64)
    probes, entries = expand_ranges(
        hash_set.buckets[buckets], hash_set.buckets[buckets + 1]
    )
    is_match = hash_set.hashes[entries] == hashes[probes]
    return starts[probes[is_match]], entries[is_match]
