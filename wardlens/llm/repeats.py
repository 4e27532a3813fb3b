"""Detection of duplicate passages across documents by iteratively doubling the window length.

A window can repeat only if all of its sub-windows do. Short windows are therefore compared first, and
only the passages in which they repeat advance to the next level, which doubles the length. This continues
until no candidates remain.

Levels below the minimum passage length do not need to compare every window. Identical passages contain
the same windows, so each is represented by its minimizer (the window with the lowest hash), which adjacent
passages usually share. This shrinks the first shuffle about 20x with no false negatives. From the minimum
length on, every candidate window is compared by a 96-bit fingerprint. Words are delimited by ASCII whitespace.

A window shared by many documents is a hot key that would skew the shuffle. To avoid this, sampling picks a
witness for each hot key: the smallest sampled ``doc_id`` that contains it. Documents with larger ids are then
known repeats, so only the few up to the witness are shuffled by that key. Sampling affects how the work is
distributed, never the result.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from wardlens.llm.batches import (
    with_batch_columns,
    flat_map_batches,
    restore_columns,
    stash_columns,
    sanitize_text,
)
from wardlens.llm.words import (
    SPANS_TYPE,
    Words,
    ranges_to_mask,
    to_list_array,
    mix,
    reduce_sliding_windows,
)
from wardlens.operators.joins import fits_broadcast
from wardlens.runtime.scratch import materialize_and_release_shuffle
from wardlens.runtime.session import create_small_dataframe

MIN_WORDS = 50
INITIAL_WINDOW_LENGTH = 13
WITNESS_SHARE = 0.001
MAX_HOT_KEYS = 2**16

# The checksum identifies exact duplicates and distinguishes different texts that share an id.
_DOCUMENT_KEY = ["doc_id", "checksum"]
_WINDOW_KEY = ["key", "check"]
_OCCURRENCES_SCHEMA = "key bigint, check int, doc_id bigint, checksum bigint, known tinyint, places array<bigint>"
_DOCUMENT_SPANS_SCHEMA = f"doc_id bigint, checksum bigint, spans {SPANS_TYPE}"
_UNKNOWN, _SHARED, _SEEN_EARLIER = range(3)


def remove_repeats(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    first_length: int = INITIAL_WINDOW_LENGTH,
) -> DataFrame:
    """Remove from ``text`` every window of ``min_words`` words that also occurs under a smaller ``doc_id``.

    Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans``. Windows are matched against the
    original input, and the remaining text is preserved byte for byte; null text becomes empty. Repeats within
    a document are kept. Rows with the same id are not deduplicated against each other, and rows with a null id
    are excluded from matching.

    Doubling stops at ``min_words`` because longer windows cover no additional words.
    """
    keyed_docs = _add_document_key(docs)
    removal_dfs = [
        create_small_dataframe(docs.sparkSession, [], _DOCUMENT_SPANS_SCHEMA)
    ]
    for length, spans in _iter_repeats_by_length(
        keyed_docs, min_words, first_length, for_removal=True
    ):
        removal_dfs.append(
            (spans if length == min_words else spans.filter("is_copy")).drop("is_copy")
        )
        if length == min_words:
            break
    keyed_docs = _join_spans(
        keyed_docs, reduce(DataFrame.unionByName, removal_dfs), "left"
    )
    output_schema = (
        f"text string, n_words bigint, n_removed bigint, removed_spans {SPANS_TYPE}"
    )
    keyed_docs = with_batch_columns(
        keyed_docs, _remove_spans, [col("text"), col("spans")], output_schema
    )
    return restore_columns(
        keyed_docs, docs, "text", "n_words", "n_removed", "removed_spans"
    )


def add_longest_repeat(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    first_length: int = INITIAL_WINDOW_LENGTH,
) -> DataFrame:
    """Add ``longest_repeat``: the longest shared passage length, rounded down to ``min_words`` times a power of two.

    The value is 0 if no passage of ``min_words`` words also occurs under another id, or if the id or text is null.
    """
    keyed_docs = _add_document_key(docs)
    length_dfs = [keyed_docs.select(*_DOCUMENT_KEY, lit(0).alias("length"))] + [
        spans.select(*_DOCUMENT_KEY, lit(length))
        for length, spans in _iter_repeats_by_length(
            keyed_docs, min_words, first_length, for_removal=False
        )
        if length >= min_words
    ]
    max_lengths = (
        reduce(DataFrame.union, length_dfs)
        .groupBy(_DOCUMENT_KEY)
        .agg(F.max("length").alias("longest_repeat"))
    )
    return restore_columns(
        keyed_docs.join(max_lengths, _DOCUMENT_KEY, "left").fillna(0, "longest_repeat"),
        docs,
        "longest_repeat",
    )


def _add_document_key(docs: DataFrame) -> DataFrame:
    return stash_columns(
        docs,
        text=sanitize_text(),
        doc_id=col("doc_id").cast("bigint"),
        checksum=xxhash64("text"),
    )


def _iter_repeats_by_length(
    keyed_docs: DataFrame, min_words: int, length: int, for_removal: bool
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each window length and the spans where windows of that length repeat, until no candidates remain.

    Args:
        for_removal: keep only the first of several identical texts as a candidate, and at ``min_words`` yield
            only the spans that also occur under a smaller id.
    """
    if min(min_words, length) < 1:
        raise ValueError("A window needs at least one word")
    full_span = array(struct(lit(0), lit(2**31 - 1))).cast(SPANS_TYPE)
    candidates = keyed_docs.filter("doc_id is not null").select(
        "text", *_DOCUMENT_KEY, full_span.alias("spans")
    )
    # The repeats resolved within a batch depend on its rows, so a retried task must produce the same batches.
    length = min(length, min_words)
    ordered_candidates = candidates.sortWithinPartitions(_DOCUMENT_KEY)
    while not candidates.isEmpty():
        passage = max(length, min_words)
        find_occurrences = partial(
            _find_occurrences,
            length=length,
            passage=passage,
            witnesses=_sample_hot_keys(candidates, length, passage),
        )
        occurrences = flat_map_batches(
            ordered_candidates, find_occurrences, _OCCURRENCES_SCHEMA
        )
        filter_repeats = (
            _filter_cross_document_repeats
            if not for_removal
            else (
                _filter_cross_text_repeats_or_copies
                if length < passage
                else _filter_previously_seen
            )
        )
        spans = _aggregate_spans(filter_repeats(occurrences), passage)
        yield length, spans
        next_candidates = _join_spans(
            candidates.drop("spans"), spans.filter("not is_copy"), "inner"
        )
        candidates = ordered_candidates = materialize_and_release_shuffle(
            next_candidates.select(candidates.columns)
        )
        length = min(2 * length, min_words) if length < min_words else 2 * length


def _sample_hot_keys(candidates: DataFrame, length: int, passage: int) -> pa.Table:
    """Return up to ``MAX_HOT_KEYS`` of the most frequent shared keys in a sample, each with its smallest sampled id."""
    sample = candidates.sample(WITNESS_SHARE, seed=0).select("text", "doc_id", "spans")
    return (
        flat_map_batches(
            sample,
            partial(_keys, length=length, passage=passage),
            "key bigint, check int, doc_id bigint",
        )
        .groupBy(_WINDOW_KEY)
        .agg(
            F.min("doc_id").alias("witness"),
            F.max("doc_id").alias("latest"),
            count("*").alias("frequency"),
        )
        .filter("witness < latest")
        .orderBy(desc("frequency"))
        .limit(MAX_HOT_KEYS)
        .select(*_WINDOW_KEY, "witness")
        .toArrow()
    )


def _aggregate_over_key(aggregate: Column, *extra_keys: str) -> Column:
    return aggregate.over(Window.partitionBy(*_WINDOW_KEY, *extra_keys))


def _is_repeated_across(column: str) -> Column:
    """Return whether a key occurs with multiple values of ``column`` or is already known to repeat."""
    min_value = _aggregate_over_key(F.min(column))
    max_value = _aggregate_over_key(F.max(column))
    return (min_value != max_value) | (_aggregate_over_key(F.max("known")) != _UNKNOWN)


def _filter_cross_document_repeats(sightings: DataFrame) -> DataFrame:
    return sightings.withColumns(
        {"repeats": _is_repeated_across("doc_id"), "is_copy": lit(False)}
    ).filter("repeats")


def _filter_cross_text_repeats_or_copies(sightings: DataFrame) -> DataFrame:
    """Keep occurrences that are shared with a different text or belong to an exact duplicate of an earlier document."""
    is_copy = _aggregate_over_key(F.min("doc_id"), "checksum") < col("doc_id")
    flagged_df = sightings.withColumn(
        "repeats", _is_repeated_across("checksum")
    ).withColumn("is_copy", is_copy)
    return flagged_df.filter("repeats or is_copy")


def _filter_previously_seen(sightings: DataFrame) -> DataFrame:
    is_repeat = (col("known") == _SEEN_EARLIER) | (
        _aggregate_over_key(F.min("doc_id")) < col("doc_id")
    )
    return sightings.withColumns({"repeats": is_repeat, "is_copy": lit(False)}).filter(
        "repeats"
    )


def _aggregate_spans(sightings: DataFrame, passage: int) -> DataFrame:
    """Aggregate occurrences into per-document ``is_copy`` and ``spans``, with at most one span per ``passage`` words.

    Every occurrence has at least ``passage`` words, so those that start in the same bucket overlap and can be merged.
    """
    packed_spans = sightings.select(
        *_DOCUMENT_KEY, "is_copy", explode("places").alias("place")
    ).repartition(*_DOCUMENT_KEY)
    start = shiftright("place", 32).cast("int")
    stop = col("place").bitwiseAND(2**32 - 1).cast("int")
    is_copy = bool_or("is_copy").alias("is_copy")
    return materialize_and_release_shuffle(
        packed_spans.groupBy(*_DOCUMENT_KEY, start - start % passage)
        .agg(
            is_copy,
            struct(F.min(start).alias("start"), F.max(stop).alias("stop")).alias(
                "span"
            ),
        )
        .groupBy(_DOCUMENT_KEY)
        .agg(is_copy, collect_list("span").alias("spans"))
    )


def _join_spans(docs: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    return docs.join(
        spans.hint("broadcast" if fits_broadcast(spans) else "shuffle_hash"),
        _DOCUMENT_KEY,
        how,
    )


def _find_occurrences(
    texts: pa.Array,
    doc_ids: pa.Array,
    checksums: pa.Array,
    spans: pa.Array,
    length: int,
    passage: int,
    witnesses: pa.Table | None = None,
) -> tuple:
    """Return one row per key with all its positions in the batch's lowest-id document that contains it.

    Other documents in the batch with that key are known repeats, as are those with an id above the key's
    witness. Their spans are emitted under synthetic keys to avoid skew.
    """
    words, ids = Words(texts), doc_ids.to_numpy()
    keys, checks, starts, stops = _find_keyed_runs(
        words, words.marks(spans), length, passage
    )
    order = np.lexsort([ids[words.rows[starts]], checks, keys])
    keys = keys[order]
    checks = checks[order]
    starts = starts[order]
    stops = stops[order]
    rows = words.rows[starts]

    is_new_key = _mark_run_starts(keys, checks)
    group_ids = np.cumsum(is_new_key) - 1
    is_repeat = ids[rows] > ids[rows[is_new_key]][group_ids]
    is_shared = np.bincount(group_ids, is_repeat, len(group_ids))[group_ids] > 0
    if witnesses:
        is_later = pc.greater(
            ids[rows], _lookup_hot_key_doc_ids(keys, checks, witnesses)
        )
        is_repeat |= is_later.fill_null(False).to_numpy()
        is_shared |= is_later.is_valid().to_numpy()
    first_indices = np.flatnonzero((is_new_key | _mark_run_starts(rows)) & ~is_repeat)
    resolved_starts, resolved_stops = words.runs(
        ranges_to_mask(starts[is_repeat], stops[is_repeat], len(words))
    )
    resolved_rows = words.rows[resolved_starts]

    starts = np.append(starts[~is_repeat], resolved_starts)
    stops = np.append(stops[~is_repeat], resolved_stops)
    doc_offsets = words.firsts[words.rows[starts]]
    packed_spans = (starts - doc_offsets) << 32 | (stops - doc_offsets)
    n_unresolved = len(packed_spans) - len(resolved_rows)
    offsets = np.append(
        (np.cumsum(~is_repeat) - 1)[first_indices],
        np.arange(n_unresolved, len(packed_spans) + 1),
    )
    synthetic_keys = mix(
        ids[resolved_rows].view(np.uint64), packed_spans[n_unresolved:].view(np.uint64)
    )
    rows = np.append(rows[first_indices], resolved_rows)
    return (
        np.append(keys[first_indices], synthetic_keys).view(np.int64),
        np.append(checks[first_indices], np.zeros(len(resolved_rows), np.int32)),
        ids[rows],
        checksums.take(rows),
        np.append(
            np.where(is_shared[first_indices], _SHARED, _UNKNOWN),
            np.full(len(resolved_rows), _SEEN_EARLIER),
        ),
        to_list_array(packed_spans, offsets),
    )


def _lookup_hot_key_doc_ids(
    keys: np.ndarray, checks: np.ndarray, witnesses: pa.Table
) -> pa.ChunkedArray:
    """Return the smallest sampled document id for each key, or null if it is not a hot key."""
    matches = witnesses.take(pc.index_in(keys.view(np.int64), witnesses["key"]))
    return pc.if_else(pc.equal(matches["check"], checks), matches["witness"], None)


def _keys(
    texts: pa.Array, doc_ids: pa.Array, spans: pa.Array, length: int, passage: int
) -> tuple:
    words = Words(texts)
    keys, checks, starts, _ = _find_keyed_runs(
        words, words.marks(spans), length, passage
    )
    return keys.view(np.int64), checks, doc_ids.take(words.rows[starts])


def _find_keyed_runs(
    words: Words, candidate_mask: np.ndarray, length: int, passage: int
) -> tuple[np.ndarray, ...]:
    """Return the key, check hash, start and stop of each run of candidate passages with the same minimizer."""
    starts = words.windows(passage)
    starts = starts[
        reduce_sliding_windows(candidate_mask, passage, np.logical_and)[starts]
    ]
    keys = reduce_sliding_windows(
        reduce_sliding_windows(words.hashes(), length, mix),
        passage - length + 1,
        np.minimum,
    )[starts]
    checks = np.zeros(len(starts), np.int32)
    if length == passage:
        checks = (
            reduce_sliding_windows(words.hashes(seed=1), length, mix)[starts] >> 32
        ).astype(np.int32)
    is_run_start = _mark_run_starts(
        keys, checks, words.rows[starts], starts - np.arange(len(starts))
    )
    return (
        keys[is_run_start],
        checks[is_run_start],
        starts[is_run_start],
        starts[np.roll(is_run_start, -1)] + passage,
    )


def _mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return changed


def _remove_spans(texts: pa.Array, spans: pa.Array) -> tuple:
    words = Words(texts)
    removal_mask = words.marks(spans)
    return (
        words.without(removal_mask),
        words.counts,
        words.total(removal_mask),
        words.spans(removal_mask),
    )
