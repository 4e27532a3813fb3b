"""Split CSV files of any size into records, processing byte ranges in parallel.

A line starts either at a record boundary or inside a quoted field, and a task cannot tell which applies to its
first line. A first pass therefore summarizes each range's final quote state for both initial states, and extracts
each file's header. A window over each file's summaries resolves the actual state of every range, which is joined
back to the lines. A quote in an unquoted field, as in ``5" needle``, does not affect the quote state.

Lines are assembled into records within their partition. Only records that cross a range boundary are shuffled.
The summaries are one small row per range, comparable to Spark's own list of file splits. Paths are often longer
than lines, so lines are sent to Python with ``source``, a 64-bit path hash, and the path is joined back later.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import attrgetter, itemgetter
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    lag,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from wardlens.functions.csv_text import ends_multiline_record, starts_multiline_record
from wardlens.runtime.scratch import materialize
from wardlens.runtime.session import create_small_dataframe

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_RECORD_BYTES = 2**26
MAX_HEADER_BYTES = 2**20

_OPENS, _CLOSES = 1, 2
_RANGE_SUMMARY_SCHEMA = (
    "source bigint, start bigint, header binary, "
    "from_outside boolean, from_inside boolean, never_closes boolean, is_plain boolean"
)
_RECORD_SCHEMA = "record binary, header bigint, source bigint, start bigint"
_FRAGMENT_SCHEMA = (
    "text binary, header bigint, source bigint, origin bigint, start bigint"
)


class CsvRecords(NamedTuple):
    """The distinct raw ``headers`` and the data records of a set of CSV files.

    ``records`` holds each raw ``record``, its ``header`` index, its ``file``, its range's ``start`` offset and a
    ``row`` id. If read with ``numbered=True``, sorting by ``start`` and ``row`` restores each file's order.
    """

    headers: list[bytes]
    records: DataFrame


def find_records(
    spark: SparkSession,
    path: str,
    line_end: bytes,
    range_bytes: int | None,
    numbered: bool,
) -> CsvRecords:
    """Read the raw records at ``path``. Raises ``ValueError`` with the file name if a quote is unclosed."""
    lines_df = _read_lines(spark, path, line_end, range_bytes)
    ranges_df = materialize(
        _resolve_range_boundaries(_summarize_ranges(lines_df, path, line_end))
    )
    layouts = _collect_distinct_headers(ranges_df)
    if missing_header_files := [
        layout.divided for layout in layouts if layout.divided and not layout.header
    ]:
        if range_bytes is None or range_bytes > MAX_HEADER_BYTES:
            raise ValueError(
                f"The header of {unquote(missing_header_files[0])} does not end"
            )
        return find_records(spark, path, line_end, 64 * range_bytes, numbered)
    if unclosed_quote_files := [
        layout.unclosed for layout in layouts if layout.unclosed
    ]:
        raise ValueError(
            f"A quote in {unquote(min(unclosed_quote_files))} is not closed"
        )
    headers = [bytes(layout.header) for layout in layouts if layout.header]

    if len(headers) == 1 and all(layout.is_plain for layout in layouts):
        complete_df = lines_df.filter(
            (col("start") > 0) | (col("line") != lit(headers[0]))
        )
        complete_df = complete_df.selectExpr(
            "line AS record", "0L AS header", "file", "start"
        )
    else:
        header_index_df = create_small_dataframe(
            ranges_df.sparkSession,
            list(enumerate(headers)),
            "number bigint, header binary",
        )
        ranges_df = ranges_df.join(broadcast(header_index_df), "header")
        find_complete_records = partial(_iter_complete_records, line_end=line_end)
        complete_df = _with_range_metadata(lines_df, ranges_df).mapInArrow(
            find_complete_records, _RECORD_SCHEMA
        )
        complete_df = _with_file(complete_df, ranges_df).select(
            "record", "header", "file", "start"
        )
    row_id = monotonically_increasing_id() if numbered else expr("0L")
    records_df = complete_df.withColumns(
        {"record": col("record").cast("string"), "row": row_id}
    )
    if any(layout.crosses for layout in layouts):
        records_df = records_df.union(
            _assemble_cross_range_records(lines_df, ranges_df, line_end)
        )
    # The union with an empty DataFrame rebinds the result to the caller's session.
    return CsvRecords(
        headers, create_small_dataframe(spark, [], records_df.schema).union(records_df)
    )


def _read_lines(
    spark: SparkSession, path: str, line_end: bytes, range_bytes: int | None
) -> DataFrame:
    """Read each ``line`` with its range and ``turn``, a bitmask of its possible quote state transitions.

    A cloned session keeps the ranges identical across passes, even if the cluster or the settings change.
    """
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_session.conf.set(
        "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
    )
    if range_bytes:
        cloned_session.conf.set("spark.sql.files.maxPartitionBytes", range_bytes)
    line = col("value")
    transition = _OPENS * starts_multiline_record(line).cast(
        "int"
    ) + _CLOSES * ends_multiline_record(line).cast("int")
    return cloned_session.read.text(path, lineSep=line_end.decode()).select(
        *_file_and_source_columns(),
        col("_metadata.file_block_start").alias("start"),
        line.cast("binary").alias("line"),
        when(line.contains('"'), transition).otherwise(0).cast("tinyint").alias("turn"),
    )


def _file_and_source_columns() -> list[Column]:
    file_path = col("_metadata.file_path")
    return [file_path.alias("file"), xxhash64(file_path).alias("source")]


def _summarize_ranges(lines_df: DataFrame, path: str, line_end: bytes) -> DataFrame:
    """Apply ``_iter_range_summaries`` and add ``file``. Line text is needed only in the header's range."""
    transitions_df = lines_df.select(
        "source", "start", when(col("start") == 0, col("line")).alias("line"), "turn"
    )
    files_df = (
        lines_df.sparkSession.read.format("binaryFile")
        .load(path)
        .select(_file_and_source_columns())
    )
    return transitions_df.mapInArrow(
        partial(_iter_range_summaries, line_end=line_end), _RANGE_SUMMARY_SCHEMA
    ).join(broadcast(files_df), "source")


def _resolve_range_boundaries(summaries_df: DataFrame) -> DataFrame:
    """Resolve each range's file ``header`` and ``origin``, the offset of the range where its first record starts.

    ``crosses`` flags ranges that start or end inside a quoted field. ``unclosed`` flags those where the field
    exceeds ``MAX_RECORD_BYTES`` or is still open at the end of the file.
    """
    file_window = Window.partitionBy("file").orderBy("start")
    running_window, preceding_window = (
        file_window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    start = col("start")
    inside = col("inside")
    ends_inside = col("ends_inside")
    # As with lines, a range resets the quote state if both initial states give the same result.
    # Otherwise it preserves or toggles the state.
    reset_state = when(
        expr("from_outside = from_inside"),
        col("from_outside").cast("int") + col("reversals"),
    )
    ranges_df = (
        summaries_df.withColumn(
            "reversals",
            count_if(expr("from_outside AND NOT from_inside")).over(running_window),
        )
        .withColumn(
            "settled",
            coalesce(last(reset_state, ignorenulls=True).over(running_window), lit(0)),
        )
        .withColumn("ends_inside", expr("(settled + reversals) % 2 = 1"))
        .withColumns(
            {
                "inside": lag(ends_inside, 1, False).over(file_window),
                "next": lead(start).over(file_window),
            }
        )
    )
    opens_quote = ends_inside & ~(inside & col("never_closes"))
    opening_range = last(
        when(opens_quote, struct("start", "next")), ignorenulls=True
    ).over(preceding_window)
    exceeds_max_size = inside & (start - opening_range["next"] > MAX_RECORD_BYTES)
    return ranges_df.select(
        "file",
        "source",
        "start",
        "is_plain",
        F.first("header").over(running_window).alias("header"),
        when(inside, opening_range["start"]).otherwise(start).alias("origin"),
        (inside | ends_inside).alias("crosses"),
        (exceeds_max_size | ends_inside & col("next").isNull()).alias("unclosed"),
    )


def _collect_distinct_headers(ranges_df: DataFrame) -> list[Row]:
    """Collect one row per distinct header, in file order.

    ``divided`` is the first file with multiple ranges, and ``unclosed`` is the first with an unclosed quote.
    """
    layouts_df = ranges_df.groupBy("header").agg(
        F.min("file").alias("file"),
        F.min(when(col("start") > 0, col("file"))).alias("divided"),
        F.min(when(col("unclosed"), col("file"))).alias("unclosed"),
        bool_and("is_plain").alias("is_plain"),
        bool_or("crosses").alias("crosses"),
    )
    return sorted(layouts_df.collect(), key=attrgetter("file"))


def _with_range_metadata(lines_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Inner join lines to their range's origin and header index. The broadcast is required to preserve line order."""
    metadata_df = ranges_df.select("source", "start", "origin", "number")
    return lines_df.join(broadcast(metadata_df), ["source", "start"]).select(
        *metadata_df.columns, "line", "turn"
    )


def _with_file(records_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    return records_df.join(
        broadcast(ranges_df.filter("start = 0").select("source", "file")),
        "source",
        "left",
    )


def _assemble_cross_range_records(
    lines_df: DataFrame, ranges_df: DataFrame, line_end: bytes
) -> DataFrame:
    find_fragments = partial(_iter_fragments, line_end=line_end)
    fragments_df = _with_file(
        _with_range_metadata(lines_df, ranges_df.filter("crosses")).mapInArrow(
            find_fragments, _FRAGMENT_SCHEMA
        ),
        ranges_df,
    )
    sorted_fragments = array_sort(
        collect_list(struct("start", col("text").cast("string").alias("text")))
    )
    grouped_df = fragments_df.groupBy("header", "file", "origin").agg(
        sorted_fragments.alias("pieces")
    )
    record = array_join(col("pieces.text"), line_end.decode()).alias("record")
    return materialize(
        grouped_df.select(
            record, "header", "file", "origin", lit(2**63 - 1).alias("row")
        )
    )


def _group_by_range(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator[tuple[pa.Array, np.ndarray]]]]:
    """Yield each range's key (the columns before ``line``) and its ``(lines, transitions)`` chunks."""

    def iter_chunks() -> Iterator[tuple]:
        for source, start, *metadata, lines, transitions in (
            batch.columns for batch in batches if len(batch)
        ):
            is_boundary = pc.or_(
                pc.not_equal(source[1:], source[:-1]),
                pc.not_equal(start[1:], start[:-1]),
            )
            for first, stop in pairwise(
                [0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(lines)]
            ):
                key = tuple(
                    column[first].as_py() for column in (source, start, *metadata)
                )
                yield key, lines[first:stop], transitions[first:stop].to_numpy()

    for key, group in groupby(iter_chunks(), itemgetter(0)):
        yield key, (chunk[1:] for chunk in group)


def _ends_inside_quotes(transitions: np.ndarray, inside: bool) -> np.ndarray:
    """Return whether each line ends inside a quoted field.

    A line that can only open or only close a field resets the quote state. A line that can do both toggles it.
    """
    transitions = np.append(_OPENS if inside else _CLOSES, transitions)
    toggle_counts = np.cumsum(transitions == _OPENS + _CLOSES)
    last_reset = np.maximum.accumulate(
        np.arange(len(transitions))
        * ((transitions == _OPENS) | (transitions == _CLOSES))
    )
    return (
        (transitions[last_reset] == _OPENS)
        ^ ((toggle_counts - toggle_counts[last_reset]) % 2 == 1)
    )[1:]


class _RecordAssembler:
    """Assembles consecutive lines into records. ``unfinished`` buffers the lines of the incomplete record."""

    def __init__(self, line_end: bytes, inside: bool):
        self._line_end = pa.scalar(line_end, pa.large_binary())
        self._inside = inside
        self.unfinished = pa.array([], pa.large_binary())

    def feed(self, lines: pa.Array, transitions: np.ndarray) -> pa.Array:
        """Consume ``lines`` and return the non-empty records they complete.

        An incomplete record larger than ``MAX_RECORD_BYTES`` is emitted as is, so the reader can reject it by length.
        """
        inside = _ends_inside_quotes(transitions, self._inside)
        offsets = np.append(0, np.flatnonzero(~inside) + 1 + len(self.unfinished))
        lines = pa.concat_arrays([self.unfinished, lines.cast(pa.large_binary())])
        if (
            pc.sum(pc.binary_length(lines[offsets[-1] :]), min_count=0).as_py()
            > MAX_RECORD_BYTES
        ):
            offsets = np.append(offsets, len(lines))
        self.unfinished, self._inside = lines[offsets[-1] :], inside[-1]
        records = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, lines), self._line_end
        )
        return records.filter(
            pc.and_(pc.not_equal(records, b""), pc.not_equal(records, b"\r"))
        ).cast(pa.binary())


def _iter_range_summaries(
    batches: Iterable[pa.RecordBatch], line_end: bytes
) -> Iterator[pa.RecordBatch]:
    """Yield a summary per range, with its final quote state when starting ``from_outside`` or ``from_inside`` quotes.

    ``is_plain`` is true if every line is a complete record and no data line duplicates the header.
    """
    for (source, start), chunks in _group_by_range(batches):
        from_outside, from_inside, never_closes, is_plain = False, True, True, True
        header = None
        header_count = 0
        assembler = _RecordAssembler(line_end, inside=False)
        for lines, transitions in chunks:
            if transitions.any():
                from_outside, from_inside = (
                    _ends_inside_quotes(transitions, inside)[-1]
                    for inside in (from_outside, from_inside)
                )
                never_closes &= not (transitions & _CLOSES).any()
                is_plain &= not (transitions & _OPENS).any()
            if start == 0 and (
                header := header
                or b"".join(assembler.feed(lines, transitions)[:1].to_pylist())
            ):
                header_count += pc.sum(pc.equal(lines, header)).as_py()
        yield pa.record_batch(
            {
                "source": [source],
                "start": [start],
                "header": [(header or b"")[: MAX_HEADER_BYTES + 1]],
                "from_outside": [bool(from_outside)],
                "from_inside": [bool(from_inside)],
                "never_closes": [never_closes],
                "is_plain": [is_plain and header_count <= 1],
            }
        )


def _iter_complete_records(
    batches: Iterable[pa.RecordBatch], line_end: bytes
) -> Iterator[pa.RecordBatch]:
    """Yield the records fully contained in one range, excluding headers."""
    for (source, start, origin, header_index), chunks in _group_by_range(batches):
        assembler = _RecordAssembler(line_end, inside=origin != start)
        skip_count = int(start == 0 or origin != start)
        for assembled in filter(len, (assembler.feed(*chunk) for chunk in chunks)):
            records, skip_count = assembled[skip_count:], 0
            metadata = [
                pa.repeat(value, len(records))
                for value in (header_index, source, start)
            ]
            yield pa.record_batch(
                [records, *metadata], names=["record", "header", "source", "start"]
            )


def _iter_fragments(
    batches: Iterable[pa.RecordBatch], line_end: bytes
) -> Iterator[pa.RecordBatch]:
    """Yield the fragments of records that cross range boundaries."""
    for (source, start, origin, header_index), chunks in _group_by_range(batches):
        assembler, fragments = _RecordAssembler(line_end, inside=origin != start), []
        for records in filter(len, (assembler.feed(*chunk) for chunk in chunks)):
            if origin != start:
                fragments = [(records[0].as_py(), origin)]
                origin = start
        if len(assembler.unfinished):
            fragments.append((line_end.join(assembler.unfinished.to_pylist()), origin))
        for text, origin in fragments:
            fields = {
                "text": text,
                "header": header_index,
                "source": source,
                "origin": origin,
                "start": start,
            }
            yield pa.RecordBatch.from_pylist([fields])
