"""Run NumPy and Arrow steps over a text column, a bounded number of bytes at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlens.functions.names import named, quote_identifier

CHUNK_BYTES = 2**20
_BYTES_PER_ROW = 512

BatchTransform = Callable[..., Sequence]


def sanitize_text(column: str | Column = "text") -> Column:
    """The column as valid UTF-8, with the empty text for null."""
    return coalesce(make_valid_utf8(named(column).cast("string")), lit(""))


def split_batch(
    columns: Sequence[pa.Array], slab_bytes: int = CHUNK_BYTES
) -> Iterator[list[pa.Array]]:
    """Cut a batch into runs of whole rows that hold about ``slab_bytes`` in the first column."""
    sizes = (
        pc.binary_length(columns[0]).fill_null(0).to_numpy().astype(np.int64)
        + _BYTES_PER_ROW
    )
    cuts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // slab_bytes, prepend=-1))
    for first, stop in pairwise([*cuts.tolist(), len(sizes)]):
        yield [column.slice(first, stop - first) for column in columns]


def _transform_batches(
    step: BatchTransform, batches: Iterable[Sequence[pa.Array]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for columns in batches:
        for slab in split_batch(columns):
            yield pa.record_batch(list(step(*slab)), schema=schema)


def with_batch_columns(
    table: DataFrame, step: BatchTransform, inputs: Sequence[Column], added: str
) -> DataFrame:
    """Add the columns that ``step`` computes from slabs of ``inputs``, the first of which is the text.

    Args:
        step: takes one Arrow array per input and returns one array or list per added column.
        added: names and types of those columns, as schema text.
    """
    fields = StructType.fromDDL(added)
    schema = to_arrow_schema(fields)

    def annotations(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        columns = (batch if isinstance(batch, tuple) else (batch,) for batch in batches)
        for result in _transform_batches(step, columns, schema):
            yield result.to_struct_array()

    # Unpacking through a generator keeps the optimizer from copying the step into later filters.
    unpacked = inline(array(arrow_udf(annotations, fields)(*inputs)))
    return table.select(*map(named, table.drop(*fields.names).columns), unpacked)


def flat_map_batches(table: DataFrame, step: BatchTransform, columns: str) -> DataFrame:
    """The rows, however many, that ``step`` makes of slabs of ``table``, whose first column is the text."""
    fields = StructType.fromDDL(columns)
    schema = to_arrow_schema(fields)

    def derived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _transform_batches(step, (batch.columns for batch in batches), schema)

    return table.mapInArrow(derived, fields)


def stash_columns(table: DataFrame, **working: Column) -> DataFrame:
    """The ``working`` columns, and those of ``table`` under names that no working column can have."""
    return table.select(
        *[
            named(name).alias(f"_input{place}")
            for place, name in enumerate(table.columns)
        ],
        *[column.alias(name) for name, column in working.items()],
    )


def restore_columns(work: DataFrame, table: DataFrame, *added: str) -> DataFrame:
    """Undo ``set_aside``: the columns of ``table``, followed by the working columns ``added``."""
    kept = set(table.drop(*added).columns)
    inputs = [
        f"_input{place} AS {quote_identifier(name)}"
        for place, name in enumerate(table.columns)
        if name in kept
    ]
    return work.selectExpr(*inputs, *added)
