"""Column expressions for strict CSV parsing that distinguish missing values from malformed ones."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    left,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    transform,
    when,
)

from wardlens.functions.scalars import finite_or_null
from wardlens.settings import NULL_TOKENS

# Candidate types for schema inference, ordered from narrowest to widest.
INFERRED_TYPES = ("bigint", "double", "string")

# Repetitions use possessive quantifiers to avoid backtracking and stack overflows on long fields.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|[^",]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
# In exports, an unquoted field may contain quotes after its first character.
_EXPORT_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!")[^,]*+)'
_ID = r"\A *+[0-9]++(?:\.0)? *+\z"
_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def is_well_quoted(record: Column) -> Column:
    """Check that every field either has no double quotes or is fully quoted with inner quotes doubled."""
    return record.rlike(_RECORD)


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"))
    return when(~record.contains('"'), split(record, ",")).when(
        is_well_quoted(record), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a field returned by ``split_fields`` and unescape inner quotes."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def starts_multiline_record(line: Column) -> Column:
    """Check whether an export line ends inside a quoted field, assuming it starts a record."""
    return line.rlike(rf'\A(?:{_EXPORT_FIELD},)*+"{_QUOTED_CONTENT}\z')


def ends_multiline_record(line: Column) -> Column:
    """Check whether an export line completes its record, assuming it starts inside a quoted field."""
    return line.rlike(rf'\A{_QUOTED_CONTENT}"(?:,{_EXPORT_FIELD})*+\r*+\z')


def parse_quoted_record(record: Column) -> Column:
    """Parse an export record into an array, or null if its quoting is malformed. Empty unquoted fields become null."""
    fields = regexp_extract_all(concat(lit(","), record), lit(f",({_EXPORT_FIELD})"))
    values = transform(fields, lambda field: when(field != "", unquote(field)))
    return when(record.rlike(rf"\A{_EXPORT_FIELD}(?:,{_EXPORT_FIELD})*+\z"), values)


def null_if_missing(text: Column) -> Column:
    """Replace exact matches of ``NULL_TOKENS`` with null."""
    return when(~text.isin(*NULL_TOKENS), text)


def parse_id(text: Column) -> Column:
    """Parse digits with an optional ``.0`` suffix as a bigint. Return null for anything else."""
    return when(text.rlike(_ID), substring_index(text, ".", 1).try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number as a double. Return null for anything else."""
    return when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


def parse_as(
    text: Column,
    data_type: str,
    column_name: str,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> Column:
    """Cast text to ``data_type``. Only ``null_tokens`` become null; an unparseable value fails the job.

    Integers may end in ``.0``, as they do in exports that were converted to floating point upstream.
    """
    value = text
    if data_type in ("tinyint", "smallint", "int", "bigint"):
        value = when(text.endswith(".0"), left(text, length(text) - 2)).otherwise(text)
    if data_type != "string":
        error_message = concat(
            lit(f"Column {column_name} holds a value that is no {data_type}: "), text
        )
        value = coalesce(value.try_cast(data_type), raise_error(error_message))
    return when(~text.isin(*null_tokens) if null_tokens else text.isNotNull(), value)


def infer_narrowest_type(text: Column) -> Column:
    """Aggregate to the narrowest of ``INFERRED_TYPES`` that fits every value, or ``string`` if all are null."""
    is_bigint = text.rlike(_INTEGER) & text.try_cast("bigint").isNotNull()
    type_index = (
        when(is_bigint, 0).when(text.rlike(_DECIMAL), 1).when(text.isNotNull(), 2)
    )
    return get(lit(list(INFERRED_TYPES)), coalesce(F.max(type_index), lit(2)))
