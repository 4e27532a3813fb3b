"""Read CSV files as string columns, using the same parsing rules regardless of file size.

Spark's built-in reader maps columns by position across a folder's files, reads each multiline file in a single
task, and silently accepts malformed records. This reader uses the following rules instead:

- Columns are mapped by name, using each file's own header.
- Records end with LF or CRLF, which may be mixed. A bare CR is literal text, unless it terminates the header.
- A field that starts with a double quote extends to the closing quote, with embedded quotes escaped by
  doubling. Quotes in any other field are literal text.
- Empty lines are skipped, as are whitespace-only lines in files with multiple columns.
- Unquoted empty fields and missing trailing fields are null.
- An unclosed quote, text after a closing quote or extra fields raise an error that names the file.
"""

import csv
import re
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    explode,
    format_string,
    get,
    left,
    lit,
    octet_length,
    raise_error,
    replace,
    rtrim,
    size,
    split,
    struct,
    url_decode,
    when,
)

from wardlens.functions.csv_text import parse_quoted_record
from wardlens.functions.names import column_names, exact_name
from wardlens.runtime.files import FileSystems
from wardlens.sources.csv_records import (
    MAX_HEADER_BYTES,
    MAX_RECORD_BYTES,
    find_records,
)

_ENDS_AT_BARE_CR = re.compile(rb'(?:[^"\r]|"[^"]*+")*+\r++[^\r]')


def read_text_columns(
    spark: SparkSession,
    path: str,
    position: str | None = None,
    part_bytes: int | None = None,
) -> DataFrame:
    """Read all records under ``path`` as string columns. Columns missing from a file are filled with nulls.

    Args:
        position: name of a sort key column to add for restoring file order, unless a file already has it.
        part_bytes: maximum bytes of a file read by one task. Defaults to the session setting.
    """
    if not FileSystems(spark).matches(path):
        raise FileNotFoundError(f"No CSV input at {path}")
    read_records = partial(
        find_records, spark, str(path), range_bytes=part_bytes, numbered=bool(position)
    )
    headers, records_df = read_records(b"\n")
    if any(map(_ENDS_AT_BARE_CR.match, headers)):
        headers, records_df = read_records(b"\r")
    if not headers:
        raise ValueError(f"No CSV file with a header at {path}")

    layouts = [_parse_header_names(header, path) for header in headers]
    canonical_names = {}
    for name in (name for layout in layouts for name in layout):
        canonical_names.setdefault(name.lower(), name)
    index_maps = [
        {name.lower(): index for index, name in enumerate(layout)} for layout in layouts
    ]
    columns = [
        _value([index_map.get(key, -1) for index_map in index_maps]).alias(name)
        for key, name in canonical_names.items()
    ]
    if position and position.lower() not in canonical_names:
        columns.append(struct("file", "start", "row").alias(position))
    return _split_records(
        records_df, _lookup_by_header([len(layout) for layout in layouts])
    ).select(columns)


def _parse_header_names(header: bytes, path: str) -> list[str]:
    if len(header) > MAX_HEADER_BYTES:
        raise ValueError(f"A header in {path} does not end")
    try:
        [names] = csv.reader(
            [header.decode(errors="replace").rstrip("\r")], strict=True
        )
    except csv.Error as error:
        raise ValueError(f"A header in {path} is malformed: {error}") from error
    return column_names(map(exact_name, names))


def _lookup_by_header(values: list[int]) -> Column:
    return (
        lit(values[0])
        if len(set(values)) == 1
        else get(lit(values), col("header").cast("int"))
    )


def _split_records(records_df: DataFrame, width: Column) -> DataFrame:
    """Drop blank records, split the rest into validated ``fields``, and add a ``quotes`` flag."""
    record = col("record")
    is_non_blank = (F.ascii(record) > 32) | (
        btrim(record, when(width > 1, " \t\r").otherwise("\r")) != ""
    )
    # Trim only when needed: trimming scans the entire record even if there is nothing to remove.
    trimmed = when(record.endswith("\r"), rtrim(record, lit("\r"))).otherwise(record)
    records_df = records_df.filter(is_non_blank).withColumn("record", trimmed)
    has_quotes = record.contains('"')
    fields = when(has_quotes, parse_quoted_record(record)).otherwise(split(record, ","))
    error_reason = when(
        col("found").isNull() | (octet_length(record) > MAX_RECORD_BYTES),
        "has a quote that is not closed",
    ).when(size("found") > width, "has more fields than the header")
    file_path = url_decode(replace("file", lit("+"), lit("%2B")))
    error_message = format_string(
        "A record in %s %s: %s", file_path, error_reason, left(record, lit(200))
    )
    validated_fields = when(error_reason.isNull(), col("found")).otherwise(
        raise_error(error_message)
    )
    # The explode ensures each record is split and validated exactly once, whichever columns are selected.
    return records_df.withColumns({"quotes": has_quotes, "found": fields}).withColumn(
        "fields", explode(array(validated_fields))
    )


def _value(field_indices: list[int]) -> Column:
    field = get("fields", _lookup_by_header(field_indices))
    return when(col("quotes") | (field != ""), field)
