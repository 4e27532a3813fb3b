"""Tests for CSV scans and sinks. Malformed files are synthetic."""

import bz2
import csv
import gzip
import random
import re
from collections import Counter
from datetime import date, datetime

import pytest

from tests.support import assert_rows_equal, get_physical_plan
from wardlens.sources import csv_files, csv_records, deliveries
from wardlens.sources.csv_files import read_text_columns
from wardlens.sources.formats import (
    scan_csv,
    scan_csv_columns,
    scan_csv_typed,
    sink_csv,
)


def random_texts(count: int, alphabet: str = 'ab ,"\\\n\r#é𝛥\t\0') -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(count)]


def test_arbitrary_text_and_timestamps_round_trip(spark, table, tmp_path):
    timestamp = datetime(2023, 3, 12, 2, 30, 0, 1)
    rows = [
        (text, 2**62 + n, n / 7, timestamp, date(2024, 2, 29), text)
        for n, text in enumerate(random_texts(500))
    ]
    rows += [("NA", None, None, None, None, None), (None,) * 6]
    source_df = table(
        "a string, id bigint, x double, at timestamp_ntz, day date, b string", *rows
    )
    sink_csv(source_df, tmp_path / "out")
    assert_rows_equal(
        scan_csv_typed(spark, tmp_path / "out", dict(source_df.dtypes), null_tokens=()),
        rows,
    )


def test_append_adds_rows_and_overwrite_replaces_them(spark, table, tmp_path):
    for value, mode in [(1, "overwrite"), (2, "overwrite"), (3, "append")]:
        sink_csv(table("n int", (value,)), tmp_path / "out", mode)
    sink_csv(table("n int"), tmp_path / "out", "append")
    assert_rows_equal(scan_csv(spark, tmp_path / "out"), [(2,), (3,)])


def test_columns_are_resolved_per_file_header(spark, tmp_path):
    (tmp_path / "a [1] 50%.csv").write_text("id,code,note\n1.0,0389,x\n")
    (tmp_path / "b.csv").write_bytes('\ufeff"code",id\r\n 9,2\r\nNA,None\r\n'.encode())
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"note,id\ny,3\n"))
    (tmp_path / "d.csv").write_text("")
    df = scan_csv_columns(spark, tmp_path, {"id": "bigint", "code": "string"})
    assert_rows_equal(df, [(1, "0389"), (2, " 9"), (None, None), (3, None)])


def test_supports_arbitrary_header_names(spark, tmp_path):
    (tmp_path / "a.csv").write_text(',a.b,`,pH,PH,pH,"x\ny"\n0,1,2,3,4,5,6\n')
    df = scan_csv(spark, tmp_path)
    assert df.columns == ["", "a.b", "`", "pH", "PH#2", "pH#3", "x\ny"]
    assert_rows_equal(df, [tuple(range(7))])


def test_pruned_columns_are_not_parsed(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b,c\nx,2,3\n")
    df = (
        scan_csv_typed(spark, tmp_path, dict.fromkeys("abc", "int"))
        .select("b")
        .filter("b > 0")
    )
    plan = get_physical_plan(df)
    assert "Column b holds" in plan and not re.search(
        "Column [ac] holds|Arrow|Exchange", plan
    )
    assert plan.count("split(") == 1
    assert_rows_equal(df, [(2,)])


def test_trims_only_records_with_trailing_carriage_return(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"a,b\n1,x\r\r\n2,y\rz\n")
    df = read_text_columns(spark, tmp_path)
    assert re.search(r"WHEN EndsWith\(.*\) THEN rtrim\(", get_physical_plan(df))
    assert_rows_equal(df, [("1", "x"), ("2", "y\rz")])


def test_types_are_inferred_from_all_values(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "a,b,c,d,e\n-1,1,1,NA,1\nNULL,2e3,x,,99999999999999999999\n"
    )
    df = scan_csv(spark, tmp_path)
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
        "double",
    ]
    assert_rows_equal(df, [(-1, 1.0, "1", None, 1.0), (None, 2000.0, "x", None, 1e20)])


def test_errors_identify_invalid_value_missing_column_and_missing_path(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id\n12x\n")
    with pytest.raises(
        Exception, match="Column id holds a value that is no bigint: 12x"
    ):
        scan_csv_columns(spark, tmp_path, {"id": "bigint"}).collect()
    with pytest.raises(ValueError, match="has no column code"):
        scan_csv_columns(spark, tmp_path, {"code": "string"})
    with pytest.raises(FileNotFoundError, match="nowhere"):
        scan_csv(spark, tmp_path / "nowhere")


@pytest.mark.parametrize(
    ("alphabet", "line_end"),
    [('ab ,"é', "\n"), ('ab,"\n', "\n"), ('a,"\r\n', "\r\n"), ('a,"\r\n', "\n")],
)
def test_split_read_of_large_file_matches_single_task_read(
    spark, configure, tmp_path, alphabet, line_end
):
    texts = [*random_texts(600, alphabet), alphabet * 1500, *random_texts(50, alphabet)]
    rows = [(str(row_id), "x" + text) for row_id, text in enumerate(texts)]
    with open(tmp_path / "large.csv", "w", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows([("id", "text"), *rows])
    assert_rows_equal(read_text_columns(spark, tmp_path), rows)

    configure("spark.sql.files.maxPartitionBytes", 1500)
    partitioned_df = read_text_columns(spark, tmp_path, part_bytes=1500)
    assert partitioned_df.rdd.getNumPartitions() > 4
    assert_rows_equal(partitioned_df, rows)

    rows_with_position = read_text_columns(
        spark, tmp_path, "place", part_bytes=1500
    ).collect()
    assert [
        (row.id, row.text)
        for row in sorted(rows_with_position, key=lambda row: row.place)
    ] == rows


def test_file_splits_are_stitched_without_collecting_them_to_driver(
    spark, tmp_path, monkeypatch
):
    rows = [(str(row_id), "x\n" * (row_id + 1)) for row_id in range(25)]
    (tmp_path / "large.csv").write_text(
        "id,text\n" + "".join(f'{row_id},"{text}"\n' for row_id, text in rows)
    )
    df_class, collected = type(spark.range(0)), []
    original_collect = df_class.collect
    monkeypatch.setattr(
        df_class,
        "collect",
        lambda df: collected.append(original_collect(df)) or collected[-1],
    )
    result_df = read_text_columns(spark, tmp_path, part_bytes=40)
    assert sum(map(len, collected)) == 1
    assert_rows_equal(result_df, rows)


def test_file_path_column_is_not_sent_to_python_workers(spark, tmp_path, monkeypatch):
    (tmp_path / "a.csv").write_text('id,text\n1,"x\ny"\n2,z\n')
    (tmp_path / "b.csv").write_text('text,id\n"v\nw",3\n')
    df_class, sent_columns = type(spark.range(0)), []
    original_map_in_arrow = df_class.mapInArrow
    monkeypatch.setattr(
        df_class,
        "mapInArrow",
        lambda df, *args: sent_columns.extend(df.columns)
        or original_map_in_arrow(df, *args),
    )
    actual = sorted(
        read_text_columns(spark, tmp_path, "place", part_bytes=9).collect(),
        key=lambda row: row.place,
    )
    assert [row[:2] for row in actual] == [("1", "x\ny"), ("2", "z"), ("3", "v\nw")]
    assert "line" in sent_columns and "file" not in sent_columns


def test_oversized_record_raises_with_file_name(
    spark, configure, tmp_path, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    for module in (csv_files, csv_records):
        monkeypatch.setattr(module, "MAX_RECORD_BYTES", 50)
    (tmp_path / "long.csv").write_text('a,b\n1,"' + "xx\n" * 100 + '"\n')
    with pytest.raises(Exception, match="long.csv.* is not closed"):
        read_text_columns(spark, tmp_path).count()


def test_stray_quotes_do_not_merge_records_in_split_file(spark, tmp_path):
    (tmp_path / "large.csv").write_text('id,text\n1,5" needle\n2,fine\n3,6" needle\n')
    rows = [("1", '5" needle'), ("2", "fine"), ("3", '6" needle')]
    assert_rows_equal(read_text_columns(spark, tmp_path, part_bytes=10), rows)


@pytest.mark.parametrize("part_bytes", [None, 9])
@pytest.mark.parametrize(
    ("content", "rows"),
    [
        (b"a,b\r\n1,2\n3,4\n5,6", [("1", "2"), ("3", "4"), ("5", "6")]),
        (b'a,b\n1,2\r\n3,"4"\r\n5,\r\n', [("1", "2"), ("3", "4"), ("5", None)]),
        (b'a,b\r1,2\r3,"x\ry\n"\r', [("1", "2"), ("3", "x\ry\n")]),
        (b"a,b\n1,x\ry\n3,4\n", [("1", "x\ry"), ("3", "4")]),
        (b"\n\r\n" * 5 + b"a,b\n1,2\n   \n\n3\n", [("1", "2"), ("3", None)]),
        (b'a,b\n"\0""",\0"\n"",\\\n', [('\0"', '\0"'), ("", "\\")]),
        (
            b'a\n \na\n"\n"\n"\n"\n"\n"\na\n',
            [(" ",), ("a",), ("\n",), ("\n",), ("\n",), ("a",)],
        ),
        (
            b'"a\n\n\n\n\n\n\n\n\n\n",b\n5",1\n2,"x\n3,4\n5"\n',
            [('5"', "1"), ("2", "x\n3,4\n5")],
        ),
    ],
)
def test_parsed_rows_are_independent_of_split_size(
    spark, tmp_path, content, rows, part_bytes
):
    (tmp_path / "a.csv").write_bytes(content)
    assert_rows_equal(read_text_columns(spark, tmp_path, part_bytes=part_bytes), rows)


@pytest.mark.parametrize("part_bytes", [None, 30])
@pytest.mark.parametrize(
    ("record", "fault"),
    [
        ('1,"open', "is not closed"),
        ('"open,1\n2,"fine"', "is not closed"),
        ('1,"closed" early', "has a quote that is not closed"),
        ("1,5,7.5", "has more fields than the header"),
    ],
)
def test_malformed_record_raises_with_file_name(
    spark, tmp_path, record, fault, part_bytes
):
    (tmp_path / "bad one.csv").write_text(
        "\n".join(["a,b", *["1,2"] * 9, record, *["3,4"] * 9])
    )
    with pytest.raises(Exception, match=f"bad one.csv {fault}"):
        read_text_columns(spark, tmp_path, part_bytes=part_bytes).count()


@pytest.mark.parametrize(
    ("name", "pack"),
    [("large.csv", bytes), ("large.csv.bz2", lambda raw: bz2.compress(raw, 1))],
)
def test_multiline_file_with_stray_quotes_is_read_in_parallel(
    spark, tmp_path, name, pack
):
    def quote_if_needed(text: str) -> str:
        return (
            '"' + text.replace('"', '""') + '"'
            if re.search(r'\A"|[,\r\n]', text)
            else text
        )

    texts = random_texts(60_000, 'aaab ""\n,\r\\')
    rows = [
        (str(n), first or None, second or None)
        for n, (first, second) in enumerate(zip(texts, texts[1:]))
    ]
    records = [
        ",".join(quote_if_needed(text or "") for text in row)
        + "\r\n"[int(row[0]) % 2 :]
        for row in rows
    ]
    file_size = (tmp_path / name).write_bytes(
        pack("".join(["id,a,b\n", *records]).encode())
    )
    df = read_text_columns(
        spark, tmp_path, "place", part_bytes=file_size // 10
    ).selectExpr("*", "spark_partition_id()")
    actual = sorted(df.collect(), key=lambda row: row.place)
    assert [row[:3] for row in actual] == rows
    assert max(Counter(row[-1] for row in actual).values()) < len(rows) / 4


def test_rejected_delivery_lines_report_first_failed_check(spark, tmp_path):
    reason_by_line = {
        '7.5, 1.0 ,"a ""b"", c",2': None,
        '"NA",,,None': None,
        'x,1,"open,2': "quoting",
        "x,1,2": "field_count",
        "x,-1,,y": "hadm_id",
        "x,1,,y": "itemid",
        "1e999,1,,2": "valuenum",
    }
    (tmp_path / "good.csv").write_text(
        "\n".join(["valuenum,hadm_id,note,itemid", *reason_by_line])
    )
    (tmp_path / "bad.csv").write_text('hadm_id,itemid\n"1,2\n')
    parsed_df = deliveries.parse_lines(deliveries.read_delivery_lines(spark, tmp_path))
    assert_rows_equal(
        deliveries.get_accepted_rows(parsed_df),
        [("good.csv", 1, 2, 7.5), ("good.csv", None, None, None)],
    )
    expected_rejects = [
        ("good.csv", line, reason) for line, reason in reason_by_line.items() if reason
    ]
    assert_rows_equal(
        deliveries.get_rejected_rows(parsed_df),
        [("bad.csv", '"1,2', "header"), *expected_rejects],
    )
