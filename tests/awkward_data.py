"""A small hospital dataset of edge cases. All records and malformed lines are synthetic."""

from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from wardlens.sources.schemas import COLUMN_TYPES

NAN, INF = float("nan"), float("inf")
LARGE_INT = 2**62 + 1
BASE_TIMESTAMP = datetime(2023, 3, 12, 2, 30, 0, 123456)
DAY = timedelta(hours=24)
TICK = timedelta(microseconds=1)
NEW_YEAR = datetime(2024, 1, 1)
EDGE_CASE_TEXTS = [
    "",
    "NA",
    " padded ",
    'say "hi", twice',
    "a\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf",
    "#hash",
    "𝛥é",
    None,
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "vector": pa.list_(pa.float32()),
}
_TABLE_SCHEMAS = {
    **COLUMN_TYPES,
    "word_vectors": {"word": "string", "embedding": "vector"},
    "embeddings": {"vec_id": "bigint", "embedding": "vector"},
}


def _make_vector(**components: float) -> list[float]:
    return [components.get(f"x{axis}", 0.0) for axis in range(64)]


_ITEMS = [
    (1, "Heart Rate", "HR", "Vitals", "bpm"),
    (2, "HR", "hr", "Vitals", "1/min"),
    (3, "WBC", "NA", None, None),
    (4, "Rhythm", "", "Vitals", None),
    (5, "pH", "p.H", None, None),
    (6, "PH", "p`H", None, None),
    (7, None, None, None, None),
    (8, "${env:HOME} 'x'", "x#2", None, None),
    (9, "wbc", 'a "b", c', None, None),
    (10, "NA", " HR", None, None),
    (11, "", "two\nlines", None, None),
    (12, "up down", "HR", None, None),
    (13, "Flow.`a`\n", "İ", "up", None),
    (14, "Flow.`a`\n", "i", "down", None),
    (15, "𝛥𝛥", None, "side", None),
    (16, "abc", None, "side", None),
    (17, "Orphan", "Orphan", None, None),
    (18, "rate heart", None, None, "bpm"),
    (LARGE_INT, "Never charted", None, None, None),
]

_CSV_FILES = {
    "plain.csv": [
        "hadm_id,itemid,valuenum,note",
        "100,50971,4.5,",
        "100,50971,4.5,",
        '100.0, 50983 , +1.4e2 ,"a ""b"", c"',
        '"777","50971",".5",""',
        'NA,"NULL",,x',
        "00000000000000000000000101,50971,5.,x",
        "-1,50971,1,x",
        "1.00,50971,1,x",
        "9223372036854775808,50971,1,x",
        "100, ,1,x",
        "100,50971,1e999,x",
        "100,50971,1d,x",
        "100,50971,Infinity,x",
        "100,50971, NA,x",
        "100,50971,1\n,x",
        '100,50971,1,"open',
        '100,50971,1,a"b',
        '100,50971,1,"a"b',
        "100,50971,1",
        "100,50971,1,x,y",
        "",
        '100,50971,2,"' + 'long "" ,' * 3000 + '"',
    ],
    "repeated name.csv": [
        '"valuenum","itemid","hadm_id","valuenum"',
        "7,51301,101,junk",
        "hadm_id,itemid,x,y",
    ],
    "no value.csv": ["hadm_id,itemid,Valuenum", "100,50971,1"],
    "broken header.csv": ['hadm_id,itemid,"valuenum', "100,50971,1"],
    "header only.csv": ["hadm_id,itemid,valuenum"],
}

_TABLE_ROWS = {
    "patients": (
        "line_no subject_id gender anchor_age dod",
        [
            (9, 1, "f", 71, None),
            (2, 1, "F", None, None),
            (3, 2, "", -3, date(2024, 2, 29)),
            (4, None, "M", 40, None),
        ]
        + [
            (5, None, "M", 40, None),
            (6, LARGE_INT, "NA", 59, None),
            (7, 50, " M", 20, None),
        ],
    ),
    "admissions": (
        "subject_id hadm_id admittime hospital_expire_flag admission_type",
        [
            (1, 100, BASE_TIMESTAMP, 1, "x"),
            (1, 100, BASE_TIMESTAMP, 1, "x"),
            (1, 100, BASE_TIMESTAMP + DAY, 0, "x"),
        ]
        + [
            (None, 100, BASE_TIMESTAMP - DAY, 0, "x"),
            (2, 101, NEW_YEAR - TICK, 0, "x"),
            (3, 102, None, None, "x"),
        ]
        + [
            (2, None, BASE_TIMESTAMP, 0, "x"),
            (LARGE_INT, LARGE_INT, NEW_YEAR, 1, "x"),
            (2, 103, NEW_YEAR, 2, "x"),
        ]
        + [
            (4, 200 + i, BASE_TIMESTAMP, i % 2, text)
            for i, text in enumerate(EDGE_CASE_TEXTS)
        ],
    ),
    "labevents": (
        "labevent_id hadm_id itemid charttime valuenum",
        [
            (1, 100, 50971, BASE_TIMESTAMP, 3.0),
            (2, 100, 50971, BASE_TIMESTAMP + DAY - TICK, 4.0),
            (3, 100, 50971, BASE_TIMESTAMP + DAY, 5.0),
        ]
        + [
            (4, 100, 51301, BASE_TIMESTAMP - TICK, -1.0),
            (5, 101, LARGE_INT, None, 1.0),
            (6, None, 50971, BASE_TIMESTAMP, 8.0),
        ]
        + [(7, 101, 50971, None, 0.1)] * 3
        + [
            (8, 102, 50971, BASE_TIMESTAMP, NAN),
            (9, 102, 50983, BASE_TIMESTAMP, INF),
            (10, 102, None, BASE_TIMESTAMP, 1.0),
        ]
        + [
            (11, 999, 50971, BASE_TIMESTAMP, 2.0),
            (12, LARGE_INT, 50971, NEW_YEAR, 0.1),
            (13, 101, 51301, BASE_TIMESTAMP, None),
        ],
    ),
    "lab_csv_lines": (
        "line_id file_name line",
        [
            (10 * line_idx - file_idx, name, line)
            for file_idx, (name, lines) in enumerate(_CSV_FILES.items())
            for line_idx, line in enumerate(lines)
        ],
    ),
    "diagnoses_icd": (
        "hadm_id icd_code icd_version",
        [
            (100, "0389", "9"),
            (100, "A419", "10"),
            (100, "4019", "9"),
            (100, "4019", "9"),
            (101, "I10", None),
        ]
        + [
            (101, "V10", "9"),
            (102, "ZZZ", "10"),
            (102, "0389", "9.0"),
            (102, "389", "9"),
            (102, "LOST", " 9"),
        ]
        + [
            (None, "777", "9"),
            (LARGE_INT, "V10", "10"),
            (999, "0389", "9"),
            (103, "I10", "9"),
        ]
        + [(200, text, text) for text in EDGE_CASE_TEXTS],
    ),
    "icd10_to_icd9": (
        "icd10 icd9",
        [("A419", "0389"), ("I10", "4019"), ("V10", "E826"), ("LOST", "000")],
    ),
    "icd9_to_ccs": (
        "icd9 ccs",
        [("0389", "2"), ("4019", "98"), ("V10", "100"), ("E826", "02"), ("777", "7")],
    ),
    "icustays": (
        "subject_id stay_id hadm_id los",
        [
            (1, 10, 100, 1.0),
            (1, 10, 100, 1.0),
            (1, 11, 100, NAN),
            (2, 12, 101, None),
            (None, 12, 200, 2.5),
        ]
        + [
            (2, 13, None, 1.0),
            (3, None, 102, 1.0),
            (LARGE_INT, LARGE_INT, LARGE_INT, 3.0),
        ],
    ),
    "chartevents": (
        "stay_id itemid charttime storetime valuenum valueuom value",
        [
            (10, 1, BASE_TIMESTAMP, BASE_TIMESTAMP + DAY, 60.0, "bpm", "60"),
            (10, 2, BASE_TIMESTAMP, BASE_TIMESTAMP + DAY + TICK, 80.0, "1/min", "80"),
        ]
        + [
            (10, 1, BASE_TIMESTAMP + DAY, None, 100.0, "bpm", None),
            (11, 2, BASE_TIMESTAMP, None, 120.0, "BPM", None),
        ]
        + [
            (11, 3, None, BASE_TIMESTAMP, -1.0, None, None),
            (12, 1, NEW_YEAR, None, NAN, "x", None),
        ]
        + [
            (12, 1, BASE_TIMESTAMP, None, -INF, "x", None),
            (99, 17, BASE_TIMESTAMP, None, 5.0, None, None),
        ]
        + [
            (None, 1, BASE_TIMESTAMP, None, 7.0, "bpm", None),
            (None, 18, BASE_TIMESTAMP, None, 7.0, None, None),
        ]
        + [
            (10, None, BASE_TIMESTAMP, None, 7.0, None, None),
            (10, LARGE_INT + 1, BASE_TIMESTAMP, None, 7.0, None, None),
        ]
        + [
            (LARGE_INT, 6, NEW_YEAR, NEW_YEAR + 9 * DAY, 7.5, None, None),
            (LARGE_INT, 1, NEW_YEAR, None, 90.0, None, None),
        ]
        + [(12, 4, BASE_TIMESTAMP, None, None, None, text) for text in EDGE_CASE_TEXTS]
        + [
            (12, item_id, BASE_TIMESTAMP, None, item_id / 7, None, None)
            for item_id in (5, *range(7, 17))
        ],
    ),
    "d_items": (
        "itemid label abbreviation category unitname line_no",
        [(*item, 100 - i) for i, item in enumerate(_ITEMS)],
    ),
    "word_vectors": (
        "word embedding",
        [
            ("heart", _make_vector(x0=1)),
            ("rate", _make_vector(x1=0.25)),
            ("hr", _make_vector(x0=24, x1=7)),
        ]
        + [
            ("up", _make_vector(x2=1)),
            ("down", _make_vector(x2=-1)),
            ("side", _make_vector(x3=1)),
            ("rhythm", _make_vector(x0=-1)),
        ],
    ),
    "embeddings": (
        "vec_id embedding",
        [
            (1, _make_vector(x0=1)),
            (2, _make_vector(x0=1)),
            (-3, _make_vector(x0=1e30)),
            (4, _make_vector(x0=1, x1=1)),
            (5, None),
        ]
        + [
            (6, _make_vector()),
            (7, _make_vector()),
            (8, [1.0]),
            (9, [1.0]),
            (10, _make_vector(x0=1, x5=NAN)),
            (11, []),
        ]
        + [
            (12, _make_vector(x0=1, x5=INF)),
            (13, _make_vector(x0=1, x5=None)),
            (LARGE_INT, _make_vector(x1=1e-30)),
        ]
        + list(
            enumerate(np.random.default_rng(0).normal(0.7, 1, (40, 64)).tolist(), 100)
        ),
    ),
}


def write_tables(output_dir: Path, empty_tables: tuple[str, ...] = ()) -> str:
    """Write all tables to ``output_dir`` as Parquet. Tables in ``empty_tables`` are written with no rows."""
    for name, (columns, rows) in _TABLE_ROWS.items():
        schema = pa.schema(
            {
                column: _ARROW_TYPES[dtype]
                for column, dtype in _TABLE_SCHEMAS[name].items()
            }
        )
        records = (
            []
            if name in empty_tables
            else [dict(zip(columns.split(), row, strict=True)) for row in rows]
        )
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
