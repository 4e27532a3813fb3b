"""DuckDB reference queries for the ingest jobs."""

_FIELD = """("([^"]|"")*"|[^",]*)"""
_NUMBER = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
NULL_TOKENS_SQL = "('', 'NA', 'N/A', 'NULL', 'NaN', 'None')"

_SPLIT_LINES = f"""
SELECT *, line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header,
       first_value(fields) OVER (PARTITION BY file_name ORDER BY line_id) AS header
FROM (
    SELECT *, CASE WHEN regexp_full_match(line, '{_FIELD}(,{_FIELD})*') THEN
        [CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
         FOR field IN regexp_extract_all(',' || line, ',{_FIELD}', 1)] END AS fields
    FROM lab_csv_lines
)"""

_PARSED_LINES = rf"""
WITH texts AS (
    SELECT *, [CASE WHEN text NOT IN {NULL_TOKENS_SQL} THEN text END FOR text IN
               [fields[list_position(header, name)] FOR name IN ['hadm_id', 'itemid', 'valuenum']]] AS texts
    FROM ({_SPLIT_LINES}) WHERE NOT is_header
), parsed AS (
    SELECT *, try_cast(regexp_extract(texts[1], '^ *([0-9]+)(\.0)? *$', 1) AS BIGINT) AS hadm_id,
           try_cast(regexp_extract(texts[2], '^ *([0-9]+)(\.0)? *$', 1) AS BIGINT) AS itemid,
           CASE WHEN regexp_full_match(texts[3], {_NUMBER}) THEN try_cast(texts[3] AS DOUBLE) END AS valuenum
    FROM texts
)
SELECT file_name, line, hadm_id, itemid, valuenum,
       CASE WHEN header IS NULL OR NOT list_has_all(header, ['hadm_id', 'itemid', 'valuenum']) THEN 'header'
            WHEN fields IS NULL THEN 'quoting'
            WHEN len(fields) <> len(header) THEN 'field_count'
            WHEN texts[1] IS NOT NULL AND hadm_id IS NULL THEN 'hadm_id'
            WHEN texts[2] IS NOT NULL AND itemid IS NULL THEN 'itemid'
            WHEN texts[3] IS NOT NULL AND isfinite(valuenum) IS NOT TRUE THEN 'valuenum' END AS reason
FROM parsed"""

ACCEPTED_LAB_LINES = f"SELECT file_name, hadm_id, itemid, valuenum FROM ({_PARSED_LINES}) WHERE reason IS NULL"

REJECTED_LAB_LINES = (
    f"SELECT file_name, line, reason FROM ({_PARSED_LINES}) WHERE reason IS NOT NULL"
)

LAB_FILE_LAYOUTS = f"""
WITH lines AS ({_SPLIT_LINES}),
names AS (
    SELECT file_name, generate_subscripts(header, 1)::INT AS position, unnest(header) AS column_name
    FROM lines WHERE is_header
), cells AS (
    SELECT file_name, generate_subscripts(fields, 1) AS position, unnest(fields) AS text
    FROM lines WHERE NOT is_header AND len(fields) = len(header)
)
SELECT file_name, position, column_name,
       CASE WHEN bool_and(regexp_full_match(text, ' *[+-]?[0-9]+ *') AND try_cast(text AS BIGINT) IS NOT NULL)
                 FILTER (text NOT IN {NULL_TOKENS_SQL}) THEN 'bigint'
            WHEN bool_and(regexp_full_match(text, {_NUMBER}))
                 FILTER (text NOT IN {NULL_TOKENS_SQL}) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(text) AS n_lines, count(*) FILTER (text IN {NULL_TOKENS_SQL}) AS n_null
FROM names LEFT JOIN cells USING (file_name, position)
GROUP BY file_name, position, column_name"""


def _build_column_check_sql(
    table: str, column: str, allowed_sql: str | None = None
) -> str:
    unmatched_sql = (
        f"count({column}) FILTER (({column} IN ({allowed_sql})) IS NOT TRUE)"
        if allowed_sql
        else "NULL::BIGINT"
    )
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
       count(*) - count({column}) AS n_null, count(DISTINCT {column}) AS n_distinct, {unmatched_sql} AS n_unmatched
FROM {table}"""


INPUT_QUALITY_CHECKS = " UNION ALL ".join(
    [
        _build_column_check_sql("patients", "subject_id"),
        _build_column_check_sql("admissions", "hadm_id"),
        _build_column_check_sql(
            "admissions", "subject_id", "SELECT subject_id FROM patients"
        ),
        _build_column_check_sql("admissions", "hospital_expire_flag", "0, 1"),
        _build_column_check_sql(
            "labevents", "hadm_id", "SELECT hadm_id FROM admissions"
        ),
        _build_column_check_sql("labevents", "itemid"),
        _build_column_check_sql(
            "diagnoses_icd", "hadm_id", "SELECT hadm_id FROM admissions"
        ),
        _build_column_check_sql("icustays", "stay_id"),
        _build_column_check_sql(
            "icustays", "hadm_id", "SELECT hadm_id FROM admissions"
        ),
        _build_column_check_sql(
            "chartevents", "stay_id", "SELECT stay_id FROM icustays"
        ),
        _build_column_check_sql("chartevents", "itemid", "SELECT itemid FROM d_items"),
        _build_column_check_sql("d_items", "itemid"),
    ]
)
