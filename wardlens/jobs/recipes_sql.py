"""DuckDB SQL reference queries for the recipes."""

from wardlens.jobs.cohort_sql import COHORT, FIRST_PATIENT_ROWS
from wardlens.jobs.items_sql import build_average_linkage_sql
from wardlens.jobs.labs_sql import PANEL, build_auc_sql
from wardlens.jobs.matrix_sql import FEATURE_BLOCK_CTES
from wardlens.jobs.recipes import ELECTROLYTES

ABNORMAL_LAB_READINGS = (
    "SELECT labevent_id, hadm_id, itemid, value FROM labevents WHERE flag = 'abnormal'"
)

STAY_TOTALS = """
SELECT stay_id, itemid, count(number) AS n_readings, sum(number) AS sum_value,
       min(number) AS min_value, max(number) AS max_value
FROM (SELECT *, CASE WHEN isfinite(valuenum) THEN valuenum END AS number FROM chartevents)
WHERE stay_id IS NOT NULL AND itemid IS NOT NULL GROUP BY ALL"""

DICTIONARY = "SELECT * FROM d_items"

ADMISSIONS_WITHOUT_OUTCOME = """
SELECT subject_id, hadm_id, admittime, admission_type, admission_location, insurance FROM admissions"""

COMPLETE_LAB_READINGS = """
SELECT hadm_id, itemid, valuenum FROM labevents
WHERE hadm_id IS NOT NULL AND itemid IS NOT NULL AND NOT isnan(valuenum)"""

PANEL_EVENTS = f"SELECT labevent_id, subject_id, itemid, value FROM labevents SEMI JOIN ({PANEL}) USING (itemid)"

FILLED_NORMAL_RANGES = """
SELECT itemid, CASE WHEN NOT isnan(lownormalvalue) THEN lownormalvalue ELSE -1 END AS lownormalvalue,
       CASE WHEN NOT isnan(highnormalvalue) THEN highnormalvalue ELSE -1 END AS highnormalvalue
FROM d_items"""

FIRST_ITEM_PER_LABEL = "SELECT * FROM d_items QUALIFY row_number() OVER (PARTITION BY label ORDER BY line_no) = 1"

BUSIEST_STAYS = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, stay_id))::INT AS rank, stay_id, count(*) AS n_readings
FROM chartevents WHERE stay_id IS NOT NULL GROUP BY stay_id QUALIFY rank <= 10"""

STAYS_WITH_DEMOGRAPHICS = f"""
SELECT icustays.*, gender, anchor_age, anchor_year, dod
FROM icustays LEFT JOIN ({FIRST_PATIENT_ROWS}) USING (subject_id)"""

CHARTED_ITEMS = "SELECT * FROM d_items SEMI JOIN chartevents USING (itemid)"

READINGS_BY_CATEGORY = "SELECT itemid, stay_id, charttime, category FROM chartevents LEFT JOIN d_items USING (itemid)"

WARNINGS_BY_ADMISSION = """
SELECT n_warnings, (SELECT min(hadm_id) FROM icustays WHERE stay_id = charted.stay_id) AS hadm_id
FROM (SELECT stay_id, count(*) FILTER (warning = 1) AS n_warnings FROM chartevents GROUP BY 1) AS charted
WHERE stay_id IS NOT NULL"""

RECORD_COUNTS = """
SELECT hadm_id, hospital_expire_flag, n_labevents, n_diagnoses_icd, n_icustays FROM admissions
LEFT JOIN (SELECT hadm_id, count(*) AS n_labevents FROM labevents GROUP BY 1) USING (hadm_id)
LEFT JOIN (SELECT hadm_id, count(*) AS n_diagnoses_icd FROM diagnoses_icd GROUP BY 1) USING (hadm_id)
LEFT JOIN (SELECT hadm_id, count(*) AS n_icustays FROM icustays GROUP BY 1) USING (hadm_id)"""

CHART_VARIABILITY = """
SELECT stay_id, itemid, count(*) AS n_readings, avg(valuenum) AS mean_value, stddev_samp(valuenum) AS std_value
FROM chartevents WHERE stay_id IS NOT NULL AND itemid IS NOT NULL AND isfinite(valuenum) GROUP BY ALL"""

LAB_RANGES = """
SELECT hadm_id, itemid, count(*) AS n_readings, avg(valuenum) AS mean_value,
       min(valuenum) AS min_value, max(valuenum) AS max_value
FROM labevents WHERE hadm_id IS NOT NULL AND itemid IS NOT NULL AND isfinite(valuenum) GROUP BY ALL"""

NUMBER_OF_STAYS = "SELECT count(DISTINCT stay_id) AS n_distinct FROM icustays"

ADMISSIONS_PER_CODE = """
SELECT if(icd_version = '9', '9', '10') AS route, icd_code, count(DISTINCT hadm_id) AS n_entities
FROM diagnoses_icd WHERE icd_code IS NOT NULL GROUP BY 1, 2"""

COMMON_LAB_TESTS = """
SELECT itemid, count(DISTINCT hadm_id) AS n_entities,
       n_entities / (SELECT nullif(count(DISTINCT hadm_id), 0) FROM admissions) * 100 AS pct
FROM labevents WHERE itemid IS NOT NULL GROUP BY 1 HAVING pct >= 1"""

MEAN_STAY_LENGTH = """
SELECT hadm_id, avg(los) FILTER (isfinite(los)) AS los FROM icustays WHERE hadm_id IS NOT NULL GROUP BY 1"""

CATEGORY_SHORT_NAMES = """
SELECT itemid, category, label, line_no, count(*) OVER (PARTITION BY category) AS group_size,
       coalesce(first_value(label) OVER (PARTITION BY category ORDER BY length(label) NULLS LAST, line_no, itemid),
                'item_' || category) AS feature_name
FROM d_items WHERE category IS NOT NULL"""

_MIN_MAX_COLUMNS = ", ".join(
    f"{statistic}({statistic}_value) FILTER (test_name = '{test}') AS {test}_{statistic}"
    for statistic in ("min", "max")
    for test in ELECTROLYTES
)

ELECTROLYTE_EXTREMES = f"SELECT hadm_id, {_MIN_MAX_COLUMNS} FROM ({LAB_RANGES}) LEFT JOIN ({PANEL}) USING (itemid) GROUP BY 1"

NAMED_LAB_EVENTS = f"SELECT labevent_id, hadm_id, test_name FROM labevents LEFT JOIN ({PANEL}) USING (itemid)"

_ORDERED_FLAG_COLUMNS = ", ".join(
    f"bool_or(test_name = '{test}')::TINYINT AS {test}" for test in ELECTROLYTES
)

ELECTROLYTES_ORDERED = f"""
SELECT hadm_id, {_ORDERED_FLAG_COLUMNS} FROM ({NAMED_LAB_EVENTS}) WHERE hadm_id IS NOT NULL AND test_name IS NOT NULL GROUP BY 1"""

ITEM_DESCRIPTIONS = "SELECT itemid, concat(label, ' | ', category, ' | ', unitname) AS description FROM d_items"

VERSIONED_CODES = """
SELECT hadm_id, if(icd_version = '9', 'ICD-9', 'ICD-10') AS code_system, icd_code FROM diagnoses_icd"""

STAYS_WITH_WARNING = """
SELECT stay_id, coalesce(sum(warning) > 0, false)::TINYINT AS had_warning
FROM chartevents WHERE stay_id IS NOT NULL GROUP BY 1"""

WORD_CLUSTERS = f"""
SELECT id AS word, cluster AS headword
FROM ({build_average_linkage_sql("SELECT word, embedding::DOUBLE[] FROM word_vectors", 0.25)})"""

MODEL_INPUTS = f"""{FEATURE_BLOCK_CTES}
SELECT hadm_id, hospital_expire_flag AS label, features
FROM ({COHORT}) JOIN (
    SELECT hadm_id, list(coalesce(value, -1) ORDER BY position) AS features
    FROM cells WHERE block <> 'diagnoses' GROUP BY 1
) USING (hadm_id)"""

_SCORED_BY_AGE = f"""
SELECT 0 AS everyone, hospital_expire_flag AS label, anchor_age AS score
FROM ({COHORT}) WHERE label IN (0, 1) AND score IS NOT NULL"""

AGE_AUC = f"""
SELECT coalesce(max(n_positive), 0) AS n_positive, coalesce(max(n_negative), 0) AS n_negative, max(auc) AS auc
FROM ({build_auc_sql(_SCORED_BY_AGE, "everyone")})"""
