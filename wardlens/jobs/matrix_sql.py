"""DuckDB reference queries for the feature matrix jobs."""

from wardlens.jobs.cohort_sql import COHORT, LABELLED_CASES
from wardlens.jobs.diagnoses_sql import ADMISSION_CATEGORIES, CATEGORIZED_DIAGNOSES
from wardlens.jobs.icu_sql import build_icu_features_sql
from wardlens.jobs.items_sql import FEATURE_MAP
from wardlens.jobs.labs_sql import PANEL, PANEL_STATS, build_auc_sql

FEATURE_BLOCK_CTES = f"""
WITH feature_map AS MATERIALIZED ({FEATURE_MAP}),
labs AS MATERIALIZED ({PANEL_STATS}),
held AS MATERIALIZED ({ADMISSION_CATEGORIES}),
icu AS MATERIALIZED ({build_icu_features_sql("SELECT * FROM feature_map")}),
sources(block, source) AS (
    SELECT 'labs', test_name FROM ({PANEL})
    UNION SELECT 'diagnoses', category FROM held
    UNION SELECT 'icu', feature_name FROM chartevents JOIN feature_map USING (itemid)
          WHERE stay_id IS NOT NULL AND isfinite(valuenum)
), runs(run, block, statistic) AS (
    VALUES (1, 'labs', 'mean'), (2, 'labs', 'std'), (3, 'diagnoses', 'flag'),
           (4, 'icu', 'mean'), (5, 'icu', 'min'), (6, 'icu', 'max')
), catalog AS MATERIALIZED (
    SELECT (row_number() OVER (ORDER BY run, source))::INT AS position, block, source, statistic,
           plain || CASE WHEN count(*) OVER (PARTITION BY plain) = 1 THEN ''
                         WHEN block = 'labs' THEN '_x' ELSE '_y' END AS name
    FROM (SELECT *, if(statistic = 'flag', source, source || '_' || statistic) AS plain
          FROM sources JOIN runs USING (block))
), measured(hadm_id, block, source, statistic, value) AS MATERIALIZED (
    SELECT hadm_id, 'labs', test_name, unnest(['mean', 'std']), unnest([mean_value, std_value]) FROM labs
    UNION ALL SELECT hadm_id, 'diagnoses', category, 'flag', 1 FROM held
    UNION ALL SELECT hadm_id, 'icu', feature_name, unnest(['mean', 'min', 'max']),
                     unnest([mean_value, min_value, max_value]) FROM icu
), cells AS (
    SELECT hadm_id, catalog.*, coalesce(value, zero) AS value, value IS NOT NULL AS is_measured
    FROM (SELECT DISTINCT hadm_id FROM admissions) CROSS JOIN catalog
    LEFT JOIN measured USING (hadm_id, block, source, statistic)
    LEFT JOIN (SELECT DISTINCT hadm_id, block, 0 AS zero FROM measured WHERE block <> 'icu') USING (hadm_id, block)
)"""

FEATURE_CATALOG = f"{FEATURE_BLOCK_CTES} SELECT * FROM catalog"

FEATURE_MATRIX = f"""{FEATURE_BLOCK_CTES}
SELECT hadm_id, hospital_expire_flag, features
FROM ({COHORT})
JOIN (SELECT hadm_id, list(coalesce(value, -1) ORDER BY position) AS features FROM cells GROUP BY 1) USING (hadm_id)"""

DATASET_SUMMARY = f"""{FEATURE_BLOCK_CTES}
SELECT count(*) FILTER (hospital_expire_flag IN (0, 1)) AS n_rows, count(*) - n_rows AS n_set_aside,
       (SELECT count(*) FROM catalog)::INT AS n_features, count(*) FILTER (hospital_expire_flag = 1) AS n_positive,
       n_positive / nullif(n_rows, 0) AS positive_rate
FROM ({COHORT})"""

BLOCK_PRESENCE = f"""{FEATURE_BLOCK_CTES}
SELECT has_labs, has_diagnoses, has_icu, count(*) AS n_cases, sum(label)::BIGINT AS n_deaths,
       count(*) / sum(count(*)) OVER () AS share, avg(label) AS mortality_rate
FROM (
    SELECT label, hadm_id IN (SELECT hadm_id FROM labs) AS has_labs,
           hadm_id IN (SELECT hadm_id FROM held) AS has_diagnoses, hadm_id IN (SELECT hadm_id FROM icu) AS has_icu
    FROM ({LABELLED_CASES})
) GROUP BY 1, 2, 3"""

FEATURE_PROFILE = f"""{FEATURE_BLOCK_CTES}
SELECT position, name, label, count(value) AS n_present, count(*) - count(value) AS n_missing,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM cells JOIN ({LABELLED_CASES}) USING (hadm_id) GROUP BY ALL"""

_SCORED_CELLS = f"""
SELECT position, name, label, round(coalesce(value, -1), 6) AS score
FROM cells JOIN ({LABELLED_CASES}) USING (hadm_id)"""

FEATURE_AUC = f"""{FEATURE_BLOCK_CTES}
SELECT position, name, auc, greatest(auc, 1 - auc) AS strength
FROM catalog LEFT JOIN ({build_auc_sql(_SCORED_CELLS, "position")}) USING (position)"""

NEW_ROWS_IN_STORED_LAYOUT = f"""{FEATURE_BLOCK_CTES},
cohort AS (SELECT hadm_id, coalesce(admittime < '2024-01-01', false) AS is_history FROM ({COHORT})),
layout AS (
    SELECT position FROM catalog WHERE block = 'labs'
    UNION SELECT position FROM cells JOIN cohort USING (hadm_id) WHERE is_history AND is_measured
), laid_out AS (
    SELECT hadm_id, list(coalesce(value, -1) ORDER BY position) FILTER (kept) AS features,
           (count(DISTINCT (block, source)) FILTER (is_measured AND NOT kept))::INT AS n_unseen
    FROM (SELECT *, position IN (SELECT position FROM layout) AS kept FROM cells) GROUP BY hadm_id
)
SELECT hadm_id, features, n_unseen FROM cohort JOIN laid_out USING (hadm_id) WHERE NOT is_history"""

FEATURE_DRIFT = f"""{FEATURE_BLOCK_CTES},
periods AS (SELECT hadm_id, coalesce(admittime < '2024-01-01', false) AS is_history FROM ({COHORT})),
steps AS (
    SELECT position, is_history, (value IS NULL)::INT AS is_gap,
           sum(is_history::INT) OVER up_to / nullif(sum(is_history::INT) OVER feature, 0)
           - sum(1 - is_history::INT) OVER up_to / nullif(sum(1 - is_history::INT) OVER feature, 0) AS difference
    FROM cells JOIN periods USING (hadm_id)
    WINDOW feature AS (PARTITION BY position), up_to AS (PARTITION BY position ORDER BY round(coalesce(value, -1), 6))
)
SELECT position, name, count(*) FILTER (is_history) AS n_history, count(*) FILTER (NOT is_history) AS n_new,
       avg(is_gap) FILTER (is_history) AS missing_history, avg(is_gap) FILTER (NOT is_history) AS missing_new,
       max(abs(difference)) AS distance
FROM catalog LEFT JOIN steps USING (position) GROUP BY 1, 2"""

ROW_DISPOSITIONS = f"""
WITH cases AS (SELECT hadm_id FROM ({LABELLED_CASES})),
links AS (SELECT stay_id, hadm_id FROM icustays WHERE stay_id IS NOT NULL AND hadm_id IS NOT NULL),
fates(table_name, fate) AS (
    SELECT 'admissions', CASE WHEN hadm_id IS NULL OR subject_id IS NULL THEN 'no_key'
                              WHEN hospital_expire_flag IN (0, 1) THEN 'used' ELSE 'no_label' END
    FROM admissions
    UNION ALL
    SELECT 'labevents', CASE WHEN hadm_id IS NULL OR itemid IS NULL THEN 'no_key'
                             WHEN isfinite(valuenum) IS NOT TRUE THEN 'no_number'
                             WHEN itemid NOT IN (SELECT itemid FROM ({PANEL})) THEN 'not_selected'
                             WHEN hadm_id IN (FROM cases) THEN 'used' ELSE 'no_case' END
    FROM labevents
    UNION ALL
    SELECT 'diagnoses_icd', CASE WHEN hadm_id IS NULL THEN 'no_key' WHEN category IS NULL THEN 'unmapped'
                                 WHEN hadm_id IN (FROM cases) THEN 'used' ELSE 'no_case' END
    FROM ({CATEGORIZED_DIAGNOSES})
    UNION ALL
    SELECT 'chartevents', CASE WHEN stay_id IS NULL OR itemid IS NULL THEN 'no_key'
                               WHEN isfinite(valuenum) IS NOT TRUE THEN 'no_number'
                               WHEN itemid NOT IN (SELECT itemid FROM ({FEATURE_MAP})) THEN 'not_selected'
                               WHEN stay_id NOT IN (SELECT stay_id FROM links) THEN 'no_admission'
                               WHEN stay_id IN (SELECT stay_id FROM links JOIN cases USING (hadm_id)) THEN 'used'
                               ELSE 'no_case' END
    FROM chartevents
)
SELECT table_name, fate, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share
FROM fates GROUP BY 1, 2"""
