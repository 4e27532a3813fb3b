"""DuckDB reference queries for the diagnosis jobs."""

from wardlens.jobs.cohort_sql import LABELLED_CASES

CATEGORIZED_DIAGNOSES = """
WITH standard AS (
    SELECT hadm_id, seq_num, icd_code, icd_version, CASE WHEN icd_version = '9' THEN icd_code ELSE icd9 END AS icd9
    FROM diagnoses_icd LEFT JOIN icd10_to_icd9 ON icd10 = icd_code
)
SELECT standard.*, 'CCS_' || ccs AS category FROM standard LEFT JOIN icd9_to_ccs USING (icd9)"""

ADMISSION_CATEGORIES = f"""
SELECT DISTINCT hadm_id, category FROM ({CATEGORIZED_DIAGNOSES})
WHERE hadm_id IS NOT NULL AND category IS NOT NULL"""

DIAGNOSIS_FEATURES = f"""
WITH held AS ({ADMISSION_CATEGORIES})
SELECT hadm_id, [list_contains(categories, name)::TINYINT FOR name IN names] AS flags, categories
FROM (SELECT hadm_id, list(category ORDER BY category) AS categories FROM held GROUP BY hadm_id),
     (SELECT list(DISTINCT category ORDER BY category) AS names FROM held)"""

UNMAPPED_CODES = f"""
SELECT CASE WHEN icd_version = '9' THEN '9' ELSE '10' END AS route, icd_code,
       CASE WHEN icd_code IS NULL THEN 'null_code' WHEN icd9 IS NULL THEN 'no_icd9' ELSE 'no_category' END AS reason,
       count(*) AS n_rows, count(DISTINCT hadm_id) AS n_admissions
FROM ({CATEGORIZED_DIAGNOSES}) WHERE category IS NULL GROUP BY ALL"""

CATEGORY_MORTALITY = f"""
WITH cases AS (SELECT *, count(*) OVER () AS all_cases, sum(label) OVER () AS all_deaths FROM ({LABELLED_CASES}))
SELECT category, count(*) AS n_cases, sum(label)::BIGINT AS n_deaths, n_cases / all_cases AS prevalence,
       avg(label) AS mortality_rate, (all_deaths - n_deaths) / nullif(all_cases - n_cases, 0) AS rate_without
FROM cases JOIN ({ADMISSION_CATEGORIES}) USING (hadm_id)
GROUP BY category, all_cases, all_deaths"""

CATEGORY_PAIRS = f"""
WITH held AS (SELECT *, count(*) OVER (PARTITION BY category) AS n FROM ({ADMISSION_CATEGORIES}))
SELECT a.category AS category_a, b.category AS category_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) * (SELECT count(DISTINCT hadm_id) FROM held) / (a.n * b.n) AS lift
FROM held AS a JOIN held AS b ON a.hadm_id = b.hadm_id AND a.category < b.category
GROUP BY a.category, b.category, a.n, b.n"""
