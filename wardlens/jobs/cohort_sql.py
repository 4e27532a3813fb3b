"""DuckDB reference queries for the cohort jobs."""

FIRST_PATIENT_ROWS = """
SELECT line_no, subject_id, gender, anchor_age, anchor_year, dod, count(*) OVER subject AS n_rows,
       count(DISTINCT (gender, anchor_age, anchor_year, dod)) OVER subject > 1 AS conflicting
FROM patients
WINDOW subject AS (PARTITION BY subject_id)
QUALIFY line_no = min(line_no) OVER subject"""

COHORT = f"""
SELECT admissions.*, gender, anchor_age, anchor_year, dod
FROM admissions LEFT JOIN ({FIRST_PATIENT_ROWS}) USING (subject_id)
WHERE hadm_id IS NOT NULL AND subject_id IS NOT NULL"""

LABELLED_CASES = """
SELECT hadm_id, hospital_expire_flag AS label FROM admissions
WHERE hadm_id IS NOT NULL AND subject_id IS NOT NULL AND hospital_expire_flag IN (0, 1)"""

COHORT_DEMOGRAPHICS = f"""
SELECT gender, (floor(anchor_age / 10) * 10)::INT AS age_band, admission_type, count(*) AS n_rows,
       count(DISTINCT subject_id) AS n_subjects, count(*) FILTER (hospital_expire_flag IN (0, 1)) AS n_labelled,
       count(*) FILTER (hospital_expire_flag = 1) AS n_deaths, n_deaths / nullif(n_labelled, 0) AS mortality_rate
FROM ({COHORT}) GROUP BY 1, 2, 3"""
