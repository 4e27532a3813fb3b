"""DuckDB reference queries for the lab jobs."""

from wardlens.jobs.cohort_sql import LABELLED_CASES
from wardlens.settings import LAB_PANEL

PANEL = f"SELECT * FROM (VALUES {', '.join(map(str, LAB_PANEL.items()))}) AS panel(itemid, test_name)"

_VALID_READINGS = "SELECT * FROM labevents WHERE hadm_id IS NOT NULL AND itemid IS NOT NULL AND isfinite(valuenum)"

PANEL_READINGS = f"SELECT hadm_id, itemid, test_name, valuenum FROM ({_VALID_READINGS}) JOIN ({PANEL}) USING (itemid)"

_STATISTICS = "count(*) AS n_readings, avg(valuenum) AS mean_value, coalesce(stddev_samp(valuenum), 0) AS std_value"

PANEL_STATS = (
    f"SELECT hadm_id, test_name, {_STATISTICS} FROM ({PANEL_READINGS}) GROUP BY ALL"
)

_WIDE_COLUMNS = ", ".join(
    f"coalesce(max({statistic}_value) FILTER (test_name = '{test}'), 0) "
    f"AS {test.lower().replace(' ', '_')}_{statistic}"
    for statistic in ("mean", "std")
    for test in LAB_PANEL.values()
)

LAB_FEATURES = f"SELECT hadm_id, {_WIDE_COLUMNS} FROM ({PANEL_STATS}) GROUP BY hadm_id"

LAB_ITEM_STATS = f"""
SELECT hadm_id, itemid, count(*) AS n_readings, avg(valuenum) AS mean_value, stddev_samp(valuenum) AS std_value
FROM ({_VALID_READINGS}) GROUP BY ALL"""

TOP_LAB_ITEMS = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, itemid))::INT AS rank, itemid, count(*) AS n_readings,
       count(DISTINCT hadm_id) AS n_admissions, itemid IN {tuple(LAB_PANEL)} AS in_panel
FROM ({_VALID_READINGS}) GROUP BY itemid QUALIFY rank <= 20"""

ADMISSION_STARTS = "SELECT hadm_id, min(admittime) AS start FROM admissions WHERE subject_id IS NOT NULL GROUP BY 1"

FIRST_DAY_LAB_STATS = f"""
SELECT hadm_id, test_name, {_STATISTICS}
FROM ({_VALID_READINGS}) JOIN ({PANEL}) USING (itemid) JOIN ({ADMISSION_STARTS}) USING (hadm_id)
WHERE charttime >= start AND charttime < start + INTERVAL 24 HOUR
GROUP BY ALL"""

_SCORED_CASES = f"""
SELECT itemid, label, score
FROM ({LABELLED_CASES})
JOIN (SELECT hadm_id, itemid, max(valuenum) AS score FROM ({_VALID_READINGS}) GROUP BY ALL) USING (hadm_id)"""


def build_auc_sql(scores_sql: str, group_col: str) -> str:
    """Build a query that computes ROC AUC per group from the midranks of its positive rows."""
    return f"""
SELECT {group_col}, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
       (sum(mid_rank * label) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM (
    SELECT *, rank() OVER (PARTITION BY {group_col} ORDER BY score)
              + (count(*) OVER (PARTITION BY {group_col}, score) - 1) / 2 AS mid_rank
    FROM ({scores_sql})
) GROUP BY {group_col}"""


LAB_TEST_AUC = build_auc_sql(_SCORED_CASES, "itemid")

LAB_TEST_ROC_CURVE = f"""
SELECT DISTINCT itemid, score AS threshold,
       (sum(label) OVER above)::BIGINT AS true_positives, (sum(1 - label) OVER above)::BIGINT AS false_positives,
       true_positives / nullif(sum(label) OVER item, 0) AS tpr,
       false_positives / nullif(sum(1 - label) OVER item, 0) AS fpr
FROM ({_SCORED_CASES})
WINDOW item AS (PARTITION BY itemid), above AS (PARTITION BY itemid ORDER BY score DESC)"""
