"""DuckDB SQL reference queries for the streaming jobs that have no batch equivalent."""

from wardlens.jobs.charts_sql import ITEM_COVERAGE
from wardlens.jobs.ingest_sql import ACCEPTED_LAB_LINES, REJECTED_LAB_LINES

LAB_FILE_SUMMARY = f"""
SELECT file_name, count(*) - count(reason) AS n_accepted, count(reason) AS n_rejected,
       count(valuenum) FILTER (hadm_id IS NOT NULL AND itemid IS NOT NULL) AS n_complete,
       sum(valuenum) FILTER (hadm_id IS NOT NULL AND itemid IS NOT NULL) AS sum_valuenum
FROM ({ACCEPTED_LAB_LINES} UNION ALL BY NAME {REJECTED_LAB_LINES}) GROUP BY file_name"""

COVERAGE_OF_SEEN_ITEMS = (
    f"SELECT itemid, n_stays, pct, selected FROM ({ITEM_COVERAGE}) WHERE n_stays > 0"
)

DAILY_CHART_STATS = """
SELECT stay_id, itemid, charttime::DATE AS chart_date, count(*) AS n_readings, avg(valuenum) AS mean_value,
       min(valuenum) AS min_value, max(valuenum) AS max_value,
       count(*) FILTER (storetime > charttime + INTERVAL 24 HOUR) AS n_late
FROM chartevents
WHERE stay_id IS NOT NULL AND itemid IS NOT NULL AND charttime IS NOT NULL AND isfinite(valuenum)
GROUP BY ALL"""
