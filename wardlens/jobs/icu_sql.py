"""DuckDB reference queries for the ICU jobs."""

from wardlens.jobs.items_sql import FEATURE_MAP, build_feature_map_sql
from wardlens.jobs.labs_sql import ADMISSION_STARTS

_PER_STAY_AGGREGATES = "avg(valuenum) AS mean_value, min(valuenum) AS min_value, max(valuenum) AS max_value"
_CROSS_STAY_AGGREGATES = "avg(mean_value) AS mean_value, avg(min_value) AS min_value, avg(max_value) AS max_value"


def _build_tagged_readings_sql(feature_map_sql: str) -> str:
    return f"""
SELECT stay_id, charttime, itemid, feature_name, valuenum
FROM chartevents JOIN ({feature_map_sql}) USING (itemid) WHERE isfinite(valuenum)"""


def _build_stay_stats_sql(feature_map_sql: str) -> str:
    return f"""
SELECT stay_id, feature_name, count(*) AS n_readings, count(DISTINCT itemid) AS n_items, {_PER_STAY_AGGREGATES}
FROM ({_build_tagged_readings_sql(feature_map_sql)}) WHERE stay_id IS NOT NULL GROUP BY ALL"""


def build_icu_features_sql(feature_map_sql: str) -> str:
    """Build the query for long-format ICU features from a feature map query."""
    return f"""
SELECT hadm_id, feature_name, {_CROSS_STAY_AGGREGATES}
FROM ({_build_stay_stats_sql(feature_map_sql)}) JOIN icustays USING (stay_id) WHERE hadm_id IS NOT NULL GROUP BY ALL"""


TAGGED_READINGS = _build_tagged_readings_sql(FEATURE_MAP)

STAY_FEATURE_STATS = _build_stay_stats_sql(FEATURE_MAP)

ICU_FEATURES = build_icu_features_sql(FEATURE_MAP)

UNIT_CONFLICTS = f"""
SELECT feature_name, valueuom, count(DISTINCT itemid) AS n_items, count(*) AS n_readings,
       count(*) / sum(count(*)) OVER feature AS share, avg(valuenum) AS mean_value
FROM chartevents JOIN ({FEATURE_MAP}) USING (itemid)
WHERE isfinite(valuenum) AND valueuom IS NOT NULL GROUP BY feature_name, valueuom
WINDOW feature AS (PARTITION BY feature_name) QUALIFY count(*) OVER feature > 1"""

FIRST_DAY_ICU_FEATURES = f"""
WITH stays AS MATERIALIZED (
    SELECT row_number() OVER () AS stay_row, stay_id, hadm_id, start
    FROM icustays JOIN ({ADMISSION_STARTS}) USING (hadm_id)
), per_stay AS (
    SELECT stay_row, hadm_id, feature_name, {_PER_STAY_AGGREGATES}
    FROM stays JOIN ({TAGGED_READINGS}) USING (stay_id)
    WHERE charttime >= start AND charttime < start + INTERVAL 24 HOUR GROUP BY ALL
)
SELECT hadm_id, feature_name, {_CROSS_STAY_AGGREGATES} FROM per_stay GROUP BY ALL"""

MAP_CHANGES = f"""
WITH new_map AS MATERIALIZED ({build_feature_map_sql(5)}),
admissions_per_name AS (
    SELECT feature_name, count(*) AS n FROM ({build_icu_features_sql("SELECT * FROM new_map")}) GROUP BY 1
)
SELECT itemid, old_map.feature_name AS old_feature_name, new_map.feature_name AS new_feature_name,
       coalesce(n, 0) AS n_admissions
FROM ({FEATURE_MAP}) AS old_map LEFT JOIN new_map USING (itemid)
LEFT JOIN admissions_per_name ON admissions_per_name.feature_name = new_map.feature_name"""
