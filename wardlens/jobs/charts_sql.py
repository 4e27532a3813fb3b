"""DuckDB reference queries for the chart profiling jobs."""

ITEM_COVERAGE = """
SELECT *, n_stays / nullif(total_stays, 0) * 100 AS pct, coalesce(pct >= 1, false) AS selected
FROM (SELECT itemid, count(DISTINCT stay_id) AS n_stays FROM chartevents WHERE itemid IS NOT NULL GROUP BY 1),
     (SELECT count(DISTINCT stay_id) AS total_stays FROM icustays)"""

COVERAGE_SWEEP = f"""
WITH items AS (
    SELECT itemid, pct, count(*) FILTER (isfinite(valuenum)) AS numbers
    FROM chartevents JOIN ({ITEM_COVERAGE}) USING (itemid) GROUP BY ALL
)
SELECT min_pct, count(itemid) AS n_items, count(*) FILTER (numbers = 0) AS n_text_only,
       coalesce(sum(numbers), 0)::BIGINT AS n_readings,
       coalesce(sum(numbers), 0) / nullif((SELECT sum(numbers) FROM items), 0) AS reading_share
FROM (SELECT unnest([0.1, 0.5, 1, 2, 5, 10, 25])::DOUBLE AS min_pct) LEFT JOIN items ON pct >= min_pct
GROUP BY min_pct"""
