"""DuckDB queries for the parts of the corpus jobs that are practical to express in SQL."""

URL_VERDICTS = """
WITH rules(host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
addresses AS (
    SELECT page_id, row_number() OVER () AS page_row,
           CASE WHEN contains(url, '://')
                THEN split_part(split_part(substr(url, instr(url, '://') + 3), '#', 1), '?', 1) ELSE '' END AS address
    FROM pages),
parts AS (
    SELECT page_id, page_row, substr(address, length(split_part(address, '/', 1)) + 1) AS path,
           translate(split_part(address, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM addresses)
SELECT page_id, parts.host, parts.path, rules.host || rules.path AS rule, verdict
FROM parts LEFT JOIN rules
  ON (parts.host = rules.host OR ends_with(parts.host, '.' || rules.host)) AND starts_with(parts.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_row ORDER BY length(rule) DESC) = 1
"""
