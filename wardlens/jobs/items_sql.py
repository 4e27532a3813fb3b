"""DuckDB reference queries for the item jobs, using brute-force pairwise comparison."""

from wardlens.jobs.charts_sql import ITEM_COVERAGE

ITEM_EMBEDDINGS = """
WITH texts AS (SELECT itemid, coalesce(label, '') || ' ' || coalesce(category, '') AS text FROM d_items),
words AS (SELECT itemid, lower(unnest(regexp_extract_all(text, '[A-Za-z0-9]+'))) AS word FROM texts),
elements AS (
    SELECT itemid, generate_subscripts(embedding, 1) AS axis, unnest(embedding)::DOUBLE AS element
    FROM words JOIN word_vectors USING (word)
), sums AS (
    SELECT itemid, max(n)::INT AS n_known, list(total ORDER BY axis) AS vector, sqrt(sum(total * total)) AS norm
    FROM (SELECT itemid, axis, count(*) AS n, sum(element) AS total FROM elements GROUP BY ALL)
    GROUP BY itemid
)
SELECT itemid, text, coalesce(n_known, 0) AS n_known,
       CASE WHEN norm > 0 THEN [element / norm FOR element IN vector] END AS embedding
FROM texts LEFT JOIN sums USING (itemid)"""

SIMILAR_ITEM_PAIRS = f"""
WITH items AS (SELECT * FROM ({ITEM_EMBEDDINGS}) JOIN d_items USING (itemid) WHERE embedding IS NOT NULL)
SELECT a.itemid AS itemid_a, b.itemid AS itemid_b, a.label AS label_a, b.label AS label_b,
       list_dot_product(a.embedding, b.embedding) AS similarity,
       a.unitname IS NOT DISTINCT FROM b.unitname AS same_unit
FROM items AS a JOIN items AS b ON a.itemid < b.itemid
WHERE similarity > 0.75"""


def build_average_linkage_sql(points_sql: str, threshold: float) -> str:
    """Build a query mapping ``id`` to ``cluster``. Each step merges the closest pair in each connected component."""
    return f"""
WITH RECURSIVE points(id, vector) AS MATERIALIZED ({points_sql}),
distances AS MATERIALIZED (
    SELECT x.id AS a, y.id AS b, 1 - list_cosine_similarity(x.vector, y.vector) AS distance
    FROM points AS x JOIN points AS y ON x.id <> y.id
), close AS MATERIALIZED (SELECT a, b FROM distances WHERE distance < {threshold}),
reach(id, other) AS (SELECT id, id FROM points UNION SELECT id, b FROM reach JOIN close ON a = other),
inside AS MATERIALIZED (SELECT * FROM distances SEMI JOIN reach ON id = a AND other = b),
steps(component, id, cluster) AS (
    SELECT min(other), id, id FROM reach GROUP BY id
    UNION ALL
    SELECT component, id, CASE WHEN cluster = gone THEN kept ELSE cluster END
    FROM steps JOIN (
        SELECT x.component, x.cluster AS kept, y.cluster AS gone, round(avg(distance), 12) AS linkage
        FROM inside JOIN steps AS x ON x.id = a JOIN steps AS y ON y.id = b
        WHERE x.cluster < y.cluster GROUP BY 1, 2, 3 HAVING linkage < {threshold}
        QUALIFY row_number() OVER (PARTITION BY x.component ORDER BY linkage, kept, gone) = 1
    ) USING (component)
)
SELECT id, min(cluster) AS cluster FROM steps GROUP BY id"""


def _build_named_clusters_sql(points_sql: str, threshold: float) -> str:
    return f"""
SELECT d_items.*, cluster, count(*) OVER (PARTITION BY cluster) AS cluster_size,
       coalesce(first_value(label) OVER (PARTITION BY cluster ORDER BY length(label) NULLS LAST, line_no, itemid),
                'item_' || cluster) AS feature_name
FROM ({build_average_linkage_sql(points_sql, threshold)}) JOIN d_items ON itemid = id"""


_ALL_ITEMS = f"SELECT itemid, embedding FROM ({ITEM_EMBEDDINGS})"

ITEM_CLUSTERS = f"SELECT itemid, cluster, cluster_size, feature_name FROM ({_build_named_clusters_sql(_ALL_ITEMS, 0.25)})"


def _build_common_items_sql(min_coverage_pct: float) -> str:
    return f"{_ALL_ITEMS} JOIN ({ITEM_COVERAGE}) USING (itemid) WHERE pct >= {min_coverage_pct}"


def build_feature_map_sql(min_coverage_pct: float) -> str:
    """Build the feature map query for items with at least ``min_coverage_pct`` coverage."""
    return f"""
SELECT itemid, label, category, concat(label, ' ', category) AS text, cluster, feature_name
FROM ({_build_named_clusters_sql(_build_common_items_sql(min_coverage_pct), 0.25)})"""


FEATURE_MAP = build_feature_map_sql(1)

_VALID_EMBEDDINGS = """
SELECT vec_id, CASE WHEN len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
                     AND len([x FOR x IN embedding IF x <> 0]) > 0 THEN embedding::DOUBLE[] END
FROM embeddings"""

EMBEDDING_CLUSTERS = f"""
SELECT id AS vec_id, cluster, count(*) OVER (PARTITION BY cluster) AS cluster_size
FROM ({build_average_linkage_sql(_VALID_EMBEDDINGS, 0.6)})"""

MERGE_DISTANCE_SWEEP = " UNION ALL ".join(
    f"""
SELECT {threshold_pct} AS threshold_pct, count(*) AS n_items, count(DISTINCT cluster) AS n_clusters,
       count(*) FILTER (cluster_size = 1) AS n_single, count(DISTINCT feature_name) AS n_names,
       coalesce(max(cluster_size), 0) AS largest
FROM ({_build_named_clusters_sql(_build_common_items_sql(1), threshold_pct / 100)})"""
    for threshold_pct in (5, 15, 25, 35, 45)
)

NEAREST_FEATURES = f"""
WITH items AS MATERIALIZED (SELECT * FROM ({_ALL_ITEMS}) LEFT JOIN ({FEATURE_MAP}) USING (itemid)),
nearest AS (
    SELECT rare.itemid, member.cluster, member.feature_name,
           avg(list_dot_product(rare.embedding, member.embedding)) AS similarity
    FROM items AS rare, items AS member
    WHERE rare.cluster IS NULL AND member.cluster IS NOT NULL GROUP BY 1, 2, 3 HAVING similarity IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rare.itemid ORDER BY round(similarity, 12) DESC, member.cluster) = 1
)
SELECT itemid, nearest.cluster, nearest.feature_name, similarity,
       coalesce(similarity > 0.75, false) AS within_threshold
FROM items LEFT JOIN nearest USING (itemid) WHERE items.cluster IS NULL"""
