"""Straightforward DuckDB reference implementations of the reports that can be expressed in SQL."""


def _assignment_cte(step: int) -> str:
    return f"""nearest_{step} AS MATERIALIZED (
        SELECT vec_id, vector, (list_position(distances, list_min(distances)) - 1)::INT AS cluster,
               list_min(distances)::BIGINT AS distance
        FROM (SELECT vec_id, vector, [list_sum([(vector[i] - c[i]) * (vector[i] - c[i]) FOR i IN range(1, 65)])
                                      FOR c IN centroids] AS distances
              FROM vectors, (SELECT list(centroid ORDER BY cluster) AS centroids FROM centroids_{step})))"""


def _centroid_update_cte(step: int) -> str:
    return f"""centroids_{step + 1} AS MATERIALIZED (
        SELECT cluster, coalesce(mean, centroid) AS centroid
        FROM centroids_{step} LEFT JOIN (
            SELECT cluster, list(((total - (total % size + size) % size) // size)::BIGINT ORDER BY place) AS mean
            FROM (SELECT cluster, place, sum(vector[place]) AS total, count(*) AS size
                  FROM nearest_{step}, range(1, 65) AS places(place) GROUP BY ALL)
            GROUP BY ALL) USING (cluster))"""


CENTROID_CLUSTERS = f"""
WITH vectors AS MATERIALIZED (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), centroids_0 AS (
    SELECT row_number() OVER (ORDER BY sha256('2:' || vec_id), vector) - 1 AS cluster, vector AS centroid
    FROM vectors QUALIFY cluster < 40
), {", ".join(f"{_assignment_cte(step)}, {_centroid_update_cte(step)}" for step in range(5))}, {_assignment_cte(5)}
SELECT vec_id, cluster, distance, sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia,
       sum(distance) OVER ()::BIGINT AS inertia, sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM nearest_5 JOIN centroids_5 USING (cluster)
"""

INFILLING_EXAMPLES = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, length(whole) AS n,
           [('0x' || substr(sha256('1:' || doc_id), place, 8))::BIGINT FOR place IN [1, 9, 17, 25]] AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           CASE WHEN n = 0 OR doc_id IS NULL OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form,
           '<P>' || substr(whole, 1, low) AS head, '<M>' || substr(whole, low + 1, high - low) AS middle,
           '<S>' || substr(whole, high + 1) AS tail
    FROM drawn
)
SELECT doc_id, n, form, if(form = 'plain', NULL, low) AS prefix_chars,
       if(form = 'plain', NULL, high - low) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN head || tail || middle WHEN 'spm' THEN tail || head || middle ELSE whole END)
           AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
"""
