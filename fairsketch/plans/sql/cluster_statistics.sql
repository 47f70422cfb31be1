WITH {{assigned}}, counts AS (
    SELECT cluster_id, count_if(grp = 'A') AS n_a, count_if(grp = 'B') AS n_b FROM assigned GROUP BY cluster_id
)
SELECT c.cluster_id, c.center, CAST(coalesce(n_a, 0) AS BIGINT) AS n_a, CAST(coalesce(n_b, 0) AS BIGINT) AS n_b
FROM centers c LEFT JOIN counts USING (cluster_id)
