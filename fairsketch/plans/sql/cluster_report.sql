WITH RECURSIVE params AS (SELECT 5 AS rounds), run_sets AS (SELECT 8 AS k, 'k8' AS center_set, 1000000 AS max_id), {{lloyd}},
counts AS (
    SELECT cluster_id, count_if(grp = 'A') AS n_a, count_if(grp = 'B') AS n_b FROM final_assigned WHERE round = 5 GROUP BY cluster_id
), totals AS (
    SELECT count(*) AS n, count_if(grp = 'A') AS total_a, count_if(grp = 'B') AS total_b FROM final_assigned WHERE round = 5
)
SELECT it.cluster_id, it.center, CAST(coalesce(n_a, 0) AS BIGINT) AS n_a, CAST(coalesce(n_b, 0) AS BIGINT) AS n_b,
       CAST(totals.n AS BIGINT) AS n, CAST(total_a AS BIGINT) AS total_a, CAST(total_b AS BIGINT) AS total_b,
       o.delta, greatest(o.cost_a, o.cost_b) AS phi
FROM it LEFT JOIN counts USING (cluster_id), totals, objectives o
WHERE it.round = 5 AND o.round = 5
