WITH {{assigned}}, counts AS (
    SELECT cluster_id, count_if(grp = 'A') AS n_a, count_if(grp = 'B') AS n_b FROM assigned GROUP BY cluster_id
), stats AS (
    SELECT c.cluster_id, CAST(coalesce(n_a, 0) AS BIGINT) AS n_a, CAST(coalesce(n_b, 0) AS BIGINT) AS n_b
    FROM centers c LEFT JOIN counts USING (cluster_id)
), totals AS (
    SELECT sum(n_a) AS ta, sum(n_b) AS tb FROM stats
)
SELECT cluster_id, n_a, n_b,
       CASE WHEN n_a = 0 AND n_b = 0 THEN NULL WHEN n_a = 0 OR n_b = 0 THEN 0.0
            ELSE least(n_a / n_b, n_b / n_a) END AS balance,
       CASE WHEN ta = 0 OR tb = 0 THEN 0.0 ELSE least(ta / tb, tb / ta) END AS global_balance
FROM stats, totals
