WITH {{assigned}}, grid AS (
    SELECT cluster_id, g AS grp FROM centers, (VALUES ('A'), ('B')) t(g)
), agg AS (
    SELECT cluster_id, grp, count(*) AS n, sum(sq_dist) AS sum_sq FROM assigned WHERE grp IN ('A', 'B') GROUP BY ALL
)
SELECT cluster_id, grp, CAST(coalesce(n, 0) AS BIGINT) AS n, coalesce(sum_sq, 0.0) AS sum_sq,
       CASE WHEN coalesce(n, 0) > 0 THEN sum_sq / n END AS mean_sq
FROM grid LEFT JOIN agg USING (cluster_id, grp)
