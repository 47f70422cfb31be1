WITH {{assigned}}, agg AS (
    SELECT zone_id, CAST(count(*) AS BIGINT) AS n,
           CAST(count_if(grp = 'A') AS BIGINT) AS n_a, CAST(count_if(grp = 'B') AS BIGINT) AS n_b,
           avg(sq_dist) FILTER (WHERE grp = 'A') AS cost_a, avg(sq_dist) FILTER (WHERE grp = 'B') AS cost_b
    FROM assigned GROUP BY zone_id
)
SELECT zone_id, n, n_a, n_b, cost_a, cost_b,
       CASE WHEN cost_a IS NULL THEN cost_b WHEN cost_b IS NULL THEN cost_a ELSE greatest(cost_a, cost_b) END AS phi
FROM agg
