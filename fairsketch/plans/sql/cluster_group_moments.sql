WITH {{assigned}}, agg AS (
    SELECT cluster_id, grp, count(*) AS n, avg(point[1]) AS m0, avg(point[2]) AS m1,
           var_pop(point[1]) + var_pop(point[2]) AS variance
    FROM assigned GROUP BY cluster_id, grp
)
SELECT cluster_id, grp, CAST(n AS BIGINT) AS n, [m0, m1] AS mean, variance,
       n / sum(n) OVER (PARTITION BY grp) AS share
FROM agg
