WITH {{assigned}}, ranked AS (
    SELECT point_id, cluster_id, sqrt(sq) AS dist, row_number() OVER (PARTITION BY point_id ORDER BY sq, cluster_id) AS rn
    FROM pairs
), two AS (
    SELECT o.cluster_id, r.cluster_id AS rival_id, CASE WHEN r.dist = 0 THEN 0 ELSE (r.dist - o.dist) / r.dist END AS s
    FROM ranked o JOIN ranked r ON r.point_id = o.point_id AND o.rn = 1 AND r.rn = 2
), rivals AS (
    SELECT cluster_id, rival_id, row_number() OVER (PARTITION BY cluster_id ORDER BY count(*) DESC, rival_id) AS rn
    FROM two GROUP BY cluster_id, rival_id
)
SELECT cluster_id, CAST(count(*) AS BIGINT) AS n, avg(s) AS separation, any_value(r.rival_id) AS rival_id,
       (SELECT avg(s) FROM two) AS overall
FROM two JOIN rivals r USING (cluster_id) WHERE r.rn = 1 GROUP BY cluster_id
