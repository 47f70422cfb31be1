WITH RECURSIVE {{points}},
pts AS (SELECT line_id AS point_id, point, grp FROM valid_points),
centers AS (SELECT DISTINCT cluster_id, center FROM start_centers WHERE center_set = 'k8'),
it AS (
    SELECT 0 AS round, cluster_id, center FROM centers
    UNION ALL
    SELECT round + 1, cluster_id,
           CASE WHEN count_if(rn = 1) > 0
                THEN [avg(point[1]) FILTER (WHERE rn = 1), avg(point[2]) FILTER (WHERE rn = 1)]
                ELSE any_value(center) END
    FROM (
        SELECT it.round, it.cluster_id, it.center, p.point,
               row_number() OVER (
                   PARTITION BY p.point_id
                   ORDER BY (p.point[1] - it.center[1]) * (p.point[1] - it.center[1])
                          + (p.point[2] - it.center[2]) * (p.point[2] - it.center[2]), it.cluster_id
               ) AS rn
        FROM it, pts p WHERE it.round < 5
    )
    GROUP BY round, cluster_id
), fin AS (
    SELECT cluster_id, center FROM it WHERE round = 5
), pairs AS (
    SELECT p.point_id, p.grp, f.cluster_id,
           (p.point[1] - f.center[1]) * (p.point[1] - f.center[1]) + (p.point[2] - f.center[2]) * (p.point[2] - f.center[2]) AS sq
    FROM pts p, fin f
), assigned AS (
    SELECT point_id, any_value(grp) AS grp, arg_min(cluster_id, (sq, cluster_id)) AS cluster_id, min(sq) AS sq_dist
    FROM pairs GROUP BY point_id
), counts AS (
    SELECT cluster_id, count_if(grp = 'A') AS n_a, count_if(grp = 'B') AS n_b FROM assigned GROUP BY cluster_id
), totals AS (
    SELECT count(*) AS n, count_if(grp = 'A') AS total_a, count_if(grp = 'B') AS total_b, avg(sq_dist) AS delta,
           greatest(coalesce(avg(sq_dist) FILTER (WHERE grp = 'A'), 0.0), coalesce(avg(sq_dist) FILTER (WHERE grp = 'B'), 0.0)) AS phi
    FROM assigned
)
SELECT fin.cluster_id, fin.center, CAST(coalesce(n_a, 0) AS BIGINT) AS n_a, CAST(coalesce(n_b, 0) AS BIGINT) AS n_b,
       CAST(n AS BIGINT) AS n, CAST(total_a AS BIGINT) AS total_a, CAST(total_b AS BIGINT) AS total_b, delta, phi
FROM fin LEFT JOIN counts USING (cluster_id), totals
