starts AS (
    SELECT s.k, c.cluster_id, c.center
    FROM (SELECT DISTINCT center_set, cluster_id, center FROM start_centers) c
    JOIN run_sets s ON s.center_set = c.center_set AND c.cluster_id < s.max_id
), it AS (
    SELECT 0 AS round, k, cluster_id, center FROM starts
    UNION ALL
    SELECT round + 1, k, cluster_id,
           CASE WHEN count_if(rn = 1) > 0
                THEN [avg(point[1]) FILTER (WHERE rn = 1), avg(point[2]) FILTER (WHERE rn = 1)]
                ELSE any_value(center) END
    FROM (
        SELECT it.round, it.k, it.cluster_id, it.center, p.point,
               row_number() OVER (
                   PARTITION BY it.k, p.point_id
                   ORDER BY (p.point[1] - it.center[1]) * (p.point[1] - it.center[1])
                          + (p.point[2] - it.center[2]) * (p.point[2] - it.center[2]), it.cluster_id
               ) AS rn
        FROM it, trip_points p
        WHERE it.round < (SELECT rounds FROM params)
    )
    GROUP BY round, k, cluster_id
), final_pairs AS (
    SELECT it.round, it.k, p.point_id, p.grp, it.cluster_id,
           (p.point[1] - it.center[1]) * (p.point[1] - it.center[1])
         + (p.point[2] - it.center[2]) * (p.point[2] - it.center[2]) AS sq
    FROM it, trip_points p
), final_assigned AS (
    SELECT round, k, point_id, any_value(grp) AS grp, arg_min(cluster_id, (sq, cluster_id)) AS cluster_id, min(sq) AS sq_dist
    FROM final_pairs GROUP BY round, k, point_id
), objectives AS (
    SELECT round, k, avg(sq_dist) AS delta,
           coalesce(avg(sq_dist) FILTER (WHERE grp = 'A'), 0.0) AS cost_a,
           coalesce(avg(sq_dist) FILTER (WHERE grp = 'B'), 0.0) AS cost_b
    FROM final_assigned GROUP BY round, k
)
