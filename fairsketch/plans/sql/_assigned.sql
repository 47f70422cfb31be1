centers AS (
    SELECT DISTINCT cluster_id, center FROM start_centers WHERE center_set = 'k8'
), pairs AS (
    SELECT p.point_id, p.zone_id, p.grp, p.point, c.cluster_id,
           (p.point[1] - c.center[1]) * (p.point[1] - c.center[1])
         + (p.point[2] - c.center[2]) * (p.point[2] - c.center[2]) AS sq
    FROM trip_points p, centers c
), assigned AS (
    SELECT point_id, any_value(zone_id) AS zone_id, any_value(grp) AS grp, any_value(point) AS point,
           arg_min(cluster_id, (sq, cluster_id)) AS cluster_id, min(sq) AS sq_dist
    FROM pairs GROUP BY point_id
)
