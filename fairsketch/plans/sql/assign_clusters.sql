WITH {{assigned}}
SELECT point_id, grp, cluster_id, sq_dist FROM assigned
