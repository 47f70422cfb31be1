SELECT CAST(count(*) AS BIGINT) AS n, CAST(count_if(grp = 'A') AS BIGINT) AS n_a, CAST(count_if(grp = 'B') AS BIGINT) AS n_b
FROM trip_points
