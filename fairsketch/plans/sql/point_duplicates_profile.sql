WITH per_point AS (
    SELECT point, count(*) AS rows, count(DISTINCT grp) AS labels,
           bool_or(grp = 'A') AS has_a, bool_or(grp = 'B') AS has_b,
           count_if(grp <> 'A' AND grp <> 'B') AS other
    FROM trip_points GROUP BY point
)
SELECT CAST(sum(rows) AS BIGINT) AS n_rows, CAST(sum(labels) AS BIGINT) AS distinct_rows,
       CAST(count(*) AS BIGINT) AS distinct_points, CAST(count_if(has_a AND has_b) AS BIGINT) AS both_labels,
       CAST(sum(other) AS BIGINT) AS other_labels
FROM per_point
