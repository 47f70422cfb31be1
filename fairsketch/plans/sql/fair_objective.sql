WITH {{assigned}}, costs AS (
    SELECT coalesce(avg(sq_dist) FILTER (WHERE grp = 'A'), 0.0) AS cost_a,
           coalesce(avg(sq_dist) FILTER (WHERE grp = 'B'), 0.0) AS cost_b
    FROM assigned
)
SELECT cost_a, cost_b, greatest(cost_a, cost_b) AS phi FROM costs
