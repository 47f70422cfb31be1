WITH RECURSIVE params AS (SELECT 5 AS rounds),
run_sets AS (SELECT k, 'k16' AS center_set, k AS max_id FROM range(1, 17) t(k)), {{lloyd}}
SELECT CAST(k AS INTEGER) AS k, delta, cost_a, cost_b, greatest(cost_a, cost_b) AS phi FROM objectives WHERE round = 5
