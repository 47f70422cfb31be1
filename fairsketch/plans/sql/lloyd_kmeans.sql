WITH RECURSIVE params AS (SELECT 5 AS rounds), run_sets AS (SELECT 8 AS k, 'k8' AS center_set, 1000000 AS max_id), {{lloyd}}
SELECT cluster_id, center FROM it WHERE round = 5
