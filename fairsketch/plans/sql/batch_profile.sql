WITH {{items}}
SELECT batch_id, CAST(count(*) AS BIGINT) AS n_items, CAST(count(DISTINCT item) AS BIGINT) AS n_distinct
FROM parsed GROUP BY batch_id
