WITH {{items}}
SELECT item, CAST(count(*) AS BIGINT) AS freq, max(batch_id) AS last_batch FROM parsed GROUP BY item
