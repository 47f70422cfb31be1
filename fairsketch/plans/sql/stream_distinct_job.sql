WITH {{items}}, {{admitted}}
SELECT CAST(count(*) AS BIGINT) AS n_items, CAST(count(DISTINCT item) AS BIGINT) AS n_distinct,
       max(item) AS largest_item, CAST(count(DISTINCT batch_id) AS BIGINT) AS n_batches
FROM admitted
