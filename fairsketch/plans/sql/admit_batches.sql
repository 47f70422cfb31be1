WITH {{items}}, sizes AS (
    SELECT batch_id, CAST(count(*) AS BIGINT) AS size FROM parsed GROUP BY batch_id
), ran AS (
    SELECT batch_id, size,
           CAST(coalesce(sum(size) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS before
    FROM sizes
)
SELECT batch_id, size, before, before < 10000 AS admitted FROM ran
