sizes AS (
    SELECT batch_id, count(*) AS size FROM parsed GROUP BY batch_id
), ran AS (
    SELECT batch_id, size, coalesce(sum(size) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
    FROM sizes
), admitted AS (
    SELECT p.* FROM parsed p JOIN ran r USING (batch_id) WHERE r.before < 10000
)
