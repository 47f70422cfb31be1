WITH {{items}}, hp AS (
    SELECT DISTINCT spec_id, role, row_id, a, b, prime, width FROM hash_params WHERE spec_id = 'd5_w64' AND role = 'cm'
)
SELECT p.batch_id // 3600 AS hour, h.row_id,
       CAST(((h.a * (((p.item % h.prime) + h.prime) % h.prime) + h.b) % h.prime) % h.width AS INTEGER) AS bucket,
       CAST(count(*) AS BIGINT) AS value
FROM parsed p, hp h GROUP BY ALL
