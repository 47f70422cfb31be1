WITH {{items}}, hp AS (
    SELECT DISTINCT spec_id, role, row_id, a, b, prime, width FROM hash_params WHERE spec_id = 'd5_w64'
), hashed AS (
    SELECT p.batch_id // 3600 AS hour, k.row_id,
           CAST(((k.a * (((p.item % k.prime) + k.prime) % k.prime) + k.b) % k.prime) % k.width AS INTEGER) AS bucket,
           CASE WHEN ((s.a * (((p.item % s.prime) + s.prime) % s.prime) + s.b) % s.prime) % 2 = 0 THEN 1 ELSE -1 END AS sign
    FROM parsed p
    JOIN hp k ON k.role = 'cs_bucket'
    JOIN hp s ON s.role = 'cs_sign' AND s.row_id = k.row_id
)
SELECT hour, row_id, bucket, CAST(sum(sign) AS BIGINT) AS value
FROM hashed GROUP BY ALL HAVING sum(sign) <> 0
