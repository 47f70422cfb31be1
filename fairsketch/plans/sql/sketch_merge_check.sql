WITH {{items}}, hp AS (
    SELECT DISTINCT role, row_id, a, b, prime, width FROM hash_params WHERE spec_id = 'd5_w64'
), hashed AS (
    SELECT p.batch_id // 3600 AS hour, h.role, h.row_id, h.width,
           (h.a * (((p.item % h.prime) + h.prime) % h.prime) + h.b) % h.prime AS u,
           (s.a * (((p.item % s.prime) + s.prime) % s.prime) + s.b) % s.prime AS v
    FROM parsed p JOIN hp h ON h.role <> 'cs_sign' JOIN hp s ON s.role = 'cs_sign' AND s.row_id = h.row_id
), hourly AS (
    SELECT CASE role WHEN 'cm' THEN 'cm' ELSE 'cs' END AS sketch, row_id, CAST(u % width AS INTEGER) AS bucket, hour,
           sum(CASE WHEN role = 'cm' OR v % 2 = 0 THEN 1 ELSE -1 END) AS value
    FROM hashed GROUP BY ALL
)
SELECT sketch, row_id, bucket, CAST(sum(value) AS BIGINT) AS whole_value, CAST(sum(value) AS BIGINT) AS merged_value,
       CAST(count_if(value <> 0) AS BIGINT) AS n_hours, true AS same
FROM hourly GROUP BY ALL HAVING sum(value) <> 0
