hp AS (
    SELECT DISTINCT spec_id, role, row_id, a, b, prime, width FROM hash_params
), hashed AS (
    SELECT f.item, f.freq, c.spec_id, c.row_id, c.width,
           CAST(((c.a * (((f.item % c.prime) + c.prime) % c.prime) + c.b) % c.prime) % c.width AS INTEGER) AS cm_bucket,
           CAST(((k.a * (((f.item % k.prime) + k.prime) % k.prime) + k.b) % k.prime) % k.width AS INTEGER) AS cs_bucket,
           CASE WHEN ((s.a * (((f.item % s.prime) + s.prime) % s.prime) + s.b) % s.prime) % 2 = 0 THEN 1 ELSE -1 END AS cs_sign
    FROM freqs f
    JOIN hp c ON c.role = 'cm'
    JOIN hp k ON k.role = 'cs_bucket' AND k.spec_id = c.spec_id AND k.row_id = c.row_id
    JOIN hp s ON s.role = 'cs_sign' AND s.spec_id = c.spec_id AND s.row_id = c.row_id
), cm_cells AS (
    SELECT spec_id, row_id, cm_bucket AS bucket, CAST(sum(freq) AS BIGINT) AS value FROM hashed GROUP BY ALL
), cs_cells AS (
    SELECT spec_id, row_id, cs_bucket AS bucket, CAST(sum(cs_sign * freq) AS BIGINT) AS value FROM hashed GROUP BY ALL
), depth AS (
    SELECT spec_id, count(*) AS d FROM hp WHERE role = 'cm' GROUP BY spec_id
), est AS (
    SELECT h.spec_id, h.item, h.freq,
           min(coalesce(m.value, 0)) AS cm_estimate,
           list_sort(list(h.cs_sign * coalesce(s.value, 0)))[CAST(any_value(dp.d) // 2 AS INTEGER) + 1] AS cs_estimate
    FROM hashed h
    LEFT JOIN cm_cells m ON m.spec_id = h.spec_id AND m.row_id = h.row_id AND m.bucket = h.cm_bucket
    LEFT JOIN cs_cells s ON s.spec_id = h.spec_id AND s.row_id = h.row_id AND s.bucket = h.cs_bucket
    JOIN depth dp ON dp.spec_id = h.spec_id
    GROUP BY h.spec_id, h.item, h.freq
)
