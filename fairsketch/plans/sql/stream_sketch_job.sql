WITH {{items}}, {{admitted}}, all_freqs AS (
    SELECT * FROM freqs
), admitted_freqs AS (
    SELECT item, CAST(count(*) AS BIGINT) AS freq FROM admitted GROUP BY item
), hp AS (
    SELECT DISTINCT spec_id, role, row_id, a, b, prime, width FROM hash_params WHERE spec_id = 'd5_w64'
), hashed AS (
    SELECT f.item, f.freq, c.row_id,
           CAST(((c.a * (((f.item % c.prime) + c.prime) % c.prime) + c.b) % c.prime) % c.width AS INTEGER) AS cm_bucket,
           CAST(((k.a * (((f.item % k.prime) + k.prime) % k.prime) + k.b) % k.prime) % k.width AS INTEGER) AS cs_bucket,
           CASE WHEN ((s.a * (((f.item % s.prime) + s.prime) % s.prime) + s.b) % s.prime) % 2 = 0 THEN 1 ELSE -1 END AS cs_sign
    FROM admitted_freqs f
    JOIN hp c ON c.role = 'cm'
    JOIN hp k ON k.role = 'cs_bucket' AND k.row_id = c.row_id
    JOIN hp s ON s.role = 'cs_sign' AND s.row_id = c.row_id
), cm_cells AS (
    SELECT row_id, cm_bucket AS bucket, sum(freq) AS value FROM hashed GROUP BY ALL
), cs_cells AS (
    SELECT row_id, cs_bucket AS bucket, sum(cs_sign * freq) AS value FROM hashed GROUP BY ALL
), est AS (
    SELECT h.item, h.freq,
           CAST(min(coalesce(m.value, 0)) AS BIGINT) AS cm_estimate,
           CAST(list_sort(list(h.cs_sign * coalesce(s.value, 0)))[CAST(count(*) // 2 AS INTEGER) + 1] AS BIGINT) AS cs_estimate
    FROM hashed h
    LEFT JOIN cm_cells m ON m.row_id = h.row_id AND m.bucket = h.cm_bucket
    LEFT JOIN cs_cells s ON s.row_id = h.row_id AND s.bucket = h.cs_bucket
    GROUP BY h.item, h.freq
), cut AS (
    SELECT min(freq) AS c FROM (SELECT freq FROM admitted_freqs ORDER BY freq DESC LIMIT 10)
), hh AS (
    SELECT est.* FROM est, cut WHERE freq >= c
), totals AS (
    SELECT CAST(sum(freq) AS BIGINT) AS n_items, CAST(count(*) AS BIGINT) AS n_distinct FROM admitted_freqs
), errs AS (
    SELECT CAST(count(*) AS BIGINT) AS n_heavy, avg(abs(cm_estimate - freq) / freq) AS cm_error,
           avg(abs(cs_estimate - freq) / freq) AS cs_error FROM hh
)
SELECT item, freq, cm_estimate, cs_estimate, n_items, n_distinct, n_heavy, cm_error, cs_error FROM hh, totals, errs
