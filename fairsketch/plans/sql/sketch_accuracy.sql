WITH {{items}}, {{sketch}}, cut AS (
    SELECT min(freq) AS c FROM (SELECT freq FROM freqs ORDER BY freq DESC LIMIT 10)
)
SELECT CAST(count(*) AS BIGINT) AS n_heavy,
       avg(abs(cm_estimate - freq) / freq) AS cm_error,
       avg(abs(cs_estimate - freq) / freq) AS cs_error
FROM est, cut WHERE spec_id = 'd5_w64' AND freq >= c
