WITH {{items}}, {{sketch}}, cut AS (
    SELECT min(freq) AS c FROM (SELECT freq FROM freqs ORDER BY freq DESC LIMIT 10)
)
SELECT item, freq, cm_estimate, cs_estimate FROM est, cut WHERE spec_id = 'd5_w64' AND freq >= c
