WITH {{items}}, cut AS (
    SELECT min(freq) AS c FROM (SELECT freq FROM freqs ORDER BY freq DESC LIMIT 10)
)
SELECT item, freq FROM freqs, cut WHERE freq >= c
