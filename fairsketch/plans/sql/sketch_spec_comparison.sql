WITH {{items}}, {{sketch}}, cut AS (
    SELECT min(freq) AS c FROM (SELECT freq FROM freqs ORDER BY freq DESC LIMIT 10)
), meta AS (
    SELECT spec_id, CAST(count(*) AS INTEGER) AS depth, CAST(any_value(width) AS INTEGER) AS width, any_value(prime) AS prime
    FROM hp WHERE role = 'cm' GROUP BY spec_id
)
SELECT e.spec_id, m.depth, m.width, m.prime, CAST(count(*) AS BIGINT) AS n_heavy,
       avg(abs(cm_estimate - freq) / freq) AS cm_error,
       avg(abs(cs_estimate - freq) / freq) AS cs_error
FROM est e JOIN meta m USING (spec_id), cut WHERE freq >= c
GROUP BY e.spec_id, m.depth, m.width, m.prime
