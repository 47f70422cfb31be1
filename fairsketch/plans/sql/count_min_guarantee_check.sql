WITH {{items}}, {{sketch}}, total AS (
    SELECT sum(freq) AS n FROM freqs
), w AS (
    SELECT spec_id, any_value(width) AS width FROM hp GROUP BY spec_id
)
SELECT e.spec_id,
       CAST(count(*) AS BIGINT) AS n_distinct,
       CAST(max(cm_estimate - freq) AS BIGINT) AS max_over,
       CAST(count_if(cm_estimate - freq <= 2.718281828459045 * total.n / w.width) AS BIGINT) AS within,
       count_if(cm_estimate - freq <= 2.718281828459045 * total.n / w.width) / count(*) AS share_within
FROM est e JOIN w USING (spec_id), total GROUP BY e.spec_id
