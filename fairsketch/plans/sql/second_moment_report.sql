WITH {{items}}, {{sketch}}, per_row AS (
    SELECT spec_id, row_id, sum(value * value) AS moment FROM cs_cells GROUP BY ALL
), filled AS (
    SELECT hp.spec_id, coalesce(moment, 0) AS moment FROM hp LEFT JOIN per_row USING (spec_id, row_id) WHERE role = 'cm'
), medians AS (
    SELECT spec_id, CAST(list_sort(list(moment))[CAST(count(*) // 2 AS INTEGER) + 1] AS BIGINT) AS estimate
    FROM filled GROUP BY spec_id
), exact AS (
    SELECT CAST(coalesce(sum(freq * freq), 0) AS BIGINT) AS f2 FROM freqs
)
SELECT spec_id, f2, estimate, CASE WHEN f2 > 0 THEN abs(estimate - f2) / f2 END AS rel_error FROM medians, exact
