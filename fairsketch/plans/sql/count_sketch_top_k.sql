WITH {{items}}, {{sketch}}, e AS (
    SELECT item, cs_estimate FROM est WHERE spec_id = 'd5_w64'
), cut AS (
    SELECT min(cs_estimate) AS c FROM (SELECT cs_estimate FROM e ORDER BY cs_estimate DESC LIMIT 10)
)
SELECT item, cs_estimate FROM e, cut WHERE cs_estimate >= c
