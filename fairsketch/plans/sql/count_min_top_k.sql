WITH {{items}}, {{sketch}}, e AS (
    SELECT item, cm_estimate FROM est WHERE spec_id = 'd5_w64'
), cut AS (
    SELECT min(cm_estimate) AS c FROM (SELECT cm_estimate FROM e ORDER BY cm_estimate DESC LIMIT 10)
)
SELECT item, cm_estimate FROM e, cut WHERE cm_estimate >= c
