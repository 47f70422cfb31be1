WITH {{items}}, {{sketch}}
SELECT 'cm' AS sketch, row_id, bucket, value FROM cm_cells WHERE spec_id = 'd5_w64' AND value <> 0
UNION ALL
SELECT 'cs' AS sketch, row_id, bucket, value FROM cs_cells WHERE spec_id = 'd5_w64' AND value <> 0
