WITH {{items}}, {{sketch}}
SELECT row_id, bucket, value FROM cs_cells WHERE spec_id = 'd5_w64' AND value <> 0
