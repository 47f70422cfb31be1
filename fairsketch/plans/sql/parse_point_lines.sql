WITH {{points}}
SELECT line_id, file_name, line_no, point, grp FROM valid_points
