stripped AS (
    SELECT line_id, file_name, line_no,
           regexp_replace(line, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS s
    FROM point_lines
), split_lines AS (
    SELECT *, string_split(s, ',') AS f FROM stripped
), classified AS (
    SELECT *,
        CASE
            WHEN s = '' THEN 'blank'
            WHEN len(f) <> 3 THEN 'field_count'
            WHEN NOT (regexp_full_match(regexp_replace(f[1], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                      AND isfinite(TRY_CAST(regexp_replace(f[1], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE)))
              OR NOT (regexp_full_match(regexp_replace(f[2], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                      AND isfinite(TRY_CAST(regexp_replace(f[2], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE)))
                THEN 'bad_number'
            ELSE 'valid'
        END AS outcome
    FROM split_lines
), valid_points AS (
    SELECT line_id, file_name, line_no,
           [CAST(regexp_replace(f[1], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE),
            CAST(regexp_replace(f[2], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE)] AS point,
           f[3] AS grp
    FROM classified WHERE outcome = 'valid'
)
