WITH per_seq AS (
    SELECT batch_id, seq, count(*) AS copies,
           max(CASE WHEN regexp_full_match(regexp_replace(value, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[+-]?[0-9]+')
                     AND TRY_CAST(regexp_replace(value, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS BIGINT) IS NOT NULL
                    THEN 1 ELSE 0 END) AS valid
    FROM stream_lines GROUP BY batch_id, seq
)
SELECT batch_id,
       CAST(sum(copies) AS BIGINT) AS n_rows,
       CAST(sum(copies - 1) AS BIGINT) AS n_replayed,
       CAST(count_if(valid = 0) AS BIGINT) AS n_invalid,
       CAST(count_if(valid = 1) AS BIGINT) AS n_valid
FROM per_seq GROUP BY batch_id
