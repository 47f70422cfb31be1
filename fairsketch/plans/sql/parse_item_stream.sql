WITH trimmed AS (
    SELECT seq, batch_id, arrived_at, regexp_replace(value, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS v
    FROM stream_lines
)
SELECT DISTINCT seq, batch_id, arrived_at, TRY_CAST(v AS BIGINT) AS item
FROM trimmed
WHERE regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL
