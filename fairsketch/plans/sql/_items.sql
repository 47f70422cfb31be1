trimmed AS (
    SELECT seq, batch_id, regexp_replace(value, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS v
    FROM stream_lines
), parsed AS (
    SELECT DISTINCT seq, batch_id, TRY_CAST(v AS BIGINT) AS item
    FROM trimmed
    WHERE regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL
), freqs AS (
    SELECT item, CAST(count(*) AS BIGINT) AS freq FROM parsed GROUP BY item
)
