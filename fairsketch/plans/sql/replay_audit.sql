SELECT seq, min(batch_id) AS batch_id, CAST(count(*) AS BIGINT) AS copies
FROM stream_lines GROUP BY seq HAVING count(*) > 1
