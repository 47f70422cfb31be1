WITH deliveries AS (
    SELECT DISTINCT seq, batch_id, source, arrived_at, emitted_at FROM stream_lines
), delays AS (
    SELECT source, batch_id // 3600 AS hour, (epoch_us(arrived_at) - epoch_us(emitted_at)) / 1000000.0 AS delay
    FROM deliveries
)
SELECT source, hour, CAST(count(*) AS BIGINT) AS n_lines, CAST(count(delay) AS BIGINT) AS n_timed,
       CAST(count_if(delay > 60.0) AS BIGINT) AS n_late, avg(delay) AS avg_delay_s, max(delay) AS max_delay_s
FROM delays GROUP BY source, hour
