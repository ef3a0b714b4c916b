SELECT date_trunc('hour', sent) AS hour_start, count(*) AS n_messages,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS n_bytes,
       count(*) FILTER (status <> 'ok') AS n_invalid, n_invalid / n_messages AS error_rate,
       count(*) FILTER (delay > 60000000) AS n_late, max(delay) AS max_delay_us
FROM (
    SELECT *, coalesce(sent_at, arrived_at) AS sent, epoch_us(arrived_at) - epoch_us(sent) AS delay
    FROM decoded_messages
)
GROUP BY hour_start
