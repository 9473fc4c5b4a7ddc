WITH messages AS (
    SELECT CAST(timezone('America/New_York', min(occurred_at)) AS DATE) AS send_date,
        (epoch_us(min(occurred_at) FILTER (event_kind = 'delivered')) - epoch_us(min(occurred_at))) / 1e6 AS delay,
        bool_or(event_kind = 'failed') AS failed
    FROM message_events
    WHERE event_kind IN ('queued', 'sent', 'delivered', 'failed')
    GROUP BY message_id
)
SELECT send_date, count(*) AS message_count, count(delay) AS delivered_count,
    count(*) FILTER (delay IS NULL AND failed) AS failed_count,
    count(*) FILTER (delay IS NULL AND NOT failed) AS open_count,
    quantile_disc(delay, 0.5) AS median_seconds, quantile_disc(delay, 0.95) AS p95_seconds
FROM messages
GROUP BY ALL
