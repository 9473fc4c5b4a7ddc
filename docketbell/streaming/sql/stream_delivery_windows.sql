WITH log AS (
    SELECT DISTINCT * FROM message_events
)
SELECT to_timestamp(floor(epoch(occurred_at) / 3600) * 3600) AS window_start, event_kind,
    count(*) FILTER (received_at <= occurred_at + INTERVAL 60 MINUTE) AS timely_count,
    count(*) FILTER (received_at > occurred_at + INTERVAL 60 MINUTE) AS late_count
FROM log
GROUP BY ALL
