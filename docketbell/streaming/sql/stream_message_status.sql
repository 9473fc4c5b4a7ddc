SELECT message_id,
    last(event_kind ORDER BY list_position(['queued', 'sent', 'failed', 'delivered'], event_kind)) AS message_status,
    min(hearing_id) FILTER (event_kind = 'queued') AS hearing_id,
    CASE WHEN message_status = 'failed'
        THEN last(error_code ORDER BY occurred_at, event_id) FILTER (event_kind = 'failed')
    END AS error_code,
    min(occurred_at) AS first_event_at, max(occurred_at) AS last_event_at, count(DISTINCT event_id) AS event_count
FROM message_events
WHERE event_kind IN ('queued', 'sent', 'failed', 'delivered')
GROUP BY message_id
