WITH log AS (
    SELECT DISTINCT * FROM message_events
)
SELECT r.event_id, r.e164, q.message_id AS reminder_message_id, q.hearing_id,
    (epoch_us(r.occurred_at) - epoch_us(q.occurred_at)) // 1000000 AS wait_seconds
FROM log r
LEFT JOIN log q ON q.event_kind = 'queued' AND q.e164 = r.e164
    AND q.occurred_at BETWEEN r.occurred_at - INTERVAL 168 HOUR AND r.occurred_at
WHERE r.event_kind = 'reply'
QUALIFY row_number() OVER (PARTITION BY r.event_id ORDER BY q.occurred_at DESC, q.event_id DESC) = 1
