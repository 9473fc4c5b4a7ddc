WITH register AS (
    SELECT e164, last(upper(trim(reply_text, ' ')) ORDER BY occurred_at, event_id) = 'STOP' AS opted_out,
        max(occurred_at) AS decided_at, count(DISTINCT event_id) AS command_count
    FROM message_events
    WHERE event_kind = 'reply' AND upper(trim(reply_text, ' ')) IN ('STOP', 'START')
    GROUP BY e164
)
SELECT * FROM register
