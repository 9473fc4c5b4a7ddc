WITH log AS (
    SELECT DISTINCT * FROM message_events
),
commands AS (
    SELECT *, upper(trim(reply_text, ' ')) AS word FROM log WHERE event_kind = 'reply' AND word IN ('STOP', 'START')
)
SELECT q.event_id, q.message_id, e164, q.hearing_id, q.occurred_at AS queued_at, max(c.occurred_at) AS opted_out_at
FROM log q JOIN commands c USING (e164)
WHERE q.event_kind = 'queued' AND c.occurred_at < q.occurred_at
GROUP BY ALL
HAVING last(word ORDER BY c.occurred_at, c.event_id) = 'STOP'
