WITH log AS (
    SELECT DISTINCT * FROM message_events
),
texts AS (
    SELECT *,
        occurred_at > lag(occurred_at) OVER (PARTITION BY e164 ORDER BY occurred_at) + INTERVAL 30 MINUTE AS after_pause
    FROM log
    WHERE event_kind IN ('sent', 'reply')
)
SELECT e164, min(occurred_at) AS started_at, max(occurred_at) AS ended_at,
    count(*) FILTER (event_kind = 'sent') AS sent_count, count(*) FILTER (event_kind = 'reply') AS reply_count
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY e164 ORDER BY occurred_at) AS conversation FROM texts)
GROUP BY e164, conversation
