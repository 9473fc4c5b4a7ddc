WITH outcomes AS (
    SELECT e164, message_id, min(occurred_at) FILTER (event_kind = 'delivered') AS delivered_at,
        min(occurred_at) FILTER (event_kind = 'failed') AS failed_at
    FROM message_events
    GROUP BY ALL
)
SELECT e164, last_delivered_at, count(*) AS failure_count, max(failed_at) AS last_failed_at
FROM (SELECT *, max(delivered_at) OVER (PARTITION BY e164) AS last_delivered_at FROM outcomes)
WHERE delivered_at IS NULL AND failed_at > coalesce(last_delivered_at, '-infinity')
GROUP BY ALL
HAVING failure_count >= 2
