SELECT message_id, min(occurred_at) FILTER (event_kind = 'sent') AS sent_at,
    min(occurred_at) FILTER (event_kind IN ('delivered', 'failed')) AS settled_at
FROM message_events
GROUP BY ALL
HAVING sent_at IS NOT NULL AND (settled_at IS NULL OR settled_at > sent_at + INTERVAL 60 MINUTE)
