WITH texts AS (
    SELECT message_id, min(hearing_id) FILTER (event_kind = 'queued') AS hearing_id, list(event_kind) AS kinds
    FROM message_events
    GROUP BY message_id
)
SELECT hearing_id, case_id, start_at, count(message_id) AS text_count,
    CASE
        WHEN text_count = 0 THEN 'never_queued'
        WHEN bool_and(list_contains(kinds, 'failed')) THEN 'all_failed'
        ELSE 'no_result'
    END AS reason
FROM hearings LEFT JOIN texts USING (hearing_id)
WHERE CAST(start_at AS DATE) - DATE '2024-03-05' BETWEEN 1 AND 3
GROUP BY hearing_id, case_id, start_at
HAVING count(*) FILTER (list_contains(kinds, 'delivered')) = 0
