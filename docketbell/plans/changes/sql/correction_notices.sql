WITH usable AS (
    SELECT DISTINCT *
    FROM hearing_changes
    WHERE change_kind = 'delete' OR change_kind IN ('insert', 'update')
        AND case_id IS NOT NULL AND session_id IS NOT NULL AND hearing_type_id IS NOT NULL AND start_at IS NOT NULL
),
winners AS (
    FROM usable QUALIFY row_number() OVER (PARTITION BY hearing_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT DISTINCT hearing_id, e164,
    CASE
        WHEN change_kind = 'delete' THEN 'cancelled'
        WHEN w.start_at <> h.start_at THEN 'rescheduled'
        WHEN w.session_id <> h.session_id THEN 'moved'
    END AS notice,
    h.start_at AS old_start_at,
    CASE WHEN change_kind <> 'delete' THEN w.start_at END AS new_start_at,
    CASE WHEN change_kind <> 'delete' THEN w.session_id END AS new_session_id
FROM hearings h JOIN winners w USING (hearing_id) JOIN message_events USING (hearing_id)
WHERE event_kind = 'queued' AND occurred_at < changed_at AND notice IS NOT NULL
