WITH usable AS (
    SELECT DISTINCT *
    FROM (FROM hearing_changes WHERE received_at <= TIMESTAMPTZ '2024-03-12 00:00:00+00')
    WHERE change_kind = 'delete' OR change_kind IN ('insert', 'update')
        AND case_id IS NOT NULL AND session_id IS NOT NULL AND hearing_type_id IS NOT NULL AND start_at IS NOT NULL
),
winners AS (
    FROM usable QUALIFY row_number() OVER (PARTITION BY hearing_id ORDER BY changed_at DESC, change_id DESC) = 1
),
merged AS (
    SELECT hearing_id, case_id, session_id, hearing_type_id, start_at, change_id AS last_change_id
    FROM winners WHERE change_kind <> 'delete'
    UNION ALL
    SELECT *, NULL FROM hearings ANTI JOIN winners USING (hearing_id)
)
SELECT * FROM merged
