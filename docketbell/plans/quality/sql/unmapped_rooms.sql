WITH known AS (
    SELECT lookup_code AS code FROM lookups WHERE lookup_type = 'CourtRoom'
)
SELECT room_code, count(DISTINCT session_id) AS session_count, count(hearing_id) AS hearing_count,
    min(start_at) AS first_start_at, max(start_at) AS last_start_at,
    (SELECT min(code) FROM known WHERE upper(trim(code, ' ')) = upper(trim(room_code, ' '))) AS suggested_code
FROM sessions LEFT JOIN hearings USING (session_id)
WHERE room_code NOT IN (FROM known)
GROUP BY room_code
