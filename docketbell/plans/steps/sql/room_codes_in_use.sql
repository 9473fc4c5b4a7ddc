SELECT lookup_code, description, count(session_id) AS session_count
FROM lookups LEFT JOIN sessions ON room_code = lookup_code
WHERE lookup_type = 'CourtRoom'
GROUP BY ALL
