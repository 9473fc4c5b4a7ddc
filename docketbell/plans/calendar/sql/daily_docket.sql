SELECT hearing_id, CAST(start_at AS DATE) AS hearing_date, room_code,
    row_number() OVER (PARTITION BY hearing_date, room_code ORDER BY start_at, case_number, hearing_id)
        AS docket_position,
    start_at, case_number, hearing_type, description AS court_room, judge_name
FROM hearings JOIN cases USING (case_id) JOIN sessions USING (session_id) JOIN hearing_types USING (hearing_type_id)
LEFT JOIN lookups ON lookup_type = 'CourtRoom' AND lookup_code = room_code
