SELECT session_id, hearing_id, case_id, hearing_type_id, start_at, room_code, judge_name
FROM hearings JOIN sessions USING (session_id)
