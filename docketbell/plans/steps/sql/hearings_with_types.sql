SELECT hearing_type_id, hearing_id, case_id, session_id, start_at, type_code, hearing_type
FROM hearings JOIN hearing_types USING (hearing_type_id)
