SELECT hearing_id, case_id, start_at, min(hearing_id) OVER alike AS kept_hearing_id, count(*) OVER alike AS group_size
FROM hearings JOIN sessions USING (session_id) JOIN hearing_types USING (hearing_type_id)
LEFT JOIN lookups ON lookup_type = 'CourtRoom' AND lookup_code = room_code
WINDOW alike AS (PARTITION BY case_id, start_at, hearing_type, description)
QUALIFY hearing_id <> kept_hearing_id
