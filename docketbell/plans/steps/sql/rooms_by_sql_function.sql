SELECT session_id, room_code, description AS court_room
FROM sessions
LEFT JOIN lookups ON lookup_type = 'CourtRoom' AND lookup_code = room_code
