WITH pairs AS (
    SELECT *, description AS court_room, CAST(start_at AS DATE) - 7 AS as_of
    FROM hearings
    JOIN sessions USING (session_id)
    JOIN hearing_types USING (hearing_type_id)
    JOIN cases USING (case_id)
    JOIN case_parties USING (case_id)
    JOIN phones USING (party_id)
    LEFT JOIN lookups ON lookup_type = 'CourtRoom' AND lookup_code = room_code
    WHERE party_id = first_defendant_id AND phone_type IN ('CELL', 'MOBILE')
)
SELECT DISTINCT as_of,
    case_id, case_party_id, case_number, hearing_type, start_at, court_room, phone_type, phone_number
FROM pairs
