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
),
sizes AS (
    SELECT as_of, count(*) AS paired_rows,
        count(DISTINCT (
            case_id, case_party_id, case_number, hearing_type, start_at, court_room, phone_type, phone_number
        )) AS reminder_rows
    FROM pairs
    GROUP BY ALL
)
SELECT as_of, hearings_due, coalesce(paired_rows, 0) AS paired_rows, coalesce(reminder_rows, 0) AS reminder_rows
FROM (SELECT CAST(start_at AS DATE) - 7 AS as_of, count(*) AS hearings_due FROM hearings GROUP BY ALL)
LEFT JOIN sizes USING (as_of)
