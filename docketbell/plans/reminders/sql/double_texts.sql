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
dialable AS (
    SELECT *, '+1' || right(digits, 10) AS e164, phone_type IN ('CELL', 'MOBILE') AS listed
    FROM (
        SELECT *, regexp_replace(regexp_extract(phone_number, '^[^A-Za-z]*'), '[^0-9]', '', 'g') AS digits FROM phones
    )
    WHERE regexp_full_match(digits, '1?[2-9][0-9]{9}')
)
SELECT case_id, hearing_type, start_at, court_room, e164,
    count(DISTINCT (phone_type, phone_number)) AS text_count, count(DISTINCT phone_number) AS format_count
FROM pairs JOIN (SELECT phone_id, e164 FROM dialable) USING (phone_id)
GROUP BY ALL
HAVING text_count > 1
