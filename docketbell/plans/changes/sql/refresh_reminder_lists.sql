WITH usable AS (
    SELECT DISTINCT *
    FROM hearing_changes
    WHERE change_kind = 'delete' OR change_kind IN ('insert', 'update')
        AND case_id IS NOT NULL AND session_id IS NOT NULL AND hearing_type_id IS NOT NULL AND start_at IS NOT NULL
),
winners AS (
    FROM usable QUALIFY row_number() OVER (PARTITION BY hearing_id ORDER BY changed_at DESC, change_id DESC) = 1
),
merged AS (
    SELECT hearing_id, case_id, session_id, hearing_type_id, start_at, change_id AS last_change_id
    FROM winners WHERE change_kind <> 'delete'
    UNION ALL
    SELECT *, NULL FROM hearings ANTI JOIN winners USING (hearing_id)
),
pairs AS (
    SELECT *, description AS court_room, CAST(start_at AS DATE) - 7 AS as_of
    FROM (SELECT *, 'removed' AS side FROM hearings UNION ALL BY NAME SELECT *, 'added' AS side FROM merged)
    JOIN sessions USING (session_id)
    JOIN hearing_types USING (hearing_type_id)
    JOIN cases USING (case_id)
    JOIN case_parties USING (case_id)
    JOIN phones USING (party_id)
    LEFT JOIN lookups ON lookup_type = 'CourtRoom' AND lookup_code = room_code
    WHERE party_id = first_defendant_id AND phone_type IN ('CELL', 'MOBILE')
)
SELECT min(side) AS difference,
    as_of, case_id, case_party_id, case_number, hearing_type, start_at, court_room, phone_type, phone_number
FROM pairs
GROUP BY ALL
HAVING count(DISTINCT side) = 1
