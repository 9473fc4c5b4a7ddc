WITH dialable AS (
    SELECT *, '+1' || right(digits, 10) AS e164, phone_type IN ('CELL', 'MOBILE') AS listed
    FROM (
        SELECT *, regexp_replace(regexp_extract(phone_number, '^[^A-Za-z]*'), '[^0-9]', '', 'g') AS digits FROM phones
    )
    WHERE regexp_full_match(digits, '1?[2-9][0-9]{9}')
),
workloads AS (
    SELECT room_code, party_id, count(*) AS hearing_count, min(start_at) AS next_start_at
    FROM hearings JOIN cases USING (case_id) JOIN sessions USING (session_id)
    JOIN parties ON party_id = first_defendant_id
    WHERE start_at >= DATE '2024-03-05' AND NOT (first_name = 'FNU' AND last_name = 'LNU')
        AND party_id NOT IN (SELECT party_id FROM dialable WHERE listed)
    GROUP BY ALL
)
SELECT room_code,
    CAST(row_number() OVER (PARTITION BY room_code ORDER BY hearing_count DESC, next_start_at, party_id) AS INTEGER)
        AS list_position,
    party_id, hearing_count, next_start_at
FROM workloads
QUALIFY list_position <= 10
