WITH dialable AS (
    SELECT *, '+1' || right(digits, 10) AS e164, phone_type IN ('CELL', 'MOBILE') AS listed
    FROM (
        SELECT *, regexp_replace(regexp_extract(phone_number, '^[^A-Za-z]*'), '[^0-9]', '', 'g') AS digits FROM phones
    )
    WHERE regexp_full_match(digits, '1?[2-9][0-9]{9}')
),
addressed AS (
    SELECT hearings.*, case_number, party_id
    FROM hearings JOIN cases USING (case_id) JOIN case_parties USING (case_id)
    WHERE party_id = first_defendant_id
)
SELECT phone_type, count(DISTINCT phone_id) AS entry_count, count(DISTINCT party_id) AS party_count,
    count(DISTINCT hearing_id) AS hearing_count,
    count(DISTINCT hearing_id) FILTER (party_id NOT IN (SELECT party_id FROM dialable WHERE listed)) AS gained_hearings
FROM dialable LEFT JOIN addressed USING (party_id)
WHERE NOT listed
GROUP BY phone_type
