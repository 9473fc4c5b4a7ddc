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
SELECT hearing_id, e164, CAST(start_at AS DATE) - 7 AS as_of, party_id, min(phone_id) AS phone_id,
    count(*) AS entry_count
FROM addressed JOIN dialable USING (party_id)
WHERE upper(trim(phone_type, ' ')) IN ('CELL', 'MOBILE', 'CELL PHONE')
GROUP BY ALL
