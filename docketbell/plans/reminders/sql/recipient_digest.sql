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
SELECT CAST(start_at AS DATE) AS hearing_date, e164, count(DISTINCT hearing_id) AS hearing_count,
    count(DISTINCT party_id) AS party_count, min(start_at) AS first_start_at,
    list_sort(list(DISTINCT case_number)) AS case_numbers
FROM addressed JOIN dialable USING (party_id)
WHERE listed
GROUP BY ALL
