WITH dialable AS (
    SELECT *, '+1' || right(digits, 10) AS e164, phone_type IN ('CELL', 'MOBILE') AS listed
    FROM (
        SELECT *, regexp_replace(regexp_extract(phone_number, '^[^A-Za-z]*'), '[^0-9]', '', 'g') AS digits FROM phones
    )
    WHERE regexp_full_match(digits, '1?[2-9][0-9]{9}')
),
reached AS (
    SELECT CAST(date_trunc('month', start_at) AS DATE) AS hearing_month, hearing_type, case_type,
        l.party_id IN (SELECT party_id FROM phones) AS has_phone,
        l.party_id IN (SELECT party_id FROM phones WHERE phone_type IN ('CELL', 'MOBILE')) AS has_mobile,
        l.party_id IN (SELECT party_id FROM dialable WHERE listed) AS has_dialable
    FROM hearings JOIN cases USING (case_id) JOIN hearing_types USING (hearing_type_id)
    LEFT JOIN case_parties l ON l.case_id = cases.case_id AND l.party_id = first_defendant_id
)
SELECT hearing_month, hearing_type, case_type, count(*) AS hearing_count,
    count(*) FILTER (has_phone) AS with_phone, count(*) FILTER (has_mobile) AS with_mobile,
    count(*) FILTER (has_dialable) AS with_dialable
FROM reached
GROUP BY CUBE (hearing_month, hearing_type, case_type)
