WITH dialable AS (
    SELECT *, '+1' || right(digits, 10) AS e164, phone_type IN ('CELL', 'MOBILE') AS listed
    FROM (
        SELECT *, regexp_replace(regexp_extract(phone_number, '^[^A-Za-z]*'), '[^0-9]', '', 'g') AS digits FROM phones
    )
    WHERE regexp_full_match(digits, '1?[2-9][0-9]{9}')
),
explained AS (
    SELECT hearing_id, case_id, CAST(start_at AS DATE) - 7 AS as_of, CASE
        WHEN first_defendant_id IS NULL THEN 'no_case'
        WHEN session_id NOT IN (SELECT session_id FROM sessions) THEN 'no_session'
        WHEN hearing_type_id NOT IN (SELECT hearing_type_id FROM hearing_types) THEN 'no_type'
        WHEN NOT EXISTS (FROM case_parties l WHERE l.case_id = cases.case_id AND l.party_id = first_defendant_id)
            THEN 'no_defendant_link'
        WHEN first_defendant_id NOT IN (SELECT party_id FROM phones) THEN 'no_phone'
        WHEN first_defendant_id NOT IN (SELECT party_id FROM phones WHERE phone_type IN ('CELL', 'MOBILE'))
            THEN 'no_mobile_type'
        WHEN first_defendant_id NOT IN (SELECT party_id FROM dialable WHERE listed) THEN 'not_dialable'
    END AS reason
    FROM hearings LEFT JOIN cases USING (case_id)
)
SELECT * FROM explained WHERE reason IS NOT NULL
