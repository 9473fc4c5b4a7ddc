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
SELECT DISTINCT hearing_id, e164, case_id, start_at,
    CAST(DATE '2024-03-05' + 7 - CAST(start_at AS DATE) AS INTEGER) AS days_overdue
FROM addressed JOIN dialable USING (party_id)
ANTI JOIN (FROM message_events WHERE event_kind = 'queued') USING (hearing_id, e164)
WHERE listed AND days_overdue BETWEEN 0 AND 6
