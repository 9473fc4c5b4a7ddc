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
),
register AS (
    SELECT e164, last(upper(trim(reply_text, ' ')) ORDER BY occurred_at, event_id) = 'STOP' AS opted_out,
        max(occurred_at) AS decided_at, count(DISTINCT event_id) AS command_count
    FROM message_events
    WHERE event_kind = 'reply' AND upper(trim(reply_text, ' ')) IN ('STOP', 'START')
    GROUP BY e164
)
SELECT DISTINCT case_id, start_at, e164, DATE '2024-03-05' AS as_of,
    sha256(concat_ws('|', case_id, start_at, e164)) AS message_key,
    'Court reminder: case ' || trim(case_number, ' ') || strftime(start_at, ' has a hearing on %Y-%m-%d at %H:%M.')
        || ' Reply YES to confirm or STOP to end these texts.' AS message_text
FROM addressed JOIN dialable USING (party_id)
WHERE listed AND CAST(start_at AS DATE) = as_of + 7 AND e164 NOT IN (SELECT e164 FROM register WHERE opted_out)
