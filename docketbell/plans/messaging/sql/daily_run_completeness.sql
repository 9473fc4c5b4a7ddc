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
queued AS (
    SELECT *, CAST(timezone('America/New_York', occurred_at) AS DATE) AS day
    FROM message_events
    WHERE event_kind = 'queued'
),
owed AS (
    SELECT DISTINCT hearing_id, e164, CAST(start_at AS DATE) - 7 AS as_of
    FROM addressed JOIN dialable USING (party_id)
    WHERE listed
)
SELECT as_of, count(*) AS owed_count, count(*) FILTER (was_queued) AS queued_count, queued_count = 0 AS run_missed
FROM (SELECT *, EXISTS (FROM queued q WHERE q.hearing_id = o.hearing_id AND q.e164 = o.e164) AS was_queued FROM owed o)
WHERE as_of BETWEEN (SELECT min(day) FROM queued) AND (SELECT max(day) FROM queued)
GROUP BY as_of
