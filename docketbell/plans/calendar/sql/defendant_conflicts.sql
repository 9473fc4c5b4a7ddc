WITH due AS (
    SELECT hearing_id, party_id, start_at, room_code
    FROM hearings JOIN cases USING (case_id) JOIN sessions USING (session_id)
    JOIN parties ON party_id = first_defendant_id
    WHERE NOT (first_name = 'FNU' AND last_name = 'LNU')
)
SELECT a.hearing_id, party_id, a.start_at, count(*) AS conflict_count, min(b.hearing_id) AS first_conflict_id
FROM due a JOIN due b USING (party_id)
WHERE a.room_code <> b.room_code AND abs(epoch_us(a.start_at) - epoch_us(b.start_at)) < 3600000000
GROUP BY ALL
