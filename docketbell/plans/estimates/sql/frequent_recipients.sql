WITH addressed AS (
    SELECT hearings.*, case_number, party_id
    FROM hearings JOIN cases USING (case_id) JOIN case_parties USING (case_id)
    WHERE party_id = first_defendant_id
),
texts AS (
    FROM addressed JOIN phones USING (party_id) WHERE phone_type IN ('CELL', 'MOBILE')
)
SELECT phone_number, count(*) AS estimated_count
FROM texts
GROUP BY ALL
HAVING count(*) * 500 >= (SELECT count(*) FROM texts)
