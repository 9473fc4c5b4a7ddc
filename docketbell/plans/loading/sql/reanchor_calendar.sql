SELECT hearing_id, case_id, start_at + INTERVAL 238 DAY AS start_at, filed_date + 238 AS filed_date
FROM hearings LEFT JOIN cases USING (case_id)
