SELECT hearing_id, CAST(start_at AS DATE) AS hearing_date, hearing_date - 7 AS as_of FROM hearings
