SELECT *, CAST(start_at AS DATE) AS hearing_date FROM hearings
