SELECT DISTINCT change_id, timezone('America/New_York', changed_at) AS court_time,
    CAST(court_time AS DATE) AS court_date, CAST(court_date + 7 AS TIMESTAMP) AS window_start,
    CAST(court_date + 8 AS TIMESTAMP) AS window_end, start_at < window_start AS short_notice
FROM hearing_changes
