SELECT hearing_id, start_at, CAST(CAST(start_at AS DATE) AS TIMESTAMP) AS window_start,
    window_start + INTERVAL 1 DAY AS window_end
FROM hearings
