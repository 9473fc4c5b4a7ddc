SELECT hearing_id, case_id, row_number() OVER timeline AS sequence_number,
    lag(hearing_id) OVER timeline AS previous_hearing_id, lag(hearing_type_id) OVER timeline AS previous_type_id,
    CAST(CAST(start_at AS DATE) - CAST(lag(start_at) OVER timeline AS DATE) AS INTEGER) AS gap_days,
    coalesce(gap_days BETWEEN 1 AND 6, false) AS follows_closely
FROM hearings
WINDOW timeline AS (PARTITION BY case_id ORDER BY start_at, hearing_id)
