WITH checked AS (
    SELECT *, CASE
        WHEN case_id IS NULL OR session_id IS NULL OR hearing_type_id IS NULL
            OR first_date IS NULL OR last_date IS NULL OR start_minutes IS NULL THEN 'not_null'
        WHEN step_days < 1 THEN 'bad_step'
        WHEN start_minutes NOT BETWEEN 0 AND 1439 THEN 'bad_time'
        WHEN last_date < first_date THEN 'reversed_dates'
    END AS reason
    FROM hearing_series
)
SELECT series_id, CASE WHEN reason IS NULL THEN first_date + to_minutes(start_minutes) END AS first_start_at, reason
FROM checked
