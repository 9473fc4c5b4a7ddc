WITH requested AS (
    SELECT series_id, case_id, session_id, hearing_type_id,
        first_date + CAST(unnest(generate_series(0, last_date - first_date, coalesce(step_days, 1))) AS INTEGER)
            + to_minutes(start_minutes) AS start_at
    FROM hearing_series
    WHERE case_id IS NOT NULL AND session_id IS NOT NULL AND hearing_type_id IS NOT NULL
        AND first_date <= last_date AND coalesce(step_days, 1) >= 1 AND start_minutes BETWEEN 0 AND 1439
)
SELECT case_id, session_id, hearing_type_id, start_at, min(series_id) AS first_series_id, count(*) AS request_count
FROM requested ANTI JOIN hearings USING (case_id, session_id, hearing_type_id, start_at)
GROUP BY ALL
