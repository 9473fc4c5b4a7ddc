WITH requested AS (
    SELECT series_id, case_id, session_id, hearing_type_id,
        first_date + CAST(unnest(generate_series(0, last_date - first_date, coalesce(step_days, 1))) AS INTEGER)
            + to_minutes(start_minutes) AS start_at
    FROM hearing_series
    WHERE case_id IS NOT NULL AND session_id IS NOT NULL AND hearing_type_id IS NOT NULL
        AND first_date <= last_date AND coalesce(step_days, 1) >= 1 AND start_minutes BETWEEN 0 AND 1439
)
SELECT (SELECT coalesce(max(hearing_id), 0) FROM hearings) + row_number() OVER (ORDER BY series_id, start_at)
    AS hearing_id, case_id, session_id, hearing_type_id, start_at, series_id
FROM requested
SEMI JOIN cases USING (case_id) SEMI JOIN sessions USING (session_id)
SEMI JOIN hearing_types USING (hearing_type_id)
