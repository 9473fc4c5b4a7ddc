SELECT case_id,
    first(hearing_id ORDER BY start_at, hearing_id) FILTER (upcoming) AS next_hearing_id,
    min(start_at) FILTER (upcoming) AS next_start_at,
    CAST(CAST(next_start_at AS DATE) - DATE '2024-03-05' AS INTEGER) AS days_until,
    max(start_at) FILTER (NOT upcoming) AS last_start_at,
    count(*) FILTER (upcoming) AS upcoming_count
FROM cases LEFT JOIN (SELECT *, start_at >= DATE '2024-03-05' AS upcoming FROM hearings) USING (case_id)
GROUP BY case_id
