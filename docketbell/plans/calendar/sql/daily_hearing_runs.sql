WITH dated AS (
    SELECT case_id, CAST(start_at AS DATE) AS day,
        day - CAST(dense_rank() OVER (PARTITION BY case_id ORDER BY day) AS INTEGER) AS run
    FROM hearings
)
SELECT case_id, min(day) AS first_date, max(day) AS last_date, CAST(count(DISTINCT day) AS INTEGER) AS day_count,
    count(*) AS hearing_count
FROM dated
GROUP BY case_id, run
HAVING day_count >= 3
