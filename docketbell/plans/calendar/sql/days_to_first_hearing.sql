WITH waits AS (
    SELECT case_id, case_type, filed_date, CAST(CAST(min(start_at) AS DATE) - filed_date AS INTEGER) AS wait
    FROM cases LEFT JOIN hearings USING (case_id)
    WHERE filed_date IS NOT NULL
    GROUP BY case_id, case_type, filed_date
)
SELECT case_type, CAST(date_trunc('month', filed_date) AS DATE) AS filed_month, count(*) AS case_count,
    count(wait) AS heard_count, count(*) FILTER (wait < 7) AS too_soon_count, avg(wait) AS mean_days,
    quantile_disc(wait, 0.5) AS median_days, quantile_disc(wait, 0.9) AS p90_days
FROM waits
GROUP BY ALL
