SELECT *, CAST(start_at AS DATE) AS hearing_date
FROM hearings
WHERE start_at >= DATE '2024-03-05' + 7 AND start_at < DATE '2024-03-05' + 8
