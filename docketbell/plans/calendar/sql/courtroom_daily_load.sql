WITH seated AS (
    SELECT *, CAST(start_at AS DATE) AS hearing_date, count(*) OVER (PARTITION BY room_code, start_at) AS crowd
    FROM hearings JOIN sessions USING (session_id)
),
days AS (
    SELECT room_code, hearing_date, count(*) AS hearing_count, count(DISTINCT case_id) AS case_count,
        first(start_at ORDER BY crowd DESC, start_at) AS peak_start_at, max(crowd) AS peak_count
    FROM seated
    GROUP BY ALL
)
SELECT room_code, hearing_date, description AS court_room, hearing_count, case_count, peak_start_at, peak_count,
    CAST(sum(hearing_count) OVER (PARTITION BY room_code ORDER BY hearing_date RANGE INTERVAL 6 DAY PRECEDING)
        AS BIGINT) AS week_count
FROM days
LEFT JOIN lookups ON lookup_type = 'CourtRoom' AND lookup_code = room_code
