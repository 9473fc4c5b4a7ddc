SELECT upper(trim(judge_name, ' ')) AS judge, start_at, list_sort(list(DISTINCT room_code)) AS room_codes,
    count(*) AS hearing_count
FROM hearings JOIN sessions USING (session_id)
WHERE judge <> ''
GROUP BY ALL
HAVING count(DISTINCT room_code) > 1
