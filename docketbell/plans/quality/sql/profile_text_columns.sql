WITH profiled (table_name, column_name) AS (
    SELECT 'parties', unnest(['first_name', 'last_name'])
    UNION ALL SELECT 'cases', unnest(['case_number', 'case_type'])
    UNION ALL SELECT 'case_parties', unnest(['connection_type'])
    UNION ALL SELECT 'phones', unnest(['phone_type', 'phone_number'])
    UNION ALL SELECT 'sessions', unnest(['room_code', 'judge_name'])
),
cells (table_name, column_name, value) AS (
    SELECT 'parties', 'first_name', first_name FROM parties
    UNION ALL SELECT 'parties', 'last_name', last_name FROM parties
    UNION ALL SELECT 'cases', 'case_number', case_number FROM cases
    UNION ALL SELECT 'cases', 'case_type', case_type FROM cases
    UNION ALL SELECT 'case_parties', 'connection_type', connection_type FROM case_parties
    UNION ALL SELECT 'phones', 'phone_type', phone_type FROM phones
    UNION ALL SELECT 'phones', 'phone_number', phone_number FROM phones
    UNION ALL SELECT 'sessions', 'room_code', room_code FROM sessions
    UNION ALL SELECT 'sessions', 'judge_name', judge_name FROM sessions
)
SELECT table_name, column_name, count(frequency) AS row_count, count(frequency) - count(value) AS null_count,
    count(*) FILTER (value = '') AS empty_count,
    count(*) FILTER (value <> trim(value, ' ')) AS padded_count,
    count(*) FILTER (regexp_matches(value, '[^\x00-\x7F]')) AS non_ascii_count,
    count(DISTINCT value) AS distinct_count, CAST(max(length(value)) AS INTEGER) AS max_length,
    first(value ORDER BY frequency DESC, value) FILTER (value IS NOT NULL) AS top_value
FROM profiled
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY table_name, column_name, value) AS frequency FROM cells)
    USING (table_name, column_name)
GROUP BY ALL
