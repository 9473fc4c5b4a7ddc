WITH stored AS (
    SELECT 'parties' AS target_table, party_id AS key_value FROM parties
    UNION ALL SELECT 'sessions', session_id FROM sessions
    UNION ALL SELECT 'cases', case_id FROM cases
    UNION ALL SELECT 'case_parties', case_party_id FROM case_parties
    UNION ALL SELECT 'phones', phone_id FROM phones
    UNION ALL SELECT 'hearings', hearing_id FROM hearings
),
keyed AS (
    SELECT *,
        CASE target_table
            WHEN 'parties' THEN party_id WHEN 'sessions' THEN session_id WHEN 'cases' THEN case_id
            WHEN 'case_parties' THEN case_party_id WHEN 'phones' THEN phone_id WHEN 'hearings' THEN hearing_id
        END AS key_value,
        CASE target_table
            WHEN 'parties' THEN 'party_id' WHEN 'sessions' THEN 'session_id' WHEN 'cases' THEN 'case_id'
            WHEN 'case_parties' THEN 'case_party_id' WHEN 'phones' THEN 'phone_id' WHEN 'hearings' THEN 'hearing_id'
        END AS key_name,
        key_value IS NULL AND list_contains(omitted_columns, key_name) AS key_omitted
    FROM load_rows
),
marks AS (
    SELECT target_table, max(key_value) AS mark
    FROM (FROM stored UNION ALL SELECT target_table, key_value FROM keyed)
    GROUP BY ALL
)
SELECT row_id, target_table,
    if(key_omitted, coalesce(mark, 0) + row_number() OVER (PARTITION BY target_table, key_omitted ORDER BY row_id),
        key_value) AS key_value,
    key_omitted AS assigned, coalesce(mark, 0) AS high_water
FROM keyed LEFT JOIN marks USING (target_table)
WHERE key_name IS NOT NULL
