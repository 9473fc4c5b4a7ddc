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
)
SELECT target_table, key_value, count(*) - count(row_id) AS stored_rows, count(row_id) AS incoming_rows,
    min(row_id) AS first_row_id
FROM (FROM stored UNION ALL BY NAME SELECT target_table, key_value, row_id FROM keyed WHERE key_value IS NOT NULL)
GROUP BY ALL
HAVING count(*) > 1
