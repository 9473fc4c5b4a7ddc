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
known AS (
    FROM stored
    UNION SELECT target_table, key_value FROM keyed
    UNION SELECT 'hearing_types', hearing_type_id FROM hearing_types
),
children AS (
    FROM load_rows
    UNION ALL BY NAME SELECT 'cases' AS target_table, * FROM cases
    UNION ALL BY NAME SELECT 'case_parties' AS target_table, * FROM case_parties
    UNION ALL BY NAME SELECT 'phones' AS target_table, * FROM phones
    UNION ALL BY NAME SELECT 'hearings' AS target_table, * FROM hearings
),
links (child_table, row_id, column_name, missing_key, parent) AS (
    SELECT target_table, row_id, 'first_defendant_id', first_defendant_id, 'parties'
    FROM children WHERE target_table = 'cases'
    UNION ALL
    SELECT target_table, row_id, 'party_id', party_id, 'parties'
    FROM children WHERE target_table = 'case_parties'
    UNION ALL
    SELECT target_table, row_id, 'party_id', party_id, 'parties'
    FROM children WHERE target_table = 'phones'
    UNION ALL
    SELECT target_table, row_id, 'case_id', case_id, 'cases'
    FROM children WHERE target_table = 'case_parties'
    UNION ALL
    SELECT target_table, row_id, 'case_id', case_id, 'cases'
    FROM children WHERE target_table = 'hearings'
    UNION ALL
    SELECT target_table, row_id, 'session_id', session_id, 'sessions'
    FROM children WHERE target_table = 'hearings'
    UNION ALL
    SELECT target_table, row_id, 'hearing_type_id', hearing_type_id, 'hearing_types'
    FROM children WHERE target_table = 'hearings'
)
SELECT child_table, column_name, missing_key, count(*) - count(row_id) AS stored_rows, count(row_id) AS incoming_rows
FROM links
WHERE missing_key IS NOT NULL AND NOT EXISTS (FROM known WHERE target_table = parent AND key_value = missing_key)
GROUP BY ALL
