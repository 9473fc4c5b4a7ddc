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
shaped AS (
    SELECT *, CASE
        WHEN key_name IS NULL THEN 'unknown_table'
        WHEN key_value IS NULL AND NOT key_omitted OR CASE target_table
            WHEN 'parties' THEN first_name IS NULL OR last_name IS NULL
            WHEN 'sessions' THEN room_code IS NULL
            WHEN 'cases' THEN case_number IS NULL OR first_defendant_id IS NULL
                OR case_type IS NULL AND NOT list_contains(omitted_columns, 'case_type')
            WHEN 'case_parties' THEN case_id IS NULL OR party_id IS NULL
                OR connection_type IS NULL AND NOT list_contains(omitted_columns, 'connection_type')
            WHEN 'phones' THEN party_id IS NULL OR phone_type IS NULL OR phone_number IS NULL
            ELSE case_id IS NULL OR session_id IS NULL OR hearing_type_id IS NULL OR start_at IS NULL
        END THEN 'not_null'
    END AS shape_fault
    FROM keyed
),
known AS (
    SELECT target_table AS parent, key_value FROM stored
    UNION SELECT target_table, key_value FROM keyed WHERE key_value IS NOT NULL
)
SELECT row_id, target_table, coalesce(shape_fault, CASE WHEN
    target_table = 'cases' AND first_defendant_id NOT IN (SELECT key_value FROM known WHERE parent = 'parties')
    OR target_table IN ('case_parties', 'phones')
        AND party_id NOT IN (SELECT key_value FROM known WHERE parent = 'parties')
    OR target_table IN ('case_parties', 'hearings')
        AND case_id NOT IN (SELECT key_value FROM known WHERE parent = 'cases')
    OR target_table = 'hearings' AND session_id NOT IN (SELECT key_value FROM known WHERE parent = 'sessions')
    OR target_table = 'hearings' AND hearing_type_id NOT IN (SELECT hearing_type_id FROM hearing_types)
THEN 'waiting' ELSE 'staged' END) AS outcome
FROM shaped
