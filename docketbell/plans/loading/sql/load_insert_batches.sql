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
checked AS (
    SELECT *, CASE
        WHEN shape_fault = 'unknown_table' THEN 1
        WHEN shape_fault = 'not_null' THEN 2
        WHEN key_value IS NOT NULL AND (row_id > min(row_id) OVER (PARTITION BY target_table, key_value)
            OR EXISTS (FROM stored s WHERE s.target_table = r.target_table AND s.key_value = r.key_value)) THEN 3
        WHEN target_table = 'cases' AND (row_id > min(row_id) OVER (PARTITION BY target_table, case_number)
            OR case_number IN (SELECT case_number FROM cases)) THEN 4
        WHEN target_table = 'case_parties' AND (row_id > min(row_id) OVER (PARTITION BY target_table, case_id, party_id)
            OR EXISTS (FROM case_parties s WHERE s.case_id = r.case_id AND s.party_id = r.party_id)) THEN 4
    END AS own_fault
    FROM shaped r
),
roots AS (
    SELECT *,
        min(own_fault) OVER (PARTITION BY batch_id, target_table) AS fault,
        fault IS NULL AND key_value IS NOT NULL AS supplies
    FROM checked
    WHERE target_table NOT IN ('cases', 'phones', 'case_parties', 'hearings')
),
middle AS (
    SELECT *,
        min(coalesce(own_fault, CASE WHEN
            if(target_table = 'cases', first_defendant_id, party_id) NOT IN
                (SELECT party_id FROM parties
                 UNION SELECT key_value FROM roots WHERE target_table = 'parties' AND supplies)
        THEN 5 END)) OVER (PARTITION BY batch_id, target_table) AS fault,
        fault IS NULL AND key_value IS NOT NULL AS supplies
    FROM checked
    WHERE target_table IN ('cases', 'phones')
),
leaves AS (
    SELECT *,
        min(coalesce(own_fault, CASE WHEN
            case_id NOT IN
                (SELECT case_id FROM cases
                 UNION SELECT key_value FROM middle WHERE target_table = 'cases' AND supplies)
            OR target_table = 'case_parties' AND party_id NOT IN
                (SELECT party_id FROM parties
                 UNION SELECT key_value FROM roots WHERE target_table = 'parties' AND supplies)
            OR target_table = 'hearings' AND session_id NOT IN
                (SELECT session_id FROM sessions
                 UNION SELECT key_value FROM roots WHERE target_table = 'sessions' AND supplies)
            OR target_table = 'hearings' AND hearing_type_id NOT IN (SELECT hearing_type_id FROM hearing_types)
        THEN 5 END)) OVER (PARTITION BY batch_id, target_table) AS fault,
        fault IS NULL AND key_value IS NOT NULL AS supplies
    FROM checked
    WHERE target_table IN ('case_parties', 'hearings')
),
verdicts AS (
    SELECT *, ['unknown_table', 'not_null', 'primary_key', 'unique', 'foreign_key'][fault] AS reason
    FROM (FROM roots UNION ALL FROM middle UNION ALL FROM leaves)
)
SELECT batch_id, target_table, count(*) AS row_count, count(*) FILTER (reason IS NULL) AS loaded_rows, reason
FROM verdicts
GROUP BY batch_id, target_table, reason
