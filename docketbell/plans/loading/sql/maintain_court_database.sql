WITH keyed AS (
    SELECT * REPLACE (
            coalesce(case_type, if(list_contains(omitted_columns, 'case_type'), 'CRIMINAL', NULL)) AS case_type,
            coalesce(connection_type, if(list_contains(omitted_columns, 'connection_type'), 'DEFENDANT', NULL))
                AS connection_type
        ),
        CASE target_table
            WHEN 'parties' THEN party_id WHEN 'sessions' THEN session_id WHEN 'cases' THEN case_id
            WHEN 'case_parties' THEN case_party_id WHEN 'phones' THEN phone_id WHEN 'hearings' THEN hearing_id
        END AS key_value,
        CASE target_table
            WHEN 'parties' THEN 'party_id' WHEN 'sessions' THEN 'session_id' WHEN 'cases' THEN 'case_id'
            WHEN 'case_parties' THEN 'case_party_id' WHEN 'phones' THEN 'phone_id' WHEN 'hearings' THEN 'hearing_id'
        END AS key_name
    FROM load_rows
),
stored AS (
    SELECT 'parties' AS target_table, party_id AS key_value FROM parties
    UNION ALL SELECT 'sessions', session_id FROM sessions
    UNION ALL SELECT 'cases', case_id FROM cases
    UNION ALL SELECT 'case_parties', case_party_id FROM case_parties
    UNION ALL SELECT 'phones', phone_id FROM phones
    UNION ALL SELECT 'hearings', hearing_id FROM hearings
),
firsts AS (
    FROM keyed
    QUALIFY if(key_value IS NULL, list_contains(omitted_columns, key_name),
            row_id = min(row_id) OVER (PARTITION BY target_table, key_value))
        AND (target_table <> 'cases' OR row_id = min(row_id) OVER (PARTITION BY target_table, case_number))
        AND (target_table <> 'case_parties' OR row_id = min(row_id) OVER (PARTITION BY target_table, case_id, party_id))
),
fresh AS (
    FROM firsts ANTI JOIN stored USING (target_table, key_value)
),
roots AS (
    FROM fresh
    WHERE target_table = 'parties' AND first_name IS NOT NULL AND last_name IS NOT NULL
        OR target_table = 'sessions' AND room_code IS NOT NULL
),
known_parties AS (
    SELECT party_id FROM parties UNION SELECT party_id FROM roots WHERE target_table = 'parties'
),
middle AS (
    FROM fresh
    WHERE target_table = 'cases' AND case_type IS NOT NULL AND case_number IS NOT NULL
            AND case_number NOT IN (SELECT case_number FROM cases) AND first_defendant_id IN (FROM known_parties)
        OR target_table = 'phones' AND phone_type IS NOT NULL AND phone_number IS NOT NULL
            AND party_id IN (FROM known_parties)
),
leaves AS (
    FROM fresh r
    WHERE case_id IN (SELECT case_id FROM cases UNION SELECT case_id FROM middle WHERE target_table = 'cases') AND (
        target_table = 'case_parties' AND connection_type IS NOT NULL AND party_id IN (FROM known_parties)
            AND NOT EXISTS (FROM case_parties s WHERE s.case_id = r.case_id AND s.party_id = r.party_id)
        OR target_table = 'hearings' AND start_at IS NOT NULL
            AND hearing_type_id IN (SELECT hearing_type_id FROM hearing_types)
            AND session_id IN
                (SELECT session_id FROM sessions UNION SELECT session_id FROM roots WHERE target_table = 'sessions')
    )
),
marks AS (
    SELECT target_table, coalesce(max(key_value), 0) AS mark
    FROM (FROM stored UNION ALL SELECT target_table, key_value FROM keyed)
    GROUP BY ALL
),
accepted AS (
    SELECT *,
        coalesce(key_value, mark + row_number() OVER (PARTITION BY target_table, key_value ORDER BY row_id)) AS row_key
    FROM (FROM roots UNION ALL FROM middle UNION ALL FROM leaves) JOIN marks USING (target_table)
),
all_parties AS (
    FROM parties UNION ALL SELECT row_key, first_name, last_name FROM accepted WHERE target_table = 'parties'
),
all_sessions AS (
    FROM sessions UNION ALL SELECT row_key, room_code, judge_name FROM accepted WHERE target_table = 'sessions'
),
all_cases AS (
    FROM cases UNION ALL
    SELECT row_key, case_number, first_defendant_id, case_type, filed_date FROM accepted WHERE target_table = 'cases'
),
all_case_parties AS (
    FROM case_parties UNION ALL
    SELECT row_key, case_id, party_id, connection_type FROM accepted WHERE target_table = 'case_parties'
),
loaded_phones AS (
    FROM phones UNION ALL SELECT row_key, party_id, phone_type, phone_number FROM accepted WHERE target_table = 'phones'
),
loaded_hearings AS (
    FROM hearings UNION ALL
    SELECT row_key, case_id, session_id, hearing_type_id, start_at FROM accepted WHERE target_table = 'hearings'
),
edits AS (
    FROM hearing_changes
    WHERE change_kind = 'delete' OR change_kind IN ('insert', 'update')
        AND case_id IS NOT NULL AND session_id IS NOT NULL AND hearing_type_id IS NOT NULL AND start_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hearing_id ORDER BY changed_at DESC, change_id DESC) = 1
),
all_hearings AS (
    FROM loaded_hearings ANTI JOIN edits USING (hearing_id)
    UNION ALL SELECT hearing_id, case_id, session_id, hearing_type_id, start_at FROM edits WHERE change_kind <> 'delete'
),
corrections AS (
    SELECT phone_id, party_id, phone_type, phone_number
    FROM load_rows SEMI JOIN all_parties USING (party_id)
    WHERE target_table = 'phones' AND phone_id IS NOT NULL AND phone_type IS NOT NULL AND phone_number IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY phone_id)
),
all_phones AS (
    FROM loaded_phones ANTI JOIN corrections USING (phone_id) UNION ALL FROM corrections
)
SELECT 'parties' AS table_name, party_id AS row_key, * FROM all_parties
UNION ALL BY NAME SELECT 'sessions' AS table_name, session_id AS row_key, * FROM all_sessions
UNION ALL BY NAME SELECT 'cases' AS table_name, case_id AS row_key, * FROM all_cases
UNION ALL BY NAME SELECT 'case_parties' AS table_name, case_party_id AS row_key, * FROM all_case_parties
UNION ALL BY NAME SELECT 'phones' AS table_name, phone_id AS row_key, * FROM all_phones
UNION ALL BY NAME SELECT 'hearings' AS table_name, hearing_id AS row_key, * FROM all_hearings
